"""Small hand-made reading streams for the live monitor, written as NDJSON files.

All readings are made up for the tests.  Times are seconds after the origin
2026-06-14 00:00:00 UTC.
"""

from __future__ import annotations

import datetime as dt
import json
import os

ORIGIN = dt.datetime(2026, 6, 14, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return ORIGIN + dt.timedelta(seconds=seconds)


def iso(seconds: float) -> str:
    return at(seconds).isoformat()


def write_files(folder: str, files: list[list], start_mtime: float = 1_700_000_000.0, first: int = 0) -> None:
    """One NDJSON file per entry, with increasing modification times.

    An entry is a list of ``(key, value, seconds)`` rows or of raw lines.
    """
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files):
        path = os.path.join(folder, f"tick-{first + i:05d}.json")
        lines = []
        for row in rows:
            if isinstance(row, str):
                lines.append(row)
            else:
                key, value, seconds = row
                lines.append(json.dumps({"patient_id": key, "heart_rate": value, "event_time": iso(seconds)}))
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (start_mtime + i, start_mtime + i))


# Four readings per cell at +0, +30, +60, +90 s of each 2-minute window.
ALERT_RULE_CELLS = {
    1: [[110] * 4, [120] * 4, [130] * 4, [140] * 4],
    2: [[110] * 4, [90] * 4, [110] * 4, [90] * 4],
    3: [[100] * 4, [100] * 4, [100] * 4, [100] * 4],
    4: [[110] * 4, None, [110] * 4, [120] * 4],
    5: [[70, 70, 70, 180]] * 4,
    6: [[100, 100, 100, 100.01], [100, 100, 100, 100.01], [80] * 4, [80] * 4],
    7: [[80] * 4, [80] * 4, [80] * 4, [150] * 4],
}


def alert_rule_files() -> list[list]:
    files = []
    for w in range(4):
        rows = []
        for key, cells in ALERT_RULE_CELLS.items():
            cell = cells[w]
            if cell is None:
                continue
            for j, v in enumerate(cell):
                rows.append((key, float(v), w * 120 + j * 30))
        files.append(rows)
    files.append([(key, 70.0, 1050) for key in ALERT_RULE_CELLS])
    return files


ALERT_RULE_ALERTS = {
    (1, 0, 120, 120.0),
    (1, 120, 240, 130.0),
    (1, 240, 360, 140.0),
    (4, 240, 360, 120.0),
    (6, 0, 120, 100.0),
}

LATE_DATA_FILES = [
    [(1, 10.0, 0)],
    [(9, 1.0, 420)],
    [(1, 20.0, 10)],
    [(1, 30.0, 20), (2, 40.0, 130)],
    [(9, None, 2000)],
]
