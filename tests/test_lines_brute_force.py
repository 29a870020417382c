"""Line decoding and rejection against a plain-Python decoder of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from bedside.plans import lines
from tests.conftest import data_dir

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
UTC = dt.timezone.utc


def _instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None)


def _decode(line: str):
    try:
        obj = json.loads(line)
    except ValueError:
        return None, None, None, False
    if not isinstance(obj, dict):
        return None, None, None, False
    pid = obj.get("patient_id")
    pid = pid if isinstance(pid, int) and not isinstance(pid, bool) and -(2**31) <= pid < 2**31 else None
    rate = obj.get("heart_rate")
    rate = float(rate) if isinstance(rate, (int, float)) and not isinstance(rate, bool) else None
    return pid, rate, _instant(obj.get("event_time")), True


def _expected(folder: str):
    table = pq.read_table(os.path.join(data_dir(folder), "reading_lines.parquet")).to_pylist()
    decoded, rejected = {}, {}
    for row in table:
        name = row["source_file"].rsplit("/", 1)[-1]
        if name.startswith((".", "_")):
            continue
        key = (row["source_file"], row["line_no"])
        line = row["line"]
        pid, rate, when, is_object = _decode(line)
        if line.strip():
            decoded[key] = (pid, rate, when)
        if when is None:
            rejected[key] = "blank" if not line.strip() else ("bad_time" if is_object else "not_json")
    return decoded, rejected


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _naive_utc(ts):
    if ts is None:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_and_reject_match_brute_force(spark, folder):
    want_decoded, want_rejected = _expected(folder)
    got_decoded = {
        (r["source_file"], r["line_no"]): (r["patient_id"], r["heart_rate"], _naive_utc(r["event_time"]))
        for r in lines.reading_lines_decode(spark, data_dir(folder)).collect()
    }
    assert set(got_decoded) == set(want_decoded)
    for key, want in want_decoded.items():
        have = got_decoded[key]
        assert have[0] == want[0] and _same(have[1], want[1]) and have[2] == want[2], (key, have, want)
    got_rejected = {(r[0], r[1]): r[3] for r in lines.rejected_lines(spark, data_dir(folder)).collect()}
    assert got_rejected == want_rejected
