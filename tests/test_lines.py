"""Decoding raw reading lines and quarantining the ones that cannot be used."""

from __future__ import annotations

import datetime as dt

from bedside.plans import lines
from bedside.sources.lines import decode_lines, rejection_reason
from tests.conftest import data_dir

UTC = dt.timezone.utc

# Made-up lines for the test, one for each kind of damage.
CASES = [
    ('{"patient_id": 1, "heart_rate": 72.5, "event_time": "2026-06-14T00:00:30+00:00"}', (1, 72.5, "00:00:30"), None),
    ('{"patient_id": 1, "heart_rate": "97.25", "event_time": "2026-06-14T02:00:30+02:00"}', (1, None, "00:00:30"), None),
    ('  { "event_time" : "2026-06-14T00:00:30.250Z" ,"heart_rate":84,  "patient_id":7 }  ', (7, 84.0, "00:00:30.250"), None),
    ('{"patient_id": "7", "heart_rate": NaN, "event_time": "2026-06-13T19:00:30-05:00"}', (None, "nan", "00:00:30"), None),
    ('{"patient_id": 3, "heart_rate": "NaN", "event_time": "2026-06-14T05:30:30+05:30"}', (3, None, "00:00:30"), None),
    ('{"patient_id": 3, "heart_rate": null, "event_time": "2026-06-14T00:00:30"}', (3, None, None), "bad_time"),
    ('{"patient_id": 3, "heart_rate": 80, "event_time": "yesterday"}', (3, 80.0, None), "bad_time"),
    ('{"patient_id": 3, "heart_rate": 80}', (3, 80.0, None), "bad_time"),
    ('{"patient_id": 3, "heart_rate": 80, "event_ti', (None, None, None), "not_json"),
    ('[{"patient_id": 3, "heart_rate": 80, "event_time": "2026-06-14T00:00:30Z"}]', (None, None, None), "not_json"),
    ('{"patient_id": 3, "heart_rate": 80, "event_time": "2026-06-14T00:00:30Z"},{}]', (None, None, None), "not_json"),
    ('{"patient_id": 3, "heart_rate": 80, "event_time": "2026-06-14T00:00:30Z"},{}] text', (None, None, None), "not_json"),
    ('{"patient_id": 3, "heart_rate": 80, "event_time": "2026-06-14T00:00:30Z"},{"x":1}]', (None, None, None), "not_json"),
    ('{"patient_id": 3, "heart_rate": 80, "event_time": "2026-06-14T00:00:30Z"} {}', (None, None, None), "not_json"),
    ("junk text éè", (None, None, None), "not_json"),
    ("   ", (None, None, None), "blank"),
    ('{"Patient_id": 5, "heart_rate": 1e2, "event_time": "2026-06-14T00:00:30Z", "note": "Übel"}', (None, 100.0, "00:00:30"), None),
]


def test_decode_and_reasons(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, line string")
    out = decode_lines(df, keep=("i", "line"))
    out = out.withColumn("reason", rejection_reason("line", "event_time")).orderBy("i").collect()
    for row, (_, (pid, rate, clock), reason) in zip(out, CASES):
        assert row["patient_id"] == pid, row
        if rate == "nan":
            assert row["heart_rate"] != row["heart_rate"], row
        else:
            assert row["heart_rate"] == rate, row
        if clock is None:
            assert row["event_time"] is None, row
        else:
            t = row["event_time"].astimezone(UTC) if row["event_time"].tzinfo else row["event_time"]
            assert t.strftime("%H:%M:%S.%f").startswith(clock), row
            assert t.date() == dt.date(2026, 6, 14)
        assert row["reason"] == reason, row


def test_decode_table_keys_unique_and_readable(spark):
    df = lines.reading_lines_decode(spark, data_dir("odd"))
    assert df.count() == df.select("source_file", "line_no").distinct().count()
    names = [r[0] for r in df.selectExpr("regexp_extract(source_file, '([^/]*)$', 1)").distinct().collect()]
    assert not any(n.startswith((".", "_")) for n in names)


def test_rejected_lines_have_no_time(spark):
    d = data_dir("odd")
    rejected = lines.rejected_lines(spark, d)
    decoded = lines.reading_lines_decode(spark, d)
    good = decoded.where("event_time IS NOT NULL").select("source_file", "line_no")
    assert rejected.join(good, ["source_file", "line_no"]).count() == 0
    reasons = {r[0] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"blank", "not_json", "bad_time"}


def test_only_one_whole_object_is_a_reading(spark):
    # Deliberately damaged lines, made up for the test.
    good = '{"patient_id": 7, "heart_rate": 80.5, "event_time": "2026-06-16T12:02:00Z"}'
    damaged = [f"{good} tail", f"{good}{good}", f"{good},{good}", good.replace('"', "'"), f"[{good}]", good[:-1], f"{good}] x", f"{good}],[{good}", f"{good}] {good}", "null", "7", f"x{good}"]
    rows = spark.createDataFrame([(i, line) for i, line in enumerate([good, f"  {good} ", *damaged])], "i int, line string")
    got = decode_lines(rows, keep=("i", "line")).withColumn("why", rejection_reason("line", "event_time")).orderBy("i").collect()
    assert [r["heart_rate"] for r in got[:2]] == [80.5, 80.5] and [r["why"] for r in got[:2]] == [None, None]
    for r in got[2:]:
        assert (r["patient_id"], r["heart_rate"], r["event_time"], r["why"]) == (None, None, None, "not_json"), r["line"]
