"""Preparation, replay files and the dense stream monitor, against expected-result SQL."""

from __future__ import annotations

import pytest

from bedside.plans import replay_jobs as rj
from bedside.plans import replay_jobs_sql as sql
from bedside.plans import vitals_sql
from bedside.streaming.monitor import count_late_rows
from tests.conftest import assert_same_rows, data_dir, duck, spark_rows

FAST = [
    (rj.events_prepared_readings, sql.EVENTS_PREPARED),
    (rj.prepare_readings_job, sql.INTAKE_PREPARED),
    (rj.readings_profile, sql.INTAKE_PROFILE),
    (rj.replay_producer_job, sql.INTAKE_TICKS_60),
    (rj.full_tick_replay, sql.INTAKE_TICKS_ALL),
    (rj.end_marker_rows, sql.END_MARKERS),
    (rj.alert_csv_roundtrip, vitals_sql.SUSTAINED_ALERTS),
]

STREAMED = [
    (rj.dense_stream_window_stats, sql.INTAKE_DENSE_WINDOWS),
    (rj.monitor_demo_run, sql.INTAKE_DENSE_ALERTS),
    (rj.full_replay_alerts, sql.INTAKE_FULL_REPLAY_ALERTS),
    (rj.events_dense_window_stats, sql.EVENTS_DENSE_WINDOWS),
    (rj.events_dense_alerts, sql.EVENTS_DENSE_ALERTS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", FAST, ids=[c[0].__name__ for c in FAST])
def test_job_matches_sql(spark, folder, job, query):
    d = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, d)), duck(d).execute(query).to_arrow_table())


@pytest.mark.parametrize("job,query", STREAMED, ids=[c[0].__name__ for c in STREAMED])
def test_streamed_job_matches_sql(spark, job, query):
    d = data_dir("sf0.01")
    assert_same_rows(spark_rows(job(spark, d)), duck(d).execute(query).to_arrow_table())


def test_dense_events_counts(spark):
    d = data_dir("sf0.01")
    assert rj.events_dense_window_stats(spark, d).count() == 450
    assert rj.events_dense_alerts(spark, d).count() == 32


def test_prepare_rounds_and_deals_out(spark):
    # Made-up intake rows for the test: missing values are dropped before numbering.
    values = [72.0, None, 100.125, 101.0, float("nan"), 88.375, 100.0, 130.0, 65.0]
    rows = [("w.xlsx", i + 2, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "source_file string, row_no int, heart_rate_bpm double")
    from bedside.operators.prepare import prepare_readings, readings_profile

    prepared = prepare_readings(df, order=["source_file", "row_no"], value="heart_rate_bpm", pool_size=3)
    got = [tuple(r) for r in prepared.orderBy("seq").collect()]
    assert got == [(0, 1, 72.0), (1, 2, 100.12), (2, 3, 101.0), (3, 1, 88.38), (4, 2, 100.0), (5, 3, 130.0), (6, 1, 65.0)]
    prof = readings_profile(prepared).collect()[0]
    assert (prof["n_readings"], prof["n_patients"]) == (7, 3)
    assert round(prof["mean_hr"], 1) == 93.8 and round(prof["pct_above"], 1) == 42.9

    from bedside.operators.series import series_markers, tick_series

    series = tick_series(prepared, max_ticks=60)
    assert series.count() == 6
    markers = series_markers(series).collect()
    assert {m["tick"] for m in markers} == {2}
    assert {int(m["event_time"].timestamp()) - 1781395200 for m in markers} == {630}


def test_empty_input_gives_empty_output(spark):
    df = spark.createDataFrame([], "source_file string, row_no int, heart_rate_bpm double")
    from bedside.operators.prepare import prepare_readings, readings_profile
    from bedside.operators.series import series_markers, tick_series

    prepared = prepare_readings(df, order=["source_file", "row_no"], value="heart_rate_bpm")
    assert prepared.count() == 0
    series = tick_series(prepared)
    assert series.count() == 0 and series_markers(series).count() == 0
    assert tuple(readings_profile(prepared).collect()[0]) == (0, 0, None, None)


def test_demo_run_summary(spark):
    from bedside.streaming.monitor import read_alerts

    run, cfg = rj.monitor_replay(spark, rj.intake_prepared(spark, data_dir("sf0.01")), max_ticks=60)
    summary = rj.run_summary(spark, run, cfg).collect()[0]
    assert summary["n_windows"] == 450
    assert summary["n_alerts"] == read_alerts(spark, run, cfg).count()
    assert 1 <= summary["n_batches"] <= run.batches


def test_preparation_replaces_earlier_output(spark, tmp_path):
    out = str(tmp_path / "prepared")
    for folder in ("sf0.01", "sf0.001"):
        written = rj.write_preparation(rj.intake_prepared(spark, data_dir(folder)), out)
    expected = duck(data_dir("sf0.001"))
    assert_same_rows(spark_rows(rj.files.read_readings_csv(spark, written)), expected.execute(sql.INTAKE_PREPARED).to_arrow_table())
    profile = spark.read.json(f"{out}/profile").select("n_readings", "n_patients", "mean_hr", "pct_above")
    assert_same_rows(spark_rows(profile), expected.execute(sql.INTAKE_PROFILE).to_arrow_table())


def test_dealt_rows_need_no_sort_for_their_ticks(spark):
    from bedside.operators.series import tick_series

    for rows in (5, 30, 95):
        prepared = spark.range(rows).selectExpr("id AS seq", "CAST(id % 30 + 1 AS INT) AS patient_id", "CAST(id AS DOUBLE) AS heart_rate")
        for ticks in (2, None):
            by_number = tick_series(prepared, max_ticks=ticks, dealt_to=30)
            assert "Sort" not in by_number._jdf.queryExecution().toString()
            assert_same_rows(spark_rows(by_number), spark_rows(tick_series(prepared, max_ticks=ticks)))


def test_missing_inputs_fail(spark, tmp_path):
    from bedside.sources import files

    with pytest.raises(Exception):
        rj.prepare_readings_job(spark, str(tmp_path)).count()
    with pytest.raises(FileNotFoundError):
        rj.prepare_workbooks(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(Exception):
        files.read_readings_csv(spark, str(tmp_path / "absent")).count()


def test_malformed_prepared_field_fails(spark, tmp_path):
    from bedside.sources import files

    path = tmp_path / "prepared"
    path.mkdir()
    # A made-up prepared-readings file whose second row has text for a number.
    (path / "part-0.csv").write_text("seq,patient_id,heart_rate\n0,1,72.5\n1,two,80.0\n")
    with pytest.raises(Exception):
        files.read_readings_csv(spark, str(path)).collect()


def test_tick_files_layout(spark):
    import glob
    import json
    import os

    from bedside.session import local_path

    csv = rj.write_prepared(spark, rj.intake_prepared(spark, data_dir("sf0.001")))
    folder = local_path(rj.write_replay(spark, csv))
    ticks = sorted(glob.glob(os.path.join(folder, "tick=*")), key=lambda p: int(p.rsplit("=", 1)[1]))
    for tick_dir in ticks:
        parts = [p for p in os.listdir(tick_dir) if p.endswith(".json")]
        assert len(parts) == 1
        with open(os.path.join(tick_dir, parts[0]), encoding="utf-8") as fh:
            rows = [json.loads(line) for line in fh]
        keys = [r["patient_id"] for r in rows]
        assert keys == sorted(keys)
        assert all(r["event_time"].endswith("+00:00") for r in rows)
    marker_rows = open(glob.glob(os.path.join(ticks[-1], "*.json"))[0], encoding="utf-8").read().splitlines()
    assert all(json.loads(line)["heart_rate"] == 70.0 for line in marker_rows)


def test_full_replay_is_written_by_several_tasks(spark):
    csv = rj.write_prepared(spark, rj.intake_prepared(spark, data_dir("sf0.01")))
    written = spark.read.text(rj.write_replay(spark, csv, max_ticks=None)).selectExpr("tick", "_metadata.file_name AS name")
    assert written.selectExpr("substring_index(name, '-', 2)").distinct().count() > 1
    assert written.groupBy("tick").agg({"name": "approx_count_distinct"}).where("`approx_count_distinct(name)` > 1").isEmpty()


def test_grouped_tick_files_give_the_same_alerts(spark):
    from bedside.operators.series import series_markers, tick_series
    from bedside.session import work_dir
    from bedside.sources import files
    from bedside.streaming.monitor import MonitorSettings, read_alerts, run_monitor

    prepared = rj.intake_prepared(spark, data_dir("sf0.001"))
    series = tick_series(prepared, max_ticks=None)
    results = []
    for per_file in (1, 8):
        folder = work_dir(spark, "ticks")
        files.write_tick_files(series, folder, ticks_per_file=per_file)
        files.write_tick_files(series_markers(series), folder)
        cfg = MonitorSettings(state_partitions=4)
        run = run_monitor(spark, folder, work_dir(spark, "monitor"), cfg)
        results.append({tuple(r) for r in read_alerts(spark, run, cfg).collect()})
    assert results[0] == results[1]


def test_short_replay_is_read_tick_by_tick(spark):
    """60 ticks and the markers make 61 micro-batches, each later than the one before."""
    run, cfg = rj.monitor_replay(spark, rj.intake_prepared(spark, data_dir("sf0.01")), max_ticks=60)
    ticks = [n for n in run.read.values() if n]
    assert len(ticks) == 61 and len(set(ticks)) == 1
    assert count_late_rows(spark, run, cfg, markers=ticks[-1]) == 0


def test_long_replay_is_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(rj, "PART_TICKS", 40)
    prepared = rj.intake_prepared(spark, data_dir("sf0.01")).where("seq < 3000")
    run, cfg = rj.monitor_replay(spark, prepared, max_ticks=None)
    assert [n for n in run.read.values() if n] == [1200, 1200, 630]
    assert count_late_rows(spark, run, cfg, markers=30) == 0
