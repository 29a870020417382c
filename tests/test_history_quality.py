"""Report-history, alert-log and data-quality jobs."""

from __future__ import annotations

import math

import pytest

from bedside.plans import history, history_sql, quality
from tests.conftest import assert_same_rows, data_dir, duck, spark_rows

CASES = [
    (history.window_report_current, history_sql.CURRENT_WINDOW_REPORTS),
    (history.report_sustained_alerts, history_sql.REPORT_ALERTS),
    (history.stream_run_summary, history_sql.RUN_SUMMARY),
    (history.alert_log_merge, history_sql.MERGED_ALERT_LOG),
    (history.first_logged_alerts, history_sql.FIRST_LOGGED_ALERTS),
    (history.alert_latency, history_sql.ALERT_LATENCY),
    (quality.repeated_readings, history_sql.REPEATED_READINGS),
    (quality.file_ingest_summary, history_sql.FILE_INGEST_SUMMARY),
    (quality.monitor_dropouts, history_sql.MONITOR_DROPOUTS),
    (quality.intake_workbook_profile, history_sql.INTAKE_WORKBOOK_PROFILE),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, d)), duck(d).execute(sql).to_arrow_table())


def test_current_reports_is_idempotent(spark):
    from bedside.operators.history import current_reports

    once = history.window_report_current(spark, data_dir("odd"))
    twice = current_reports(once)
    assert_same_rows(spark_rows(twice), spark_rows(once))


def test_storing_the_same_log_again_changes_nothing(spark, tmp_path):
    from pyspark.sql import functions as F

    from bedside.operators.history import merge_alert_log, stored_alerts, upsert_alert_log

    log = history.alert_log(spark, data_dir("odd"))
    table = str(tmp_path / "alerts")
    first_file = log.select(F.min("log_file")).first()[0]
    for part in (log.where(F.col("log_file") == first_file), log, log):
        upsert_alert_log(part, table)
    assert_same_rows(spark_rows(merge_alert_log(stored_alerts(spark, table))), spark_rows(merge_alert_log(log)))


def test_alert_table_rewrites_only_the_days_of_a_log(spark, tmp_path):
    """Made-up alerts of two days; an empty file name isn't a missing one."""
    import glob

    from bedside.operators.history import merge_alert_log, stored_alerts, upsert_alert_log

    rows = [(1, "2026-06-14 10:00", 101.0, "a"), (1, "2026-06-15 10:00", 102.0, ""), (1, "2026-06-15 10:00", 110.0, None), (None, "2026-06-15 10:00", 103.0, None)]
    log = spark.createDataFrame(rows, "patient_id int, at string, avg_hr double, log_file string")
    log = log.selectExpr("patient_id", "cast(null as timestamp) prev_window_start", "cast(at as timestamp) curr_window_start", "avg_hr", "log_file")
    table = str(tmp_path / "alerts")
    upsert_alert_log(log, table)
    files = lambda day: set(glob.glob(f"{table}/day={day}/*.parquet"))
    before = files("2026-06-14"), files("2026-06-15")
    upsert_alert_log(log.where("log_file = ''"), table)
    assert files("2026-06-14") == before[0] and files("2026-06-15") != before[1]
    merged = merge_alert_log(stored_alerts(spark, table))
    assert_same_rows(spark_rows(merged), spark_rows(merge_alert_log(log)))
    assert {(r["patient_id"], r["avg_hr"], r["n_logged"]) for r in merged.collect()} == {(1, 101.0, 1), (1, 102.0, 2), (None, 103.0, 1)}


def test_missing_alert_log_reads_empty(spark, tmp_path):
    assert history.first_logged_alerts(spark, str(tmp_path)).count() == 0
    assert history.alert_log_merge(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_patients_within_five_percent(spark, folder):
    d = data_dir(folder)
    exact = dict(
        duck(d)
        .execute(
            "SELECT CAST(event_time AS DATE) AS day, count(DISTINCT patient_id) FROM vital_readings "
            "WHERE event_time IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL"
        )
        .fetchall()
    )
    got = {r["day"]: r["approx_patients"] for r in quality.approx_distinct_patients(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert math.isclose(got[day], n, rel_tol=0.05)
