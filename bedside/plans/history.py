"""Jobs over what past monitor runs left behind: window reports and alert logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bedside.operators import history as hi
from bedside.operators.alerts import first_alerts
from bedside.session import materialize, work_dir
from bedside.sources.tables import read_table

ALERT_LOG_SCHEMA = (
    "patient_id INT, prev_window_start TIMESTAMP, curr_window_start TIMESTAMP, avg_hr DOUBLE, log_file STRING"
)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.current_reports(read_table(spark, data_dir, "window_reports"))


def window_report_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report history resolved to the latest write of every micro-batch."""
    return _current(spark, data_dir)


def report_sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sustained-breach alerts recomputed per run from the current reports."""
    return hi.report_alerts(_current(spark, data_dir))


def stream_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: batches, windows, breaches, alerts, first and last window.

    The current reports feed two aggregations, so they are resolved once and
    written before both read them.
    """
    current = materialize(_current(spark, data_dir), "current-reports")
    return hi.run_summary(current, hi.report_alerts(current))


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its window closed each alert could be read in the run's report."""
    current = materialize(_current(spark, data_dir), "current-reports")
    return hi.alert_latency(current, hi.report_alerts(current))


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert log, or no rows when no log was ever written."""
    try:
        return read_table(spark, data_dir, "alert_log")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], ALERT_LOG_SCHEMA)


def alert_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appended alert logs stored in the alert table, merged into one alert per patient and window."""
    table = work_dir(spark, "alert-table")
    hi.upsert_alert_log(alert_log(spark, data_dir), table)
    return hi.merge_alert_log(hi.stored_alerts(spark, table))


def first_logged_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 15 distinct logged alerts in time order."""
    cols = ["patient_id", "prev_window_start", "curr_window_start", "avg_hr"]
    distinct = alert_log(spark, data_dir).select(*cols).distinct()
    order = tuple(F.col(c).asc_nulls_last() for c in ["curr_window_start", "patient_id", "prev_window_start", "avg_hr"])
    return first_alerts(distinct, k=15, order=order)
