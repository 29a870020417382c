"""Report history and alert logs: resolve replays, merge appended logs.

A monitor run writes its finalised windows per micro-batch; a replayed batch
is written again, identically or with new content.  The latest write of each
``(run_id, batch_id)`` is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bedside import settings
from bedside.functions.timecols import duration_micros, shift
from bedside.operators.alerts import sustained_alerts
from bedside.session import materialize


def current_reports(reports: DataFrame, *, batch_keys: tuple[str, ...] = ("run_id", "batch_id")) -> DataFrame:
    """Rows of the latest write of every micro-batch, identical rows once.

    The latest write per micro-batch is a small aggregate (one row per
    batch), written first so that Spark knows its size: it is broadcast to
    the report rows while it is small, and they are then not shuffled by batch.  ``distinct`` then removes replayed copies with map-side
    combining.  Null and NaN match their like.
    """
    latest = materialize(reports.groupBy(*batch_keys).agg(F.max("written_at").alias("written_at")), "latest-writes")
    kept = reports.join(latest, [*batch_keys, "written_at"], "left_semi")
    return kept.select(*reports.columns).distinct()


def report_alerts(
    current: DataFrame,
    *,
    threshold: float = settings.THRESHOLD,
    consecutive: int = settings.CONSECUTIVE,
    window: str = settings.WINDOW,
) -> DataFrame:
    """Sustained-breach alerts recomputed per run from current report rows."""
    return sustained_alerts(
        current,
        key="patient_id",
        threshold=threshold,
        consecutive=consecutive,
        window=window,
        avg_col="avg_hr",
        extra_keys=("run_id",),
        unique_windows=False,
    )


def run_summary(current: DataFrame, alerts: DataFrame, *, threshold: float = settings.THRESHOLD) -> DataFrame:
    """Per run: non-empty batches, windows, breaching windows, alerts and span."""
    breach = F.coalesce((F.col("avg_hr") > F.lit(threshold)) & ~F.isnan("avg_hr"), F.lit(False))
    per_run = current.groupBy("run_id").agg(
        F.count_distinct("batch_id").alias("n_batches"),
        F.count(F.lit(1)).alias("n_windows"),
        F.count_if(breach).alias("n_breaches"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )
    per_run_alerts = alerts.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_alerts"))
    return per_run.join(per_run_alerts, "run_id", "left").select(
        "run_id",
        "n_batches",
        "n_windows",
        "n_breaches",
        F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"),
        "first_window",
        "last_window",
    )


def alert_latency(current: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per run and alert: seconds from the later window's end until its report was written.

    ``alerts`` are the alerts of the ``current`` reports.  Both are counted
    together by run, patient and window, so null patients match.
    """
    at = ["run_id", "patient_id", "curr_window_start"]
    reported = current.select(
        "run_id", "patient_id", F.col("window_start").alias("curr_window_start"), "window_end", "written_at", F.lit(False).alias("_alert")
    )
    raised = alerts.select(*at, F.lit(True).alias("_alert"))
    joined = reported.unionByName(raised, allowMissingColumns=True).groupBy(*at).agg(
        F.max("window_end").alias("window_end"), F.min("written_at").alias("written_at"), F.max("_alert").alias("_alert")
    )
    latency = (F.unix_micros("written_at") - F.unix_micros("window_end")) / F.lit(1e6)
    return joined.where("_alert").select(*at, "written_at", latency.alias("latency_seconds"))


def stored_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alert table: a row per log file, patient and window, by day; empty if nothing was ever stored."""
    schema = "patient_id INT, prev_window_start TIMESTAMP, curr_window_start TIMESTAMP, avg_hr DOUBLE, log_file STRING, n_logged BIGINT, day STRING"
    try:
        return spark.read.schema(schema).parquet(table_dir)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def upsert_alert_log(log: DataFrame, table_dir: str) -> None:
    """Store the alerts of ``log`` in the alert table, by log file, patient and window.

    Storing the same log again changes nothing.  Only the days of which ``log`` has
    alerts are read and written again.
    """
    key = ["log_file", "patient_id", "curr_window_start"]
    new = log.groupBy(*key).agg(_best_row(), F.count(F.lit(1)).alias("n_logged"))
    day = F.coalesce(F.to_date("curr_window_start").cast("string"), F.lit("none"))
    new = materialize(new.select(*key, "_best.prev_window_start", "_best.avg_hr", "n_logged", day.alias("day")), "logged-alerts")
    days = [r["day"] for r in new.select("day").distinct().collect()]
    old = stored_alerts(log.sparkSession, table_dir).where(F.col("day").isin(days))
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    row = F.max_by(F.struct("prev_window_start", "avg_hr", "n_logged"), "is_new").alias("row")
    # Written elsewhere first, as the days are read while they are replaced.
    merged = materialize(both.groupBy(*key, "day").agg(row).select(*key, "row.*", "day"), "alert-days")
    merged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_dir)


def _best_row():
    """Of the logged rows of one alert: a readable average, the latest log file, the larger average, a readable start."""
    return F.max(
        F.struct(
            F.col("avg_hr").isNotNull().alias("has_avg"),
            F.col("log_file"),
            F.col("avg_hr"),
            F.col("prev_window_start").isNotNull().alias("has_prev"),
            F.col("prev_window_start"),
        )
    ).alias("_best")


def merge_alert_log(log: DataFrame, *, window: str = settings.WINDOW) -> DataFrame:
    """One alert per ``(patient_id, curr_window_start)`` from appended, partly damaged logs.

    The kept row prefers a readable average, then the latest log file, then
    the larger average, then a readable previous start; a lost previous
    start is restored as one window earlier.  ``log`` may be a stored alert
    table, whose rows count as many as they stand for.
    """
    logged = F.sum("n_logged") if "n_logged" in log.columns else F.count(F.lit(1))
    merged = log.groupBy("patient_id", "curr_window_start").agg(_best_row(), logged.alias("n_logged"))
    earlier = shift("curr_window_start", -duration_micros(window))
    return merged.select(
        "patient_id",
        F.coalesce("_best.prev_window_start", earlier).alias("prev_window_start"),
        "curr_window_start",
        F.col("_best.avg_hr").alias("avg_hr"),
        "n_logged",
    )
