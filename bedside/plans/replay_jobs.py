"""The monitor's whole demo chain, as Spark jobs that hand files to each other.

prepare  : intake rows (or events) -> prepared readings, one headed CSV data set
replay   : prepared readings -> one NDJSON tick file per tick, end markers last
monitor  : the tick folder read as a stream -> window report and alert CSV
read back: alerts and reports are read from the files the stream wrote

Every job writes under a fresh folder in the session's shared checkpoint
directory.  The monitor reads a replay in tick order.  One of at most 60 ticks is written
file by file and read one file per micro-batch.  A longer one is written in parts of
consecutive ticks, each in parallel, and read one part per micro-batch, so that
its state holds the windows of one part at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import settings
from bedside.operators import alerts as al
from bedside.operators.prepare import prepare_readings, readings_profile as _profile
from bedside.operators.series import end_markers, series_markers, tick_series
from bedside.session import work_dir
from bedside.sources import files
from bedside.sources.tables import read_table, readings
from bedside.sources.workbook import read_workbooks
from bedside.streaming.monitor import MonitorRun, MonitorSettings, read_alerts, read_report, run_monitor

EVENT_ORDER = ["event_id", "ts", "user_id", "event_type", "value", "props"]


def intake_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared readings of the intake workbooks' rows, in workbook then row order."""
    records = read_table(spark, data_dir, "intake_records", ["source_file", "row_no", "heart_rate_bpm"])
    return prepare_readings(records, order=["source_file", "row_no"], value="heart_rate_bpm")


def events_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared readings of ``events``, in event order with every column breaking ties."""
    ev = read_table(spark, data_dir, "events", EVENT_ORDER)
    return prepare_readings(ev, order=[F.col(c).asc_nulls_first() for c in EVENT_ORDER], value="value")


def events_prepared_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events dealt out to 30 keys as monitor readings."""
    return events_prepared(spark, data_dir)


def write_prepared(spark: SparkSession, prepared: DataFrame, name: str = "prepared-readings") -> str:
    """Write prepared readings as a headed CSV data set in a new folder; return the folder."""
    path = work_dir(spark, name)
    files.write_readings_csv(prepared, path)
    return path


def write_preparation(prepared: DataFrame, out_dir: str) -> str:
    """Write prepared readings as CSV to ``out_dir/readings`` and their profile to ``out_dir/profile``.

    Both replace what an earlier preparation wrote.  Returns the readings' folder.
    """
    readings_dir = f"{out_dir}/readings"
    files.write_readings_csv(prepared, readings_dir)
    written = files.read_readings_csv(prepared.sparkSession, readings_dir)
    _profile(written).write.mode("overwrite").json(f"{out_dir}/profile")
    return readings_dir


def prepare_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake rows -> the prepared readings CSV and its profile; the CSV read back."""
    return files.read_readings_csv(spark, write_preparation(intake_prepared(spark, data_dir), work_dir(spark, "preparation")))


def prepare_workbooks(spark: SparkSession, workbooks: str | list[str], out_dir: str) -> DataFrame:
    """Intake workbooks -> the prepared readings CSV and its profile; the CSV read back."""
    records = read_workbooks(spark, workbooks)
    prepared = prepare_readings(records, order=["source_file", "row_no"], value="heart_rate_bpm")
    return files.read_readings_csv(spark, write_preparation(prepared, out_dir))


def readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, beds, mean rate and share above 100 of the prepared intake readings."""
    return _profile(intake_prepared(spark, data_dir))


# Ticks of a long replay that the monitor reads in one micro-batch: 300,000 readings of
# 30 beds, so that the work on them outweighs what every micro-batch takes.
PART_TICKS = 10_000


def write_replay(
    spark: SparkSession, prepared_csv: str, *, max_ticks: int | None = settings.MAX_TICKS, folder: str | None = None, part_ticks: int | None = None
) -> str:
    """Tick files of the prepared readings, then the markers, in a new folder.

    A replay with ``max_ticks`` is published tick by tick.  Otherwise all files are written
    at once, or with ``part_ticks`` in parts of so many ticks, one after another.
    """
    prepared = files.read_readings_csv(spark, prepared_csv)
    series = tick_series(prepared, max_ticks=max_ticks, dealt_to=settings.POOL_SIZE)
    folder = folder or work_dir(spark, "ticks")
    if max_ticks is None and part_ticks:
        path = work_dir(spark, "tick-series")
        series.withColumn("part", F.floor(F.col("tick") / F.lit(part_ticks)).cast("int")).write.partitionBy("part").parquet(path)
        series = spark.read.parquet(path)
        for row in series.select("part").distinct().orderBy("part").collect():
            files.write_tick_files(series.where(F.col("part") == row["part"]), folder)
    else:
        files.write_tick_files(series, folder, in_order=max_ticks is not None)
    files.write_tick_files(series_markers(series), folder)
    return folder


def replay_producer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared intake readings replayed as at most 60 ticks plus markers, read back."""
    csv = write_prepared(spark, intake_prepared(spark, data_dir))
    return files.read_tick_files(spark, write_replay(spark, csv))


def full_tick_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared intake reading replayed as ticks plus markers, read back."""
    csv = write_prepared(spark, intake_prepared(spark, data_dir))
    return files.read_tick_files(spark, write_replay(spark, csv, max_ticks=None))


def monitor_replay(
    spark: SparkSession, prepared: DataFrame, *, max_ticks: int | None, threshold: float = settings.THRESHOLD
) -> tuple[MonitorRun, MonitorSettings]:
    """Prepare -> replay -> stream monitor; returns where the run wrote."""
    csv = write_prepared(spark, prepared)
    ticks = write_replay(spark, csv, max_ticks=max_ticks, part_ticks=PART_TICKS)
    # A tick has one reading per bed, so a short replay's batches are short with little state to save.
    short = {"max_files_per_trigger": 1, "state_partitions": 1}
    long = {"max_files_per_trigger": PART_TICKS, "state_partitions": spark.sparkContext.defaultParallelism}
    cfg = MonitorSettings(threshold=threshold, **(long if max_ticks is None else short))
    return run_monitor(spark, ticks, work_dir(spark, "monitor"), cfg), cfg


def run_summary(spark: SparkSession, run: MonitorRun, cfg: MonitorSettings) -> DataFrame:
    """Non-empty batches, windows and alerts of one monitor run."""
    report = read_report(spark, run, cfg).agg(
        F.count_distinct("batch_id").alias("n_batches"), F.count(F.lit(1)).alias("n_windows")
    )
    n_alerts = read_alerts(spark, run, cfg).select(F.count(F.lit(1))).scalar()
    return report.withColumn("n_alerts", n_alerts)


def _windows(spark: SparkSession, run: MonitorRun, cfg: MonitorSettings) -> DataFrame:
    return read_report(spark, run, cfg).drop("batch_id")


def dense_stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows the stream monitor finalises from the replayed intake readings."""
    run, cfg = monitor_replay(spark, intake_prepared(spark, data_dir), max_ticks=settings.MAX_TICKS)
    return _windows(spark, run, cfg)


def summary_dir(run: MonitorRun) -> str:
    """Folder of a run's summary, beside its report and alerts."""
    return f"{run.report_dir.rsplit('/', 1)[0]}/summary"


def monitor_demo_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demo: prepare, replay 60 ticks, stream, read the alert CSV back.

    The run's summary (non-empty batches, windows, alerts) is stored next to
    its report and alerts.
    """
    run, cfg = monitor_replay(spark, intake_prepared(spark, data_dir), max_ticks=settings.MAX_TICKS)
    run_summary(spark, run, cfg).write.mode("overwrite").parquet(summary_dir(run))
    return read_alerts(spark, run, cfg)


def full_replay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the stream monitor over every replayed intake reading."""
    run, cfg = monitor_replay(spark, intake_prepared(spark, data_dir), max_ticks=None)
    return read_alerts(spark, run, cfg)


# The dense profile on events alerts above 60, as values of events are lower.
DENSE_EVENTS_THRESHOLD = 60.0


def events_dense_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows the stream monitor finalises from the tick replay of events."""
    run, cfg = monitor_replay(spark, events_prepared(spark, data_dir), max_ticks=settings.MAX_TICKS)
    return _windows(spark, run, cfg)


def events_dense_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts above 60 of the stream monitor over the tick replay of events."""
    run, cfg = monitor_replay(
        spark, events_prepared(spark, data_dir), max_ticks=settings.MAX_TICKS, threshold=DENSE_EVENTS_THRESHOLD
    )
    return read_alerts(spark, run, cfg)


def end_marker_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """End markers for the landed readings: one per patient, 600 s after the latest reading."""
    return end_markers(readings(spark, data_dir))


def alert_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sustained-breach alerts written as the headed alert CSV and read back."""
    from bedside.operators.windows import window_stats

    alerts = al.sustained_alerts(window_stats(readings(spark, data_dir)))
    path = work_dir(spark, "alerts")
    files.write_alerts_csv(alerts, path)
    return files.read_alerts_csv(spark, path)
