"""File data sets the monitor hands between its stages.

* prepared readings: one headed CSV data set, replaced on every write;
* tick files: one NDJSON file per tick, ``<dir>/tick=<n>/part-*.json``,
  times as ISO-8601 text with ``+00:00``, rows ascending by key;
* alert logs: headed CSV, times as UTC text without an offset.

Spark's output committer publishes a file only when its task commits, so no
reader ever sees a partly written file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bedside import settings
from bedside.session import listing_settings, session_settings
from bedside.sources.lines import decode_lines

READINGS_CSV_SCHEMA = "seq BIGINT, patient_id INT, heart_rate DOUBLE"
TICK_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"
LANDED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
ALERT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def write_readings_csv(prepared: DataFrame, path: str) -> None:
    """Prepared readings as one headed CSV data set, replacing what ``path`` held."""
    prepared.select("seq", "patient_id", "heart_rate").write.mode("overwrite").option("header", True).csv(path)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Prepared readings with the declared schema; a malformed field fails the read."""
    return (
        spark.read.schema(READINGS_CSV_SCHEMA)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def write_tick_files(
    series: DataFrame, path: str, *, key: str = settings.KEY, mode: str = "append", ticks_per_file: int = 1, in_order: bool = False
) -> None:
    """One NDJSON file per tick, named by the tick, rows ascending by key.

    With ``ticks_per_file`` > 1 each file holds that many consecutive ticks
    (folder ``tick=<first tick of the file>``), rows ascending by tick, then
    key.  A replay of billions of readings would otherwise write one small
    file per 30 readings; a replay has no late rows, so the monitor's windows
    and alerts are the same either way.

    With ``in_order`` one task writes the files one after another, so that a stream,
    which goes by their modification times, reads them tick by tick; for short replays.
    """
    rows = series.select(key, settings.VALUE, "event_time", "tick")
    if ticks_per_file > 1:
        group = F.col("tick") - F.pmod(F.col("tick"), F.lit(int(ticks_per_file)))
        rows = rows.withColumn("_file", group)
        out = rows.repartition("_file").sortWithinPartitions("_file", "tick", key).drop("tick")
        out = out.withColumnRenamed("_file", "tick")
    else:
        # A given number of tasks stays as it is; small rows would otherwise meet in one task, with all the files.
        tasks = 1 if in_order else 4 * series.sparkSession.sparkContext.defaultParallelism
        out = rows.repartition(tasks, "tick").sortWithinPartitions("tick", key)
    (
        out.write.mode(mode)
        .partitionBy("tick")
        .option("timestampFormat", TICK_TIME_FORMAT)
        .json(path)
    )


def read_tick_files(spark: SparkSession, path: str) -> DataFrame:
    """Tick files read back as text and decoded with the reading schema, plus ``tick``."""
    with session_settings(spark, listing_settings(spark)):
        raw = spark.read.text(path)
    return decode_lines(raw, line="value", keep=("tick",)).select(
        "patient_id", F.col("tick").cast("bigint").alias("tick"), "heart_rate", "event_time"
    )


def write_alerts_csv(
    alerts: DataFrame, path: str, *, mode: str = "append", key: str = settings.KEY, avg_col: str = settings.AVG
) -> None:
    """Alerts as headed CSV, times as UTC text without an offset."""
    (
        alerts.select(key, "prev_window_start", "curr_window_start", avg_col)
        .write.mode(mode)
        .option("header", True)
        .option("timestampFormat", ALERT_TIME_FORMAT)
        .csv(path)
    )


def alert_csv_schema(key: str = settings.KEY, key_type: str = "int", avg_col: str = settings.AVG) -> str:
    """Declared schema of an alert log."""
    return f"{key} {key_type}, prev_window_start TIMESTAMP, curr_window_start TIMESTAMP, {avg_col} DOUBLE"


def read_alerts_csv(
    spark: SparkSession, path: str | list[str], *, key: str = settings.KEY, key_type: str = "int", avg_col: str = settings.AVG
) -> DataFrame:
    """The alert log, in one folder or several, with its declared schema; a log never written reads as empty."""
    schema = alert_csv_schema(key, key_type, avg_col)
    try:
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("timestampFormat", ALERT_TIME_FORMAT)
            .csv(path)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def land_delivery(rows: DataFrame, folder: str, name: str) -> str:
    """Land one delivery of rows as gzipped NDJSON files in ``folder/name`` for the monitor to pick up."""
    path = f"{folder}/{name}"
    rows.write.mode("errorifexists").option("compression", "gzip").option("timestampFormat", LANDED_TIME_FORMAT).json(path)
    return path
