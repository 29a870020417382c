"""Parquet tables of a data folder.

Each table is one parquet data set ``<data_dir>/<name>.parquet``.  Readers
select the columns a job needs right at the scan so only those are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    """Path of the ``name`` data set in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """The ``name`` table, reading only ``columns`` when given; the session is set to UTC."""
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def vital_readings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The landed reading stream: patient_id, heart_rate, event_time, source_file, arrived_at."""
    return read_table(spark, data_dir, "vital_readings", columns)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reading columns of ``vital_readings``."""
    return vital_readings(spark, data_dir, ["patient_id", "heart_rate", "event_time"])


def events_as_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """``events`` as a keyed series: user_id, value and ts read as a UTC instant."""
    df = read_table(spark, data_dir, "events", ["user_id", "value", "ts"])
    return df.withColumn("ts", F.col("ts").cast("timestamp"))
