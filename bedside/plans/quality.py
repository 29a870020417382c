"""Data-quality jobs over the landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bedside.operators import quality as q
from bedside.sources.tables import read_table, vital_readings


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings landed more than once, with copies and distinct files."""
    cols = ["patient_id", "event_time", "heart_rate", "source_file"]
    return q.repeated_readings(vital_readings(spark, data_dir, cols)).select(
        "patient_id", "event_time", "heart_rate", "copies", "files"
    )


def file_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival, row count, missing fields and event-time span of every landed file."""
    return q.file_ingest_summary(vital_readings(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients with readings per UTC day."""
    return q.approx_daily_patients(vital_readings(spark, data_dir, ["patient_id", "event_time"]))


def monitor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, the gaps of at least two missing 30-second readings."""
    return q.monitor_dropouts(vital_readings(spark, data_dir, ["patient_id", "event_time"]))


def intake_workbook_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intake workbook: rows, missing rates, repeated patients, mean rate, share above 100."""
    records = read_table(spark, data_dir, "intake_records", ["source_file", "patient_number", "heart_rate_bpm"])
    return q.intake_workbook_profile(records)
