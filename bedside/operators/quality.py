"""Data-quality profiles of landed readings and intake rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedside.functions.numeric import exact_mean


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Readings landed more than once: copies and distinct files per reading.

    Two aggregations instead of a distinct count, so a reading copied into a
    great many files is first reduced per file on the map side and never
    gathered whole in one task.  Null equals null and NaN equals NaN.
    """
    keys = ["patient_id", "event_time", "heart_rate"]
    per_file = readings.groupBy(*keys, "source_file").agg(F.count(F.lit(1)).alias("_c"))
    per_reading = per_file.groupBy(*keys).agg(
        F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("files")
    )
    return per_reading.where(F.col("copies") >= 2)


def file_ingest_summary(readings: DataFrame) -> DataFrame:
    """Per landed file: arrival, rows, missing fields and event-time span."""
    hr = F.col("heart_rate")
    return readings.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("patient_id").isNull()).alias("n_null_patient"),
        F.count_if(hr.isNull() | F.isnan(hr)).alias("n_missing_hr"),
        F.count_if(F.col("event_time").isNull()).alias("n_null_time"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
    )


def approx_daily_patients(readings: DataFrame, *, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per UTC day, from mergeable HyperLogLog sketches.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    every day well within 5% while each sketch stays a few kilobytes.
    """
    day = F.to_date("event_time")
    return (
        readings.where(F.col("event_time").isNotNull() & F.col("patient_id").isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.approx_count_distinct("patient_id", rsd=rsd).cast("double").alias("approx_patients"))
    )


def monitor_dropouts(
    readings: DataFrame,
    *,
    key: str = "patient_id",
    time: str = "event_time",
    tick_seconds: int = 30,
    min_missing: int = 2,
) -> DataFrame:
    """Gaps where a key's monitor stopped reporting.

    Readings fall into epoch-aligned ticks of ``tick_seconds``.  Between two
    consecutive ticks of a key that hold readings, the ticks in between are
    missing; a gap of at least ``min_missing`` missing ticks is a dropout,
    reported from the end of the last tick with data to the start of the
    next one.  Null keys and null times are ignored.

    The per-key ordering runs over distinct ticks, bounded by the key's time
    span divided by the tick length; a key with a large share of the
    readings is first reduced to its ticks by a map-side distinct.
    """
    tick_us = int(tick_seconds) * 1_000_000
    u = F.unix_micros(F.col(time))
    ticks = (
        readings.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .select(F.col(key), (u - F.pmod(u, F.lit(tick_us))).alias("_tick"))
        .distinct()
    )
    by_key = Window.partitionBy(key).orderBy("_tick")
    gaps = ticks.withColumn("_prev", F.lag("_tick").over(by_key)).where(F.col("_prev").isNotNull())
    missing = ((F.col("_tick") - F.col("_prev")) / F.lit(tick_us) - 1).cast("bigint")
    return gaps.where(missing >= F.lit(int(min_missing))).select(
        F.col(key),
        F.timestamp_micros(F.col("_prev") + F.lit(tick_us)).alias("gap_start"),
        F.timestamp_micros("_tick").alias("gap_end"),
        missing.alias("missing_ticks"),
    )


def intake_workbook_profile(records: DataFrame, *, threshold: float = 100.0) -> DataFrame:
    """Per intake workbook: rows, missing rates, repeated patients, mean rate and share above ``threshold``.

    A workbook holds at most a few thousand rows, so one aggregation per
    ``source_file`` (partially combined before the shuffle) is enough.
    Repeated patients are rows beyond the first for a patient number in the
    same workbook.
    """
    rate = F.col("heart_rate_bpm")
    present = rate.isNotNull() & ~F.isnan(rate)
    return records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~present).alias("n_missing_rate"),
        (F.count(F.lit(1)) - F.count_distinct("patient_number")).alias("n_repeated"),
        exact_mean(F.when(present, rate)).alias("mean_rate"),
        F.try_divide(
            F.lit(100.0) * F.count_if(present & (rate > F.lit(threshold))), F.count_if(present)
        ).alias("pct_above"),
    )
