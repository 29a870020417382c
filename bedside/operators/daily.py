"""Daily reports: each patient's chart and each ward's alarm load.

Days are UTC days.  A window belongs to the day on which it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedside.functions.numeric import exact_mean


def patient_days(readings: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per patient and day: readings, missing values, mean and range, windows, breaches and alerts.

    ``flagged`` are the windows of the same readings (``flag_alerts``).  NaN
    counts as missing; readings without a time are left out.
    """
    rate = F.when(~F.isnan("heart_rate"), F.col("heart_rate"))
    charts = readings.where(F.col("event_time").isNotNull()).groupBy("patient_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(rate.isNull()).alias("n_missing"),
        exact_mean(rate).alias("mean_hr"),
        F.min(rate).alias("min_hr"),
        F.max(rate).alias("max_hr"),
    )
    judged = flagged.groupBy(F.col("patient_id").alias("_patient"), F.to_date("window_start").alias("_day")).agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count_if("is_breach").alias("n_breaches"),
        F.count_if("is_alert").alias("n_alerts"),
    )
    # A day with readings has a window, so the join loses none.
    same = (F.col("_day") == F.col("day")) & F.col("_patient").eqNullSafe(F.col("patient_id"))
    return charts.join(judged, same).drop("_patient", "_day")


def ward_stays(moves: DataFrame) -> DataFrame:
    """``patient_id``, ``ward`` and the time from which until which the patient was there.

    Of several moves at one time the one with the greatest ``move_id`` counts.
    ``until`` is null for the last stay.
    """
    known = moves.where(F.col("patient_id").isNotNull() & F.col("moved_at").isNotNull())
    last = known.groupBy("patient_id", "moved_at").agg(F.max(F.struct("move_id", "ward")).alias("_move"))
    until = F.lead("moved_at").over(Window.partitionBy("patient_id").orderBy("moved_at"))
    return last.select("patient_id", F.col("_move.ward").alias("ward"), F.col("moved_at").alias("since"), until.alias("until"))


def ward_days(flagged: DataFrame, moves: DataFrame) -> DataFrame:
    """Per ward and day: patients, windows, breaches and alerts.

    A window counts for the ward where its patient was when it started; the
    ward is null when that is unknown.
    """
    stays = ward_stays(moves).withColumnRenamed("patient_id", "_patient")
    there = (
        (F.col("patient_id") == F.col("_patient"))
        & (F.col("window_start") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("window_start") < F.col("until")))
    )
    placed = flagged.join(stays, there, "left")
    # Patients are counted after one row for each is left, so a busy ward is spread over its patients.
    per_patient = placed.groupBy("ward", F.to_date("window_start").alias("day"), "patient_id").agg(
        F.count(F.lit(1)).alias("_windows"), F.count_if("is_breach").alias("_breaches"), F.count_if("is_alert").alias("_alerts")
    )
    return per_patient.groupBy("ward", "day").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.sum("_windows").alias("n_windows"),
        F.sum("_breaches").alias("n_breaches"),
        F.sum("_alerts").alias("n_alerts"),
    )
