"""Preparation of readings for replay: clean, number, deal out to beds, round.

Rows with a missing measure are removed first; the rest are numbered gap-free
in the source order; row ``seq`` goes to bed ``seq mod pool_size + 1``; the
measure is scaled by 100, rounded half-to-even and scaled back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside import settings
from bedside.functions.numeric import exact_mean
from bedside.operators.sequence import dense_index


def round_cents(value: str | Column) -> Column:
    """``x * 100`` rounded to a whole number, halves to even, divided by 100."""
    v = F.col(value) if isinstance(value, str) else value
    return F.rint(v * F.lit(100.0)) / F.lit(100.0)


def prepare_readings(
    records: DataFrame,
    *,
    order: list[str | Column],
    value: str,
    pool_size: int = settings.POOL_SIZE,
) -> DataFrame:
    """``seq``, ``patient_id``, ``heart_rate`` from source rows in ``order``.

    Only the order columns and the measure are read; any source key is
    discarded.  Numbering is distributed (see ``dense_index``).
    """
    v = F.col(value)
    order_names = [o for o in order if isinstance(o, str)]
    needed = list(dict.fromkeys(order_names + [value]))
    kept = records.select(*needed) if len(order_names) == len(order) else records
    kept = kept.where(v.isNotNull() & ~F.isnan(v))
    numbered = dense_index(kept, order, name="seq")
    return numbered.select(
        "seq",
        (F.pmod(F.col("seq"), F.lit(pool_size)) + 1).cast("int").alias("patient_id"),
        round_cents(value).alias("heart_rate"),
    )


def readings_profile(prepared: DataFrame, *, threshold: float = settings.THRESHOLD) -> DataFrame:
    """One row: readings, distinct beds, mean rate and % of readings above the threshold.

    The mean is summed exactly, so it does not depend on partitioning.
    """
    hr = F.col("heart_rate")
    return prepared.agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("patient_id").alias("n_patients"),
        exact_mean(hr).alias("mean_hr"),
        (F.lit(100.0) * F.avg((hr > F.lit(threshold)).cast("double"))).alias("pct_above"),
    )
