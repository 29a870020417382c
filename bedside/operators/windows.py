"""Tumbling event-time windows and breach flags.

``window_stats`` is the monitor's first aggregation: per key and epoch-aligned
window, the exact mean of the measure and the row count.  It is a plain
``groupBy`` on ``(key, window)``, so Spark aggregates partially before the
shuffle and the shuffle spreads evenly even when one key holds a large share
of the rows (its rows fall into many windows).  The same function serves
batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedside import settings
from bedside.functions.numeric import exact_mean, is_breach
from bedside.functions.timecols import spark_interval


def window_stats(
    readings: DataFrame,
    *,
    key: str = settings.KEY,
    value: str = settings.VALUE,
    time: str = settings.TIME,
    window: str = settings.WINDOW,
    avg_col: str = settings.AVG,
    keep_window_time: bool = False,
) -> DataFrame:
    """Mean and row count per key and tumbling window.

    Rows with a null time are in no window; a null key is its own group.
    ``avg_col`` is the exact mean of the non-null values (NaN if any is NaN,
    null if none); ``n`` counts every row, null values included.  With
    ``keep_window_time`` the output keeps ``window_time``, the event time of
    the window, which a chained streaming aggregation needs.
    """
    grouped = readings.where(F.col(time).isNotNull()).groupBy(
        F.col(key).alias(key), F.window(time, spark_interval(window)).alias("w")
    )
    agg = grouped.agg(exact_mean(value).alias(avg_col), F.count(F.lit(1)).alias("n"))
    cols = [
        F.col(key),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col(avg_col),
        F.col("n"),
    ]
    if keep_window_time:
        cols.append(F.window_time("w").alias("window_time"))
    return agg.select(*cols)


def flag_breaches(
    windows: DataFrame, *, threshold: float = settings.THRESHOLD, avg_col: str = settings.AVG
) -> DataFrame:
    """Add ``is_breach``: the unrounded mean is strictly above ``threshold``."""
    return windows.withColumn("is_breach", is_breach(avg_col, threshold))


def breach_windows(
    windows: DataFrame,
    *,
    key: str = settings.KEY,
    threshold: float = settings.THRESHOLD,
    avg_col: str = settings.AVG,
) -> DataFrame:
    """Breaching windows with the start of the same key's previous breaching window.

    The look-back skips normal and empty windows and reaches however far back
    the previous breach is.  The ordering window runs per key over breaching
    windows only, which are bounded by the key's time span divided by the
    window length, not by the number of readings.
    """
    by_key = Window.partitionBy(key).orderBy("window_start")
    return (
        windows.where(is_breach(avg_col, threshold))
        .withColumn("prev_breach_start", F.lag("window_start").over(by_key))
    )
