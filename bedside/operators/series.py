"""Tick series for replay and the end markers that drain a finite stream.

A reading's tick is its position within its bed's series.  Every bed gets
the same ticks, ``0 .. n_ticks - 1``, with ``n_ticks`` the shortest series
(capped by ``max_ticks``), and tick ``t`` happens at ``origin + t * step``.
One marker per bed follows ``gap`` seconds after the last tick: a benign
value that moves the watermark past every real window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside import settings
from bedside.functions.timecols import epoch_micros, shift
from bedside.operators.sequence import dense_index
from bedside.session import materialize


def tick_series(
    prepared: DataFrame,
    *,
    key: str = settings.KEY,
    value: str = settings.VALUE,
    order: str = "seq",
    max_ticks: int | None = settings.MAX_TICKS,
    step_seconds: int = settings.TICK_SECONDS,
    origin: _dt.datetime = settings.ORIGIN,
    dealt_to: int | None = None,
) -> DataFrame:
    """``key, tick, value, event_time`` for the common ticks of every key.

    The common length is a scalar subquery (the smallest per-key count), not
    a join, and the per-key positions come from the distributed numbering.
    Rows numbered without gaps and dealt out in turn to ``dealt_to`` keys, as
    ``prepare_readings`` does, have their tick in their number and need no sort.
    """
    counts = prepared.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    shortest = F.min("_n")
    bound = F.least(shortest, F.lit(int(max_ticks))) if max_ticks is not None else shortest
    n_ticks = counts.select(bound.cast("bigint")).scalar()
    if dealt_to:
        ticked = prepared.withColumn("tick", F.floor(F.col(order) / F.lit(int(dealt_to))).cast("bigint"))
    else:
        ticked = dense_index(prepared.select(key, value, order), [order], name="tick", partition_by=[key])
    step = int(step_seconds) * 1_000_000
    start = epoch_micros(origin)
    return ticked.where(F.col("tick") < n_ticks).select(
        F.col(key),
        F.col("tick"),
        F.col(value),
        F.timestamp_micros(F.lit(start) + F.col("tick") * F.lit(step)).alias("event_time"),
    )


def series_markers(
    series: DataFrame,
    *,
    key: str = settings.KEY,
    value: str = settings.VALUE,
    gap_seconds: int = settings.MARKER_GAP_SECONDS,
    marker_value: float = settings.MARKER_VALUE,
) -> DataFrame:
    """One marker per key at tick ``n_ticks``, ``gap`` after the last tick's time."""
    last = series.agg(F.max("tick").alias("t"), F.max("event_time").alias("e"))
    last_tick = last.select("t").scalar()
    last_time = last.select("e").scalar()
    return series.select(key).distinct().select(
        F.col(key),
        (last_tick + 1).cast("bigint").alias("tick"),
        F.lit(float(marker_value)).alias(value),
        shift(last_time, int(gap_seconds) * 1_000_000).alias("event_time"),
    )


def end_markers(
    readings: DataFrame,
    *,
    key: str = settings.KEY,
    value: str = settings.VALUE,
    time: str = settings.TIME,
    gap_seconds: int = settings.MARKER_GAP_SECONDS,
    marker_value: float = settings.MARKER_VALUE,
) -> DataFrame:
    """One marker per distinct key (null once) at the latest event time plus ``gap``.

    The keys and the latest time come from one per-key aggregate, written
    once, so the readings are scanned a single time for both.
    """
    per_key = materialize(readings.groupBy(key).agg(F.max(time).alias("_latest")), "marker-keys")
    latest = per_key.select(F.max("_latest")).scalar()
    return per_key.select(
        F.col(key),
        F.lit(float(marker_value)).alias(value),
        shift(latest, int(gap_seconds) * 1_000_000).alias(time),
    )
