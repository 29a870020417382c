"""Sustained-breach alerts and what is derived from them.

An alert fires for a breaching window whose ``consecutive - 1`` preceding
windows, at exact window steps, also breach.  Instead of ordering each key's
windows, every breaching window is copied forward to the ``consecutive``
window starts it supports and the copies are counted per ``(key, start)``:
one hash-distributed aggregation with map-side combining, so a key with a
third of all rows does not land in one task.  A run of L breaching windows
gives L - consecutive + 1 alerts; there is no cool-down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bedside import settings
from bedside.functions.numeric import breach_level, is_breach, round_half_even
from bedside.functions.timecols import duration_micros, shift


def _forward_copies(df: DataFrame, time_col: str, steps: int, window_micros: int) -> DataFrame:
    """One row per input row and step k in [0, steps): ``target = time + k * window``."""
    return df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))).withColumn(
        "_target", shift(time_col, F.col("_k") * F.lit(window_micros))
    )


# Windows of one key that are put in order together: a day of 2-minute windows.
_BLOCK = 720


def _time_blocks(windows: DataFrame, key: str, steps: int, window_micros: int) -> tuple[DataFrame, Callable[[int], WindowSpec]]:
    """Windows cut into blocks of time, and the frame of a window's last n ones, itself included.

    To judge every window rather than the few that breach, sorting them takes much less
    memory than counting copies.  A block also holds the last ``steps - 1`` windows
    before it; ``_own`` is false for these.
    """
    number = F.floor(F.unix_micros("window_start") / F.lit(window_micros))
    blocks = F.sequence(F.floor(F.col("_number") / F.lit(_BLOCK)), F.floor((F.col("_number") + F.lit(steps - 1)) / F.lit(_BLOCK)))
    rows = windows.withColumn("_number", number).withColumn("_block", F.explode(blocks))
    rows = rows.withColumn("_own", F.col("_block") == F.floor(F.col("_number") / F.lit(_BLOCK)))
    in_time = Window.partitionBy(key, "_block").orderBy("_number")
    return rows, lambda n: in_time.rangeBetween(1 - n, 0)


def alert_windows(
    windows: DataFrame,
    *,
    key: str = settings.KEY,
    threshold: float = settings.THRESHOLD,
    consecutive: int = settings.CONSECUTIVE,
    window: str = settings.WINDOW,
    avg_col: str = settings.AVG,
    extra_keys: tuple[str, ...] = (),
    unique_windows: bool = True,
) -> DataFrame:
    """Alerts with the later window's unrounded mean.

    Columns: ``extra_keys``, key, prev_window_start, curr_window_start,
    ``avg_col``.  With ``unique_windows`` the input holds one row per key and
    window start, as ``window_stats`` makes it.  Otherwise (stored reports,
    where a null key may appear twice) the copies are merged first: a window
    breaches when any copy does and reports the largest mean.
    """
    if consecutive < 1:
        raise ValueError("consecutive must be at least 1")
    wm = duration_micros(window)
    groups = [*extra_keys, key]
    breaches = windows.where(is_breach(avg_col, threshold)).select(*groups, "window_start", avg_col)
    if not unique_windows:
        breaches = breaches.groupBy(*groups, "window_start").agg(F.max(avg_col).alias(avg_col))
    copies = _forward_copies(breaches, "window_start", consecutive, wm)
    counted = copies.groupBy(*groups, "_target").agg(
        F.count(F.lit(1)).alias("_hits"),
        F.max(F.when(F.col("_k") == 0, F.col(avg_col))).alias(avg_col),
    )
    return counted.where(F.col("_hits") == consecutive).select(
        *groups,
        shift("_target", -wm).alias("prev_window_start"),
        F.col("_target").alias("curr_window_start"),
        F.col(avg_col),
    )


def sustained_alerts(
    windows: DataFrame,
    *,
    key: str = settings.KEY,
    threshold: float = settings.THRESHOLD,
    consecutive: int = settings.CONSECUTIVE,
    window: str = settings.WINDOW,
    avg_col: str = settings.AVG,
    extra_keys: tuple[str, ...] = (),
    unique_windows: bool = True,
) -> DataFrame:
    """Alerts as the monitor logs them: the mean rounded to 2 decimals, halves to even."""
    alerts = alert_windows(
        windows,
        key=key,
        threshold=threshold,
        consecutive=consecutive,
        window=window,
        avg_col=avg_col,
        extra_keys=extra_keys,
        unique_windows=unique_windows,
    )
    return alerts.withColumn(avg_col, round_half_even(avg_col, 2))


def flag_alerts(
    windows: DataFrame,
    *,
    key: str = settings.KEY,
    threshold: float = settings.THRESHOLD,
    consecutive: int = settings.CONSECUTIVE,
    window: str = settings.WINDOW,
    avg_col: str = settings.AVG,
) -> DataFrame:
    """Key and start of every window, with ``is_breach`` and ``is_alert``."""
    judged = windows.select(key, "window_start", is_breach(avg_col, threshold).alias("is_breach"))
    step = duration_micros(window)
    rows, recent = _time_blocks(judged, key, consecutive, step)
    flagged = rows.withColumn("is_alert", F.count_if("is_breach").over(recent(consecutive)) == consecutive)
    return flagged.where("_own").select(key, "window_start", "is_breach", "is_alert")


def breach_runs(
    windows: DataFrame,
    *,
    key: str = settings.KEY,
    threshold: float = settings.THRESHOLD,
    window: str = settings.WINDOW,
    avg_col: str = settings.AVG,
) -> DataFrame:
    """Maximal runs of adjacent breaching windows per key.

    Gaps-and-islands: the window index minus the breach's rank within its key
    is constant along a run.  The rank is taken over breaching windows of one
    key, bounded by its time span, and the runs are then a plain aggregation.
    """
    wm = duration_micros(window)
    by_key = Window.partitionBy(key).orderBy("window_start")
    island = F.floor(F.unix_micros("window_start") / F.lit(wm)) - F.row_number().over(by_key)
    return (
        windows.where(is_breach(avg_col, threshold))
        .withColumn("_island", island)
        .groupBy(key, "_island")
        .agg(
            F.min("window_start").alias("run_start"),
            F.max("window_end").alias("run_end"),
            F.count(F.lit(1)).alias("n_windows"),
            F.max(avg_col).alias("peak_" + avg_col),
        )
        .select(
            key,
            "run_start",
            "run_end",
            "n_windows",
            (F.col("n_windows") - 1).alias("n_alerts"),
            "peak_" + avg_col,
        )
    )


def alert_summary(alerts: DataFrame, *, key: str = settings.KEY, avg_col: str = settings.AVG) -> DataFrame:
    """Per key: alert count, first and last alert window, highest alerting mean.

    ``alerts`` carries the unrounded means (``alert_windows``).
    """
    return alerts.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.min("curr_window_start").alias("first_alert_start"),
        F.max("curr_window_start").alias("last_alert_start"),
        F.max(avg_col).alias("max_" + avg_col),
    )


def threshold_sweep(
    windows: DataFrame,
    *,
    thresholds: tuple[float, ...] = (90.0, 100.0, 110.0, 120.0),
    run_lengths: tuple[int, ...] = (2, 3),
    key: str = settings.KEY,
    window: str = settings.WINDOW,
    avg_col: str = settings.AVG,
) -> DataFrame:
    """Alert and alerting-key counts for every threshold and run length.

    One pass: the lowest level over a key's last N windows decides, for every
    threshold at once, whether N adjacent windows breach.  Null and NaN
    means count as -infinity, so they never breach.  ``windows`` holds one
    row per key and window start, as ``window_stats`` makes it.
    """
    level = windows.select(key, "window_start", breach_level(avg_col).alias("_level"))
    rows, recent = _time_blocks(level, key, max(run_lengths), duration_micros(window))
    lowest = {
        f"_min{n}": F.when(F.count(F.lit(1)).over(recent(n)) == n, F.min("_level").over(recent(n))) for n in run_lengths
    }
    per_window = rows.withColumns(lowest).where("_own")
    settings_grid = [(float(t), int(n)) for t in thresholds for n in run_lengths]
    fires = [F.col(f"_min{n}") > F.lit(t) for t, n in settings_grid]
    # Alerts per key and setting: one aggregation with a column per setting.
    per_key = per_window.groupBy(key).agg(
        *[F.count_if(f).alias(f"_a{i}") for i, f in enumerate(fires)]
    )
    stacked = per_key.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("threshold"), F.lit(n).alias("run_length"), F.col(f"_a{i}").alias("_n")
                    )
                    for i, (t, n) in enumerate(settings_grid)
                ]
            )
        ).alias("s")
    ).select("s.*")
    # A null key is one group of per_key, so it counts once among the keys.
    counted = stacked.groupBy("threshold", "run_length").agg(
        F.sum("_n").alias("n_alerts"), F.count_if(F.col("_n") > 0).alias("n_patients")
    )
    grid = windows.sparkSession.createDataFrame(settings_grid, "threshold double, run_length int")
    return grid.join(counted, ["threshold", "run_length"], "left").select(
        "threshold",
        "run_length",
        F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"),
        F.coalesce("n_patients", F.lit(0)).cast("bigint").alias("n_patients"),
    )


def first_alerts(
    alerts: DataFrame,
    *,
    k: int = 15,
    order: tuple = ("curr_window_start",),
) -> DataFrame:
    """The first ``k`` alerts in the given order, with their place as ``rank``.

    ``order`` holds column names or sort expressions.  The global sort is cut
    to ``k`` rows before the rank is numbered, so only k rows meet in one task.
    """
    top = alerts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", *alerts.columns)
