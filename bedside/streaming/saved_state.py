"""What a stopped monitor still holds: the windows in its checkpointed state.

The first aggregation of the monitor keeps, for each open window, the parts from which
its mean is made (``bedside.functions.numeric``).  Spark's state reader gives them as
a table, without starting the query and without changing its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.functions.numeric import is_breach, mean_of_parts
from bedside.functions.timecols import duration_micros, shift
from bedside.operators.alerts import alert_windows
from bedside.streaming.monitor import MonitorRun, MonitorSettings, read_report

# Spark numbers the stateful operators from the end of the query: 0 is the breach memory.
_WINDOWS = 1
# The fields of a window's state in their order; Spark names them by function alone.
_STATE = {
    "n_values": "count",
    "n_cents": "count",
    "n_rest": "count",
    "cents": "sum",
    "no_cents": "isEmpty",
    "rest": "sum",
    "no_rest": "isEmpty",
    "floating_sum": "sum",
    "floating_n": "count",
    "n": "count",
}


def open_windows(spark: SparkSession, run: MonitorRun, cfg: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Key, ``window_start``, mean and row count of every window that is not yet reported."""
    state = spark.read.format("statestore").option("operatorId", _WINDOWS).load(run.checkpoint_dir)
    fields = state.schema["value"].dataType
    if fields.fieldNames() != list(_STATE.values()):
        raise ValueError(f"the state of {run.checkpoint_dir} isn't that of the monitor's windows: {fields.fieldNames()}")
    named = ", ".join(f"{name}: {field.dataType.simpleString()}" for name, field in zip(_STATE, fields))
    parts = state.select("key.*", F.col("value").cast(f"struct<{named}>").alias("value")).select(cfg.key, "window", "value.*")
    floating = F.when(F.col("floating_n") > 0, F.col("floating_sum") / F.col("floating_n"))
    mean = mean_of_parts(*[F.col(c) for c in ("n_values", "n_cents", "n_rest", "cents", "rest")], floating)
    return parts.select(cfg.key, F.col("window.start").alias("window_start"), mean.alias(cfg.avg_col), "n")


def unseen_alerts(spark: SparkSession, run: MonitorRun, cfg: MonitorSettings = MonitorSettings()) -> DataFrame:
    """The open windows, with ``unseen_alert``: whether the window completes a sustained breach.

    The windows before it may be open or reported.  Only the reported ones
    that end where the open ones begin are read for that.
    """
    still_open = open_windows(spark, run, cfg)
    reach = -duration_micros(cfg.window) * (cfg.consecutive - 1)
    first = still_open.agg(shift(F.min("window_start"), reach)).scalar()
    reported = read_report(spark, run, cfg).where(F.col("window_start") >= first)
    columns = [cfg.key, "window_start", cfg.avg_col]
    windows = still_open.select(*columns).union(reported.select(*columns)).where(is_breach(cfg.avg_col, cfg.threshold))
    alerts = alert_windows(windows, key=cfg.key, threshold=cfg.threshold, consecutive=cfg.consecutive, window=cfg.window, avg_col=cfg.avg_col)
    # Counted together, so that a null key meets its like.
    raised = alerts.select(cfg.key, F.col("curr_window_start").alias("window_start"), F.lit(True).alias("unseen_alert"))
    both = still_open.unionByName(raised, allowMissingColumns=True).groupBy(cfg.key, "window_start")
    both = both.agg(F.max(cfg.avg_col).alias(cfg.avg_col), F.max("n").alias("n"), F.coalesce(F.max("unseen_alert"), F.lit(False)).alias("unseen_alert"))
    return both.where("n is not null")
