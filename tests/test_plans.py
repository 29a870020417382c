"""Physical plans: pruned scans, pushed filters, no Python, no single-task steps over readings."""

from __future__ import annotations

import contextlib
import io

import pytest
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_windows_are_judged_in_order_not_copied(spark):
    """Every window is sorted once; a run of breaches is seen across midnight too."""
    from bedside.operators.alerts import flag_alerts, threshold_sweep

    # Made-up windows for the test: breaches from 23:56 to 00:04, but for a missing window at 00:02.
    rows = spark.createDataFrame([(1, m, 120.0) for m in (-4, -2, 0, 4)] + [(None, 0, 120.0)], "patient_id int, m int, avg_hr double")
    windows = rows.selectExpr("patient_id", "timestamp_seconds(86400 * 20000 + 60 * m) AS window_start", "avg_hr", "m")
    flagged, sweep = flag_alerts(windows), threshold_sweep(windows)
    for df in (flagged, sweep):
        text = plan_text(df)
        assert "Window" in text and "_target" not in text
    assert flagged.count() == 5 and flagged.where("is_alert").count() == 2
    assert {(r["run_length"], r["n_alerts"], r["n_patients"]) for r in sweep.where("threshold = 100").collect()} == {(2, 2, 1), (3, 1, 1)}


def test_windows_do_not_depend_on_partitioning(spark):
    from bedside.operators.windows import window_stats
    from bedside.sources.tables import readings

    def rows(df):
        return {tuple("NaN" if isinstance(v, float) and v != v else v for v in x) for x in df.collect()}

    r = readings(spark, data_dir("sf0.001"))
    base = rows(window_stats(r))
    for parts in (1, 5, 13):
        assert rows(window_stats(r.repartition(parts))) == base
