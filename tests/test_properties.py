"""Properties of the alert and numbering operators on generated series.

The series are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from bedside.operators import alerts as al
from bedside.operators.sequence import dense_index

ORIGIN = dt.datetime(2026, 6, 14, tzinfo=dt.timezone.utc)


def _windows(spark, flags_by_key):
    rows = []
    for key, flags in flags_by_key.items():
        for i, high in enumerate(flags):
            if high is None:
                continue
            start = ORIGIN + dt.timedelta(minutes=2 * i)
            rows.append((key, start, start + dt.timedelta(minutes=2), 120.0 if high else 80.0, 1))
    return spark.createDataFrame(
        rows, "patient_id int, window_start timestamp, window_end timestamp, avg_hr double, n bigint"
    )


def _expected_alerts(flags, n):
    """Brute force: every window whose n - 1 predecessors exist and breach, as it does."""
    count = 0
    for i in range(len(flags)):
        if i >= n - 1 and all(flags[j] for j in range(i - n + 1, i + 1)):
            count += 1
    return count


@settings(max_examples=12, deadline=None)
@given(
    st.dictionaries(
        st.sampled_from([1, 2, 3, None]),
        st.lists(st.sampled_from([True, False, None]), min_size=1, max_size=12),
        min_size=1,
        max_size=3,
    ),
    st.integers(min_value=1, max_value=3),
)
def test_alert_count_matches_brute_force(spark, flags_by_key, n):
    windows = _windows(spark, flags_by_key)
    got = al.alert_windows(windows, consecutive=n).groupBy("patient_id").count().collect()
    got = {r[0]: r[1] for r in got}
    for key, flags in flags_by_key.items():
        assert got.get(key, 0) == _expected_alerts(flags, n)


def test_run_of_l_windows_gives_l_minus_n_plus_one(spark):
    for length in (1, 2, 5):
        for n in (2, 3):
            windows = _windows(spark, {7: [True] * length})
            assert al.alert_windows(windows, consecutive=n).count() == max(0, length - n + 1)
            runs = al.breach_runs(windows).collect()
            assert [(r["n_windows"], r["n_alerts"]) for r in runs] == [(length, length - 1)]


def test_alerts_do_not_depend_on_partitioning(spark):
    flags = {1: [True, True, False, True, True, True], 2: [True, None, True, True], None: [True, True]}
    windows = _windows(spark, flags)
    base = {tuple(r) for r in al.sustained_alerts(windows).collect()}
    for parts in (1, 3, 7):
        assert {tuple(r) for r in al.sustained_alerts(windows.repartition(parts)).collect()} == base


def test_dense_index_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).selectExpr("id", "(id * 7919) % 97 AS k", "(id * 31) % 13 AS v").repartition(9)
    numbered = dense_index(df, ["k", "v", "id"], name="seq").collect()
    seqs = sorted(r["seq"] for r in numbered)
    assert seqs == list(range(5000))
    ordered = sorted(numbered, key=lambda r: (r["k"], r["v"], r["id"]))
    assert [r["seq"] for r in ordered] == list(range(5000))
    per_key = dense_index(df, ["id"], name="pos", partition_by=["k"]).collect()
    by_key: dict = {}
    for r in per_key:
        by_key.setdefault(r["k"], []).append((r["id"], r["pos"]))
    for rows in by_key.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(len(rows)))
