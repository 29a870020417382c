"""Whitened vectors against a decomposition of the whole covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bedside.llm import jobs, whitening
from tests.conftest import data_dir

NAN, INF = float("nan"), float("inf")


def expected(rows: dict[int, list | None]) -> tuple[dict, int, list[int], np.ndarray]:
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    fit = np.array(sorted({tuple(v) for v in whole.values()}), np.float64)
    sums = [int(s) for s in fit.sum(axis=0)]
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    return whole, len(fit), sums, values[::-1], axes[:, ::-1]


def check(got: list, rows: dict[int, list | None], components: int = 4) -> None:
    whole, n, sums, values, axes = expected(rows)
    assert sorted((r["vec_id"], r["component"]) for r in got) == [(i, k + 1) for i in sorted(whole) for k in range(components)]
    signs: dict[int, float] = {}
    for r in got:
        k = r["component"] - 1
        x = whole[r["vec_id"]]
        assert r["n"] == n and r["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9) and 0 <= r["identity_error"] < 1e-9
        want = (np.array(x) - np.array(sums) / n) @ axes[:, k] / math.sqrt(values[k])
        if abs(want) > 1e-3:
            signs.setdefault(k, math.copysign(1, want * r["whitened"]))
        assert r["whitened"] * signs.get(k, 1) == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_of_a_data_folder(spark, folder):
    rows = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").collect()}
    check(jobs.whitened_vectors(spark, data_dir(folder)).collect(), rows)


def test_odd_rows_and_copies(spark, tmp_path):
    """Made-up vectors on three axes of very different length, with copies and unusable rows."""
    rnd = np.random.default_rng(5)
    turned = np.linalg.qr(rnd.normal(size=(6, 6)))[0][:3]
    good = (rnd.normal(size=(80, 3)) * [4000, 60, 1]) @ turned
    good = [v.tolist() for v in good] + [[1000.0, 0.0, 0.0, 0.0, 0.0, -0.0]] * 50
    rows = dict(enumerate([*good, None, [NAN, *good[0][1:]], [INF, *good[0][1:]], [None, *good[0][1:]]]))
    table = spark.createDataFrame([(i, v, 1) for i, v in rows.items()], "vec_id long, embedding array<double>, width int")
    table.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    check(jobs.whitened_vectors(spark, str(tmp_path)).collect(), rows)


def test_flat_and_equal_vectors(spark):
    schema = "id long, vector array<bigint>"
    rows = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(9)] + [(90, [5, 5]), (91, [5, 5]), (92, []), (93, None)], schema)
    fitted = whitening.fit_whitening(rows)
    assert fitted[3].n == 9 and fitted[3].explained == pytest.approx([1]) and fitted[2].explained == []
    got = {r["id"]: r["whitened"] for r in whitening.whiten(rows, fitted).collect()}
    assert sum(got[i][0] ** 2 for i in range(9)) == pytest.approx(9)
    assert got[90] == got[92] == [] and got[93] is None
    assert whitening.fit_whitening(rows.limit(0)) == {} and whitening.whiten(rows.limit(0), {}).count() == 0


def test_sums_beyond_a_long(spark):
    rows = spark.createDataFrame([([2**62 + i, i],) for i in range(8)], "vector array<bigint>")
    assert whitening.fit_whitening(rows)[2].sums == [8 * 2**62 + 28, 28]
