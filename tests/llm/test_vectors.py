"""Vector links and top-k products against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bedside.llm import near_vectors, top_products

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, links int"
ODD = [None, [], [0.0] * 12, [1.0] * 11 + [NAN], [1.0] * 11 + [INF], [1.0] * 11 + [None], [1.0] * 5, [2.0] * 5, [3e38] * 12, [1e-30] * 12]


def table(spark, seed: int = 0):
    """Clusters of close vectors, copies, scaled copies and odd rows; made up for the test."""
    rnd = np.random.default_rng(seed)
    rows = []
    for centre in rnd.normal(size=(25, 12)):
        rows += [(centre + rnd.normal(size=12) * s).astype(np.float32).tolist() for s in (0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.35)]
    rows += rows[:9] + [[-x for x in rows[3]], [2 * x for x in rows[4]], *ODD, *ODD]
    return spark.createDataFrame([(i, v, None if i % 31 == 0 else i % 2, 0) for i, v in enumerate(rows)], SCHEMA)


def usable(v) -> bool:
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("block", [2048, 16])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "_BLOCK", block)
    df = table(spark)
    rows = df.collect()
    links, root = {r["vec_id"]: 0 for r in rows}, {r["vec_id"]: r["vec_id"] for r in rows}
    good = [r for r in rows if r["label"] is not None and usable(r["embedding"]) and any(r["embedding"])]
    for n, a in enumerate(good):
        for b in good[:n]:
            u, v = np.array(a["embedding"]), np.array(b["embedding"])
            if a["label"] == b["label"] and len(u) == len(v) and u @ v / math.sqrt(u @ u) / math.sqrt(v @ v) >= 0.93:
                links[a["vec_id"]] += 1
                links[b["vec_id"]] += 1
                low, high = sorted((root[a["vec_id"]], root[b["vec_id"]]))
                root = {k: low if r == high else r for k, r in root.items()}
    assert sum(links.values()) > 100
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors.near_duplicate_vectors(df).collect()}
    assert got == {i: (links[i], root[i], root[i] == i) for i in links}
    assert near_vectors.near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("rows_per_block", [8192, 40])
def test_products_equal_all_pairs(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(top_products, "_ROWS", rows_per_block)
    monkeypatch.setattr(top_products, "_QUERIES", rows_per_block // 4)
    rows = [(r["vec_id"], [float(math.floor(256 * x)) for x in r["embedding"]]) for r in table(spark, 4).collect() if usable(r["embedding"]) and max(r["embedding"]) < 1e9]
    df = spark.createDataFrame([*rows, (None, [1.0] * 12), (9999, None), (9998, [])], "id long, vector array<double>")
    want = []
    for i, q in rows:
        if i % 5 == 0:
            scores = sorted((-int(np.dot(q, v)), j) for j, v in rows if j != i and len(v) == len(q))
            want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:5])]
    got = top_products.top_products(df, df.where("id % 5 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_products.top_products(df, df.limit(0)).count() == 0
