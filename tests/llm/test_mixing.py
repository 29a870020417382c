"""Mixing: targets by repeated sharing, and documents rounded so that sources meet them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bedside.llm.mixing import mix_sources, source_targets, take_copies
from tests.llm.rows import documents, prose


def shared(sizes: dict, weights: tuple, cap: float) -> dict:
    """Share by weight, cut at the cap and share the excess again, until no source is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, rest = {}, list(names), float(sum(sizes.values()))
    while free:
        unit = rest / sum(weight[s] for s in free)
        over = [s for s in free if unit * weight[s] > cap * sizes[s]]
        if not over:
            return target | {s: unit * weight[s] for s in free}
        for s in over:
            target[s] = cap * sizes[s]
            rest -= target[s]
            free.remove(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 1000, None: 5}, {"a": 1}, {"b": 0, "a": 7, "é": 90, "z": 91, "y": 3, "x": 400}, {"a": 0}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(table, (5.0, 2.0, 1.0), 3.0).collect()}
    assert got == pytest.approx(shared(sizes, (5, 2, 1), 3))


def test_sources_meet_their_targets(spark):
    texts = [prose(i, 3 + i * 7 % 90) for i in range(1500)] + [None, "", " \n", "one"]
    sources = ["hot" if i % 3 else ["a", "b", None][i % 9 // 3] for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    got = mix_sources(docs).toPandas()
    assert len(got) == len(texts)
    sizes = [len((t or "").split()) for t in texts]
    assert list(got.sort_values("doc_id")["size"]) == sizes
    assert got["copies"].between(0, 3).all()
    for _, rows in got.groupby("source", dropna=False):
        assert abs((rows["size"] * rows["copies"]).sum() - rows["target"].iloc[0]) <= 95
    again = mix_sources(docs.repartition(7)).toPandas()
    key = ["doc_id"]
    assert list(got.sort_values(key)["copies"]) == list(again.sort_values(key)["copies"])


def test_rows_with_one_key_are_one_unit(spark):
    docs = documents(spark, [prose(1, 5)] * 40).withColumn("doc_id", F.lit(None).cast("long"))
    got = mix_sources(docs).collect()
    assert len(got) == 1 and (got[0]["n_rows"], got[0]["size"], got[0]["copies"]) == (40, 200, 1)
    assert mix_sources(docs.limit(0)).count() == 0


def test_rows_are_repeated_as_often_as_they_have_copies(spark):
    docs = documents(spark, [prose(i, 3 + i % 40) for i in range(400)] + [None, ""], [["a", "b", None, "c", "a"][i % 5] for i in range(402)])
    copies = {r["doc_id"]: r["copies"] for r in mix_sources(docs).collect() if r["copies"]}
    assert len(set(copies.values())) > 1
    taken = take_copies(docs)
    assert taken.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in taken.groupBy("doc_id").count().collect()} == copies
    assert taken.distinct().count() == len(copies) and take_copies(docs.limit(0)).count() == 0
