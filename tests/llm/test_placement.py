"""Shard placement: growth moves rows only into the new shard, weights are kept, slots have no gap."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from bedside.llm.placement import Node, place_documents, shard_of, tree_of
from tests.llm.rows import ODD, documents


def test_rows_and_sizes(spark):
    got = place_documents(documents(spark, ODD * 20), tree_of(8), tree_of(9)).toPandas()
    assert len(got) == len(ODD) * 20
    for r in got.itertuples():
        data = (ODD[r.doc_id % len(ODD)] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 8)
    for _, rows in got.groupby("shard"):
        assert sorted(rows["slot"]) == list(range(len(rows)))


def test_every_added_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(4000)
    before = None
    for n in range(8, 13):
        now = [r[0] for r in keys.orderBy("id").select(shard_of(F.col("id"), tree_of(n))).collect()]
        share = Counter(now)
        assert all(abs(share[s] - 4000 / n) < 130 for s in range(n))
        if before:
            assert all(a == b or b == n - 1 for a, b in zip(before, now))
        before = now


def test_a_new_weight_moves_rows_only_in_or_out_of_its_subtree(spark):
    def tree(weight: float) -> Node:
        west = Node("west", children=(Node("a", 1.0, 0), Node("b", weight, 1)))
        return Node("root", children=(west, Node("east", children=(Node("c", 1.0, 2), Node("d", 2.0, 3)))))

    moved = spark.range(4000).select(shard_of(F.col("id"), tree(1.0)).alias("a"), shard_of(F.col("id"), tree(2.0)).alias("b")).where("a != b").collect()
    assert moved and all(r["b"] in (0, 1) for r in moved)


def test_empty_table_and_equal_keys(spark):
    docs = documents(spark, ["a", "b"])
    assert place_documents(docs.limit(0), tree_of(8), tree_of(9)).count() == 0
    same = place_documents(docs.withColumn("doc_id", F.lit(None).cast("long")), tree_of(8), tree_of(9)).collect()
    assert len({r["shard"] for r in same}) == 1 and {r["slot"] for r in same} == {0, 1}
