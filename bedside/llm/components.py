"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest node reachable, for every node with a link.

    ``links`` has two columns of ids; direction, repeats and loops don't matter.
    Each pass first ties every node's larger neighbours to its smallest one,
    then its smaller neighbours, and the number of passes grows with the
    logarithm of a component's size.  Every pass is written to the checkpoint
    folder, so the plan stays short and a lost executor costs one pass.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi != lo").distinct()
    edges, mark = materialize(edges, "links"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.shiftright(F.xxhash64("hi", "lo"), 20))).first()
        if now == mark:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component_id")).union(edges.select("lo", "lo").distinct())
        mark = now
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        large = materialize(large, "links")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = materialize(small.union(least.select("hi", "m")).distinct(), "links")
