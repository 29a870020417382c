"""The filter loses no row with a wanted id and most of the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from bedside.llm.id_filter import may_have


def test_rows_with_wanted_ids_are_marked(spark):
    ids = spark.range(-500, 20_000).select("id", F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("source"))
    wanted = ids.where("id % 7 = 0")
    marked = may_have(ids.withColumn("bits", F.lit("x")), ["id", "source"], wanted)
    assert marked.columns == ["id", "source", "bits", "_may_have"] and marked.count() == ids.count()
    assert marked.where("id % 7 = 0 and not _may_have").count() == 0
    assert marked.where("id % 7 != 0 and _may_have").count() < 50
    assert may_have(ids, ["id"], wanted.limit(0)).where("_may_have").count() == 0
