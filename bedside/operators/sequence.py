"""Gap-free row numbering in a global or per-key order, without one big task.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Here the rows are range-partitioned and sorted by the order instead;
each task numbers its own rows, and a small table of per-partition (and per
key) counts gives every partition its offset.  The count table has one row
per partition and key fragment, so it is small enough to broadcast whatever
the data volume (per key, one row per key fragment), and a hot key is split across as many partitions as the
range partitioner gives it.

The sorted rows and their ids are written once as a table in the session's
checkpoint folder before the counts are taken: the count table and the
numbered rows must see the very same ids, and a recomputed range
partitioner may sample different boundaries.  An id encodes its partition
and its place in it, so the table can be read back in any layout.  The numbering is
deterministic when the order is total or when rows that tie are identical,
which is the case for every caller in this package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedside.session import work_dir

_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def dense_index(
    df: DataFrame,
    order: list[str | Column],
    *,
    name: str = "seq",
    partition_by: list[str] | None = None,
    start: int = 0,
) -> DataFrame:
    """Add ``name``: the 0-based (or ``start``-based) position of each row.

    With ``partition_by`` the position restarts for every key; keys compare
    null-safely, so a null key is numbered like any other.
    """
    keys = list(partition_by or [])
    key_cols = [F.col(k) for k in keys]
    sort_cols = key_cols + [F.col(o) if isinstance(o, str) else o for o in order]
    spark = df.sparkSession
    table = work_dir(spark, "numbering")
    df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id()).write.parquet(table)
    sorted_df = spark.read.parquet(table).withColumn("_part", F.shiftright("_mid", _SHIFT))

    # Rows per (partition, key) and the first id in it: one row per fragment.
    frag_keys = [f"_key{i}" for i in range(len(keys))]
    frags = sorted_df.groupBy(F.col("_part").alias("_fpart"), *[F.col(k).alias(a) for k, a in zip(keys, frag_keys)]).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")
    )
    # Offsets of each fragment within its key (or globally): a running sum
    # over the fragment table, which is partitioned by key and ordered by
    # partition, so it stays small and spreads across keys.
    frag_order = Window.partitionBy(*frag_keys).orderBy("_fpart") if keys else Window.orderBy("_fpart")
    frags = frags.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(frag_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_cnt")

    cond = [F.col("_part") == F.col("_fpart")] + [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, frag_keys)]
    # Without keys the fragment table has one row per partition and is
    # broadcast; with keys it grows with the number of keys, so adaptive
    # execution picks the join from its measured size.
    joined = sorted_df.join(F.broadcast(frags) if not keys else frags, cond, "inner")
    index = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(start)
    return joined.select(*df.columns, index.cast("bigint").alias(name))
