"""Tell rows that can't have a wanted id, so that their texts need not be shuffled.

The hashes of the wanted ids set bits in a bitmap of fixed size, which is broadcast: 8 MB
however many ids there are.  A row whose bit is not set has none of them.  Of the
others a few are there by chance, so an exact join decides.  With more than about
a hundred million ids most bits are set and most rows go through that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 26


def _place(*key: Column | str) -> Column:
    """The bit of a key, from 1."""
    return F.pmod(F.xxhash64(*key), F.lit(_BITS)) + 1


def may_have(rows: DataFrame, key: list[str], wanted: DataFrame, into: str = "_may_have") -> DataFrame:
    """``rows`` with ``into``: false only if no row of ``wanted`` has the same ``key``, where null equals null.

    Columns of one name must be of one type in both.
    """
    bits = wanted.select(_place(*key).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("_filter_bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_filter_bits"))
    at = F.bitmap_bit_position(_place(*key))
    byte = F.conv(F.hex(F.substring("_filter_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    marked = rows.withColumn("_filter_bucket", F.bitmap_bucket_number(_place(*key))).join(F.broadcast(bits), "_filter_bucket", "left")
    return marked.select(*rows.columns, found.alias(into))
