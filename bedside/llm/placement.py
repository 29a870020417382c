"""Placement of rows on weighted shards through a region / rack / shard tree.

At each level every child draws an exponential waiting time from a hash of
the row's key and the child's path, divided by the child's weight; the
shortest time wins.  A child therefore receives rows in proportion to its
weight, and changing one weight moves rows only into or out of that child:
all other waiting times stay as they were.  The draws are column expressions,
so placing a row needs no shuffle and no lookup table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside.operators.sequence import dense_index

_UNIT = float(1 << 53)


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  A leaf has a ``shard`` number and a ``weight``."""

    name: str
    weight: float = 0.0
    shard: int | None = None
    children: tuple["Node", ...] = field(default=())

    @property
    def total(self) -> float:
        return self.weight if self.shard is not None else sum(c.total for c in self.children)


def tree_of(shards: int, regions: int = 2, racks: int = 2, per_rack: int = 2) -> Node:
    """A tree of equal shards: full regions first, each further shard in a region of its own.

    With a region of its own, an added shard takes rows only into itself; a
    shard added to an existing region would also draw rows to its siblings.
    """
    numbers = iter(range(shards))
    tops = []
    for g in range(regions):
        rows = []
        for r in range(racks):
            leaves = tuple(Node(f"shard-{s}", 1.0, s) for _, s in zip(range(per_rack), numbers))
            if leaves:
                rows.append(Node(f"rack-{r}", children=leaves))
        if rows:
            tops.append(Node(f"region-{g}", children=tuple(rows)))
    tops += [
        Node(f"region-{regions + i}", children=(Node("rack-0", children=(Node(f"shard-{s}", 1.0, s),)),))
        for i, s in enumerate(numbers)
    ]
    return Node("root", children=tuple(tops))


def _waiting_time(key: Column, path: str, weight: float) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(_UNIT)) / F.lit(weight)


def shard_of(key: Column, node: Node, path: str = "") -> Column:
    """The shard number ``key`` is placed on; null keys all have the same place."""
    path = f"{path}/{node.name}"
    if node.shard is not None:
        return F.lit(node.shard)
    live = [c for c in node.children if c.total > 0]
    if not live:
        raise ValueError(f"{path} has no child with a positive weight")
    if len(live) == 1:
        return shard_of(key, live[0], path)
    draws = [F.struct(_waiting_time(key, f"{path}/{c.name}", c.total).alias("t"), F.lit(i).alias("i")) for i, c in enumerate(live)]
    winner = F.least(*draws)["i"]
    placed = F.lit(None).cast("int")
    for i, c in reversed(list(enumerate(live))):
        placed = F.when(winner == i, shard_of(key, c, path)).otherwise(placed)
    return placed


def place_documents(docs: DataFrame, tree: Node, grown: Node, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row by its key and number the rows of each shard.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` in ``tree``, ``slot`` (0-based and gapless within the shard, in key
    order) and ``grown_shard`` in ``grown``.  A null text counts as empty.  Rows
    that share a key share a shard and take neighbouring slots.  Other
    columns are not read.
    """
    placed = docs.select(
        F.col(key).alias("_key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
    ).withColumns({"shard": shard_of(F.col("_key"), tree), "grown_shard": shard_of(F.col("_key"), grown)})
    slotted = dense_index(placed, ["_key", "text_crc32", "size"], name="slot", partition_by=["shard"])
    return slotted.select(F.col("_key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")
