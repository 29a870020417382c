"""The prefix trie of conversations: which ones begin with the same turns.

A node stands for a sequence of turns with which at least one conversation begins.
Sequences of turn ids are dealt to shards by range, so conversations with a common
beginning are neighbours.  A shard sets them as rows of padded matrices, a few turns
wide at a time, and sorts them.  Where a turn differs from the one above, a node
starts, in that column and in all that follow; sums from start to start give every
depth's nodes, and sums over the children give what lies below a node.

Only nodes on the first and last row of a shard can continue in its neighbours.
They carry a key, by which their parts are added up; what both sides of a border
counted is taken off again.  All other nodes are final when their shard is done.

Equal conversations count as one row from the start, so a sequence that a large part of
them share is no burden to one shard.  A turn is known by a 64-bit hash of role and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedside.session import materialize

#: Turns that a shard holds, as far as the range partitioner's sample is right, and columns of a matrix.
_SHARD_TURNS = 100_000
_WIDTH = 16
_NODE = ("conv_id", "depth", "parent_conv_id", "first_end", "key", "parent_key", "n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_SUMS = _NODE[6:]
_FIELDS = ", ".join(f"{name} long" for name in _NODE)
_BORDER = pa.struct([("shard", pa.int64()), ("is_last", pa.bool_()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))])


def gather_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key and ``turns``, an array of (role, text) by turn number.

    A null number comes first, equal ones are ordered by role and text.  Null
    roles and texts become empty; rows with a null key are left out.
    """
    filled = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    gathered = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(filled)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def turn_ids(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """``conv_id``, ``ids`` and ``sizes`` in code points of every conversation's turns."""
    filled = lambda t, name: F.coalesce(t[name], F.lit(""))
    every = F.coalesce(turns, F.array())
    ids = F.transform(every, lambda t: F.xxhash64(filled(t, "role"), filled(t, "text")))
    sizes = F.transform(every, lambda t: F.length(filled(t, "text")).cast("long"))
    return conversations.select(F.col(key).cast("long").alias("conv_id"), ids.alias("ids"), sizes.alias("sizes")).where("conv_id is not null")


def _trie(lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray, convs: np.ndarray, counts: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The nodes of distinct sequences by depth, the root first, and the last node of each sequence.

    ``ids`` and ``sizes`` hold the turns of all sequences one after another; ``convs`` and
    ``counts`` tell the smallest conversation of each and how many there are.
    """
    starts = np.r_[0, lengths.cumsum()[:-1]]
    ranks = np.unique(ids, return_inverse=True)[1] + 1  # 0 is left for the padding
    node = np.zeros(len(lengths), np.int64)
    levels = [(np.array([-1]), counts.sum(keepdims=True), convs.min(keepdims=True), np.array([0]))]
    total = 1
    for left in range(0, int(lengths.max()), _WIDTH):
        rows = np.flatnonzero(lengths > left)
        columns = np.arange(left, min(left + _WIDTH, int(lengths.max())))
        inside = columns < lengths[rows, None]
        matrix = np.where(inside, ranks[np.where(inside, starts[rows, None] + columns, 0)], 0)
        order = np.lexsort((*matrix.T[::-1], node[rows]))
        rows, matrix = rows[order], matrix[order]
        changed = np.ones(matrix.shape, bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[1:, 0] |= node[rows[1:]] != node[rows[:-1]]
        changed = np.logical_or.accumulate(changed, axis=1)
        for k, column in enumerate(columns):
            at = np.flatnonzero(changed[:, k])
            real = matrix[at, k] > 0
            first = rows[at[real]]
            n, conv = np.add.reduceat(counts[rows], at), np.minimum.reduceat(convs[rows], at)
            levels.append((node[first], n[real], conv[real], sizes[starts[first] + column]))
            numbers = np.full(len(at), -1)
            numbers[real] = np.arange(total, total + len(first))
            numbers = numbers[changed[:, k].cumsum() - 1]
            node[rows[numbers >= 0]] = numbers[numbers >= 0]
            total += len(first)

    parent, n_convs, conv_id, size = (np.concatenate(x) for x in zip(*levels))
    n_ends, first_end = np.zeros(total, np.int64), np.full(total, -1)
    n_ends[node], first_end[node] = counts, convs
    children = np.bincount(parent[1:], minlength=total)
    leaves, saved = (children == 0).astype(np.int64), (n_convs - 1) * size
    borders = np.cumsum([0, *(len(x[0]) for x in levels)])
    for low, high in list(zip(borders[1:-1], borders[2:]))[::-1]:
        at = np.flatnonzero(np.r_[True, parent[low + 1 : high] != parent[low : high - 1]])
        above = parent[low + at]
        leaves[above] += np.add.reduceat(leaves[low:high], at)
        saved[above] += np.add.reduceat(saved[low:high], at)
    depth = np.repeat(np.arange(len(levels)), np.diff(borders))
    found = {"parent": parent, "depth": depth, "conv_id": conv_id, "first_end": first_end, "n_convs": n_convs, "n_ends": n_ends, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}
    return found, node


def _outermost(lengths: np.ndarray, starts: np.ndarray, ids: np.ndarray, last: bool) -> int:
    """The first or the last of distinct sequences in their order; a beginning comes before what continues it."""
    at, column = np.arange(len(lengths)), 0
    while len(at) > 1:
        longer = at[lengths[at] > column]
        if len(longer) < len(at) and not last:
            return int(at[lengths[at] == column][0])
        turn = ids[starts[longer] + column]
        at = longer[turn == (turn.max() if last else turn.min())]
        column += 1
    return int(at[0])


def _path_keys(ids: np.ndarray) -> list[int]:
    """A key for each beginning of a sequence, the empty one first."""
    keys, mask = [0], (1 << 64) - 1
    for turn in ids.tolist():
        key = ((keys[-1] ^ (turn & mask)) * 0x9E3779B97F4A7C15 + 1) & mask
        keys.append(key ^ (key >> 29))
    return np.array(keys, np.uint64).view(np.int64).tolist()


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard, then its first and last sequence."""
    rows = pa.Table.from_batches(held) if (held := [b for b in batches if b.num_rows]) else None
    if rows is None:
        return
    lists = {c: rows[c].combine_chunks() for c in ("ids", "sizes")}
    lengths = lists["ids"].value_lengths().to_numpy().astype(np.int64)
    ids, sizes = (x.flatten().to_numpy() for x in lists.values())
    found, ends = _trie(lengths, ids, sizes, rows["conv_id"].to_numpy(), rows["n"].to_numpy())
    parent = found.pop("parent")
    keys: dict[int, int] = {}
    starts = np.r_[0, lengths.cumsum()[:-1]]
    outer = [_outermost(lengths, starts, ids, last) for last in (False, True)]
    for row in outer:
        node = int(ends[row])
        for key in reversed(_path_keys(ids[starts[row] : starts[row] + lengths[row]])):
            keys[node] = key
            node = int(parent[node])
    key, known = np.zeros(len(parent), np.int64), np.zeros(len(parent), bool)
    key[list(keys)], known[list(keys)] = list(keys.values()), True
    below = known[parent] & (parent >= 0)
    columns = {
        **found,
        "parent_conv_id": pa.array(found["conv_id"][parent], mask=(parent < 0) | below),
        "first_end": pa.array(found["first_end"], mask=found["n_ends"] == 0),
        "key": pa.array(key, mask=~known),
        "parent_key": pa.array(key[parent], mask=~below),
    }
    border = pa.array([None] * len(parent), _BORDER)
    yield pa.RecordBatch.from_arrays([*(pa.array(columns[c]) for c in _NODE), border], [*_NODE, "border"])
    shard = TaskContext.get().partitionId()
    border = [{"shard": shard, "is_last": last, "ids": ids[(own := slice(starts[row], starts[row] + lengths[row]))], "sizes": sizes[own]} for last, row in zip((False, True), outer)]
    nothing = pa.array([None, None], pa.int64())
    yield pa.RecordBatch.from_arrays([*[nothing] * len(_NODE), pa.array(border, _BORDER)], [*_NODE, "border"])


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring shards both counted, for each beginning that their rows at the border share."""
    for batch in batches:
        for row in batch.to_pylist():
            shared = 0
            while shared < min(len(row["ids"]), len(row["next_ids"])) and row["ids"][shared] == row["next_ids"][shared]:
                shared += 1
            # Their last common node has no child before the border if the row above ends there.
            leaves = -int(len(row["ids"]) == shared)
            tokens = np.r_[0, row["sizes"][:shared]][::-1].cumsum()[::-1]
            keys = _path_keys(np.array(row["ids"][:shared], np.int64))
            children = [-1] * shared + [0]
            columns = keys, children, [leaves] * len(keys), tokens.astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "n_children", "n_leaves", "saved_tokens"])


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """A row for every sequence of turns with which a conversation begins.

    ``turns`` is an array of (role, text); a null array has no turns, null roles and
    texts are empty.  Returns ``conv_id``, the smallest member (a conversation that
    begins so), ``depth`` in turns, ``parent_conv_id``, the same of the node one turn
    shorter, ``n_convs`` members, ``n_ends`` of them without further turns, the smallest
    being ``first_end``, ``n_children``, ``n_leaves`` below or at the node, and
    ``saved_tokens``: the code points that need not be repeated if every turn below or
    at the node is stored once.  Rows that share a key are a member each; rows with a
    null key are left out; without rows there is no root.  Other columns are not read.

    A conversation's turn ids are held in one task.
    """
    distinct = turn_ids(conversations, key, turns).groupBy("ids", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
    distinct = materialize(distinct, "distinct-conversations")
    shards = 1 + (distinct.agg(F.sum(F.size("ids") + 1)).first()[0] or 0) // _SHARD_TURNS
    fields = f"{_FIELDS}, border struct<shard:long,is_last:boolean,ids:array<long>,sizes:array<long>>"
    parts = materialize(distinct.repartitionByRange(shards, "ids").mapInArrow(_shard_nodes, fields), "trie-parts")
    nodes = parts.where("border is null").drop("border")

    # One row per shard; those without rows are not there.
    sides = parts.where("border is not null").groupBy("border.shard").agg(F.max_by("border", "border.is_last").alias("last"), F.min_by("border", "border.is_last").alias("first"))
    following = F.lead("first.ids").over(Window.orderBy("shard")).alias("next_ids")
    borders = sides.select("last.ids", "last.sizes", following).where("next_ids is not null")
    twice = borders.mapInArrow(_counted_twice, "key long, n_children long, n_leaves long, saved_tokens long")
    outer = nodes.where("key is not null").unionByName(twice, allowMissingColumns=True).groupBy("key")
    outer = outer.agg(*[f(c).alias(c) for c, f in (("conv_id", F.min), ("depth", F.max), ("first_end", F.min), ("parent_key", F.max))], *[F.sum(c).alias(c) for c in _SUMS])
    outer = materialize(outer, "trie-border-nodes")

    names = outer.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("key is null")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "first_end"]
    below = inner.where("parent_key is not null").drop("parent_conv_id").join(names, "parent_key")
    return inner.where("parent_key is null").select(*columns).union(below.select(*columns)).union(outer.join(names, "parent_key", "left").select(*columns))
