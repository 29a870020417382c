"""Near-duplicate vectors: exact cosine links within a label, found tile by tile.

Unit vectors are turned to their principal axes, so that a few leading
coordinates carry most of a product.  The angle to the first axis orders the
vectors of a label into blocks; two blocks meet only if their angles are close
enough for a link.  In a tile, products are summed over the leading axes first;
what the others can add is at most the product of the two remaining norms, and
a pair is given up as soon as that cannot reach the threshold.  Pairs that
are left are decided by their cosine in double precision.

A tile returns one row per linked vector, with its number of links and one
link that connects it, never the pairs, so groups of near copies stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside.llm.components import connected_components
from bedside.operators.sequence import dense_index
from bedside.session import materialize

_BLOCK = 2048
_SAMPLE = 8192
_SLACK = 1e-9
_STEPS = (8, 16, 32)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def stack(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists of equal length as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def is_usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Columns are the axes of the unit vectors in ``sample``, the one with most weight first."""
    unit = unit_rows(sample)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def linked(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit rows whose product may reach ``threshold``, by leading coordinates and suffix norms."""
    width = left.shape[1]
    steps = [s for s in _STEPS if s < width] + [width]
    rest = lambda x, at: np.sqrt(np.maximum((x[:, at:] ** 2).sum(axis=1), 0))
    sums = left[:, : steps[0]] @ right[:, : steps[0]].T
    a, b = np.nonzero(sums + rest(left, steps[0])[:, None] * rest(right, steps[0]) >= threshold - _SLACK)
    sums = sums[a, b]
    for start, end in zip(steps, steps[1:]):
        sums = sums + np.einsum("ij,ij->i", left[a, start:end], right[b, start:end])
        keep = sums + rest(left, end)[a] * rest(right, end)[b] >= threshold - _SLACK
        a, b, sums = a[keep], b[keep], sums[keep]
    return a, b


def _compare(threshold: float, axes: dict[int, np.ndarray]):
    def tile(table: pa.Table) -> pa.Table:
        width = len(table["vector"][0])
        unit = unit_rows(stack(table["vector"], width))
        turned = unit @ axes[width] if width in axes else unit
        ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "side"))
        two = side.any()
        left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if two else (np.arange(len(ids)),) * 2
        root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for at in range(0, len(left), 256):
            a, b = linked(turned[left[at : at + 256]], turned[right], threshold)
            a, b = left[at + a], right[b]
            keep = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            a, b = a[keep & (a != b)], b[keep & (a != b)]
            np.add.at(links, a, copies[b])
            if two:
                np.add.at(links, b, copies[a])
            for i, partners in zip(*_runs(a, b)):
                roots = np.unique(root[np.r_[i, partners]])
                if len(roots) > 1:
                    root[np.isin(root, roots[1:])] = roots[0]
        at = np.flatnonzero(links)
        return pa.table({"id": ids[at], "links": links[at], "root": ids[root[at]]})

    return tile


def _runs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]]) if len(a) else np.empty(0, int)
    return a[starts], np.split(b, starts[1:]) if len(a) else []


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``threshold``.

    Returns per row: the key (an integer), ``n_links``, the number of other vectors
    linked directly, ``component_id``, the smallest key reachable, and ``kept``,
    whether that is the row's own.  A vector that is null, empty or zero, or
    holds a null or non-finite component, a null label and a null key link with
    nothing and are kept; so do vectors of different length.  Equal vectors are
    compared once.  Other columns are not read.

    The axes are learned from at most 8,192 vectors, which affects speed alone.
    """
    own = F.col("vector")
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    usable = is_usable(own) & F.col("label").isNotNull() & F.col("id").isNotNull()
    mark = ["label", "h1", "h2", "width"]
    hashed = rows.where(usable).withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector"), "width": F.size("vector")})
    reps = hashed.groupBy(*mark).agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))
    reps = materialize(reps, "distinct-vectors")

    sample = reps.orderBy(F.xxhash64("rep")).limit(_SAMPLE).select("width", "vector").toArrow()
    axes = {}
    for width in set(sample["width"].to_pylist()):
        axes[width] = principal_axes(stack(sample.filter(pa.array(w == width for w in sample["width"].to_pylist()))["vector"], width))

    def angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("vector"))
            widths = batch.column(batch.schema.get_field_index("width")).to_numpy()
            found = np.zeros(batch.num_rows)
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                unit = unit_rows(stack(column.take(pa.array(at)), width))
                found[at] = np.arccos(np.clip(unit @ axes[width][:, 0] if width in axes else unit[:, 0], -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "angle"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in reps.schema.fields)
    group = ["label", "width"]
    ordered = dense_index(reps.mapInArrow(angles, f"{fields}, angle double"), ["angle", "rep"], name="nth", partition_by=group)
    ordered = materialize(ordered.withColumn("block", F.floor(F.col("nth") / _BLOCK)), "ordered-vectors")
    blocks = materialize(ordered.groupBy(*group, "block").agg(F.min("angle").alias("low"), F.max("angle").alias("high")), "blocks")
    later = blocks.select(*group, F.col("block").alias("block_b"), F.col("low").alias("low_b"))
    reach = math.acos(threshold) + 1e-6
    meet = (F.col("block_b") >= F.col("block")) & (F.col("low_b") <= F.col("high") + reach)
    tiles = blocks.join(later, group).where(meet).select(*group, "block", "block_b")
    first = tiles.select(*group, F.col("block").alias("b"), F.lit(0).alias("side"), "block", "block_b")
    second = tiles.where("block != block_b").select(*group, F.col("block_b").alias("b"), F.lit(1).alias("side"), "block", "block_b")
    dealt = ordered.withColumnRenamed("block", "b").join(first.union(second), [*group, "b"])
    dealt = dealt.select(*group, "block", "block_b", F.col("rep").alias("id"), "copies", "side", "vector")
    found = dealt.groupBy(*group, "block", "block_b").applyInArrow(_compare(threshold, axes), "id long, links long, root long")
    found = materialize(found, "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    nodes = connected_components(found.select("id", "root"))
    classes = (
        reps.drop("vector")
        .join(links.withColumnRenamed("id", "rep"), "rep", "left")
        .join(nodes.withColumnRenamed("node", "rep"), "rep", "left")
        .select(*mark, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "rep").alias("component_id"))
    )
    member = hashed.select("id", *mark).join(classes, mark).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return member.union(alone).select(F.col("id").alias(key), "n_links", "component_id", F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
