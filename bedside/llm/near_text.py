"""Near-duplicate texts: circulant MinHash proposes pairs, whole shingle sets decide.

A text's shingles are hashed to 32 bits, which stands for the first
permutation.  The second one, shifted by 0, 1, 2, ... places around the circle of
32-bit numbers, gives all coordinates of the signature: coordinate k is the least
value any shingle takes after the shift by k.  Texts that agree in all
coordinates of a band share a bucket.  With 32 bands of 4, a pair of
similarity 0.75 shares none with a probability of 5 in a million.

Buckets are not expanded into pairs.  Texts with equal shingle sets count as one.
All buckets with the same central member, the one that shares most buckets with
others, form a family, whose texts meet in tiles of bounded size.  A tile counts
common shingles of whole sets, skips texts that it has already connected, and
returns only the links that connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.llm.components import connected_components
from bedside.llm.id_filter import may_have
from bedside.llm.substrings import SubstringHasher
from bedside.session import materialize

BANDS, ROWS = 32, 4
WORDS = 5
PERCENT = 75
_TILE = 1024
_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]


class Shingler:
    """Hashes of a text's word shingles, in time linear in its bytes.

    Words are joined by single spaces, and a shingle is a stretch of the result.
    """

    def __init__(self) -> None:
        self._hasher = SubstringHasher()

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Sorted distinct hashes; a text of fewer words than a shingle is one, without words it has none."""
        words = (text or b"").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        ends = np.flatnonzero(data == 32) + 1
        starts = np.r_[0, ends[:-1]]
        if len(words) > WORDS:
            starts, ends = starts[: 1 - WORDS], ends[WORDS - 1 :]
        else:
            starts, ends = starts[:1], ends[-1:]
        return np.unique(self._hasher.hash(data, starts, ends))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of every shifted permutation over a non-empty set."""
    least = np.full(len(_SHIFTS), 0xFFFFFFFF, np.uint32)
    first = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(first), 1024):
        value = first[at : at + 1024] + _SHIFTS
        value *= np.uint32(0x85EBCA6B)
        value ^= value >> np.uint32(15)
        value *= np.uint32(0xC2B2AE35)
        value ^= value >> np.uint32(13)
        value *= np.uint32(0x27D4EB2F)
        np.minimum(least, value.min(axis=1), out=least)
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    place = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    weights = np.array([0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
    for batch in batches:
        rows: list[tuple] = []
        for text in batch.column(1):
            found = shingler.shingles(text.as_py())
            if not len(found):
                rows.append((0, 0, 0, None))
                continue
            least = signature(found)
            bands = (least.reshape(BANDS, ROWS).astype(np.uint64) * weights).sum(axis=1) + place
            bands ^= bands >> np.uint64(29)
            bands *= np.uint64(0xD6E8FEB86659FD93)
            marks = found.sum(), np.bitwise_xor.reduce(found * np.uint64(0xC2B2AE3D27D4EB4F))
            rows.append((len(found), *(int(m.astype(np.int64)) for m in marks), bands.astype(np.int64)))
        columns = list(zip(*rows)) or [[]] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), t) for c, t in zip(columns, types))], ["id", "n", "sum", "xor", "bands"])


def connecting_links(sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets that connect all those that similarity connects.

    With two sides, only sets of different sides are compared.
    """
    size = np.array([len(x) for x in sets])
    starts = np.r_[0, size.cumsum()]
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    here, root, links = np.zeros(len(names), np.int64), np.arange(len(sets)), []
    two = side.any()
    for i in range(len(sets)):
        other = (root != root[i]) & (100 * np.minimum(size, size[i]) >= PERCENT * np.maximum(size, size[i]))
        other &= (side > side[i]) if two else (np.arange(len(sets)) > i)
        at = np.flatnonzero(other)
        if len(at):
            here[flat[starts[i] : starts[i + 1]]] = 1
            rows = np.concatenate([flat[starts[j] : starts[j + 1]] for j in at])
            common = np.add.reduceat(here[rows], np.r_[0, size[at].cumsum()[:-1]])
            here[flat[starts[i] : starts[i + 1]]] = 0
            for j in at[100 * common >= PERCENT * (size[i] + size[at] - common)]:
                if root[j] != root[i]:
                    links.append((i, int(j)))
                    root[root == root[j]] = root[i]
    return links


def _link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) of every tile; the rows of a tile come one after another."""
    shingler = Shingler()
    held: list[tuple] = []

    def flush() -> pa.RecordBatch:
        ids, side, sets = zip(*held)
        links = connecting_links(list(sets), np.array(side)) if len(held) > 1 else []
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array([ids[pair[k]] for pair in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    key = None
    for batch in batches:
        for family, tile, side, id_, text in zip(*(batch.column(batch.schema.get_field_index(c)) for c in ("family", "tile", "side", "id", "text"))):
            now = family.as_py(), tile.as_py()
            if now != key and held:
                yield flush()
            key = now
            held.append((id_.as_py(), side.as_py(), shingler.shingles(text.as_py())))
    if held:
        yield flush()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts linked by a similarity of 0.75 of their five-word shingles.

    Returns per row: the key (an integer), ``n_shingles``, ``component_id``, the
    smallest key reachable by links, and ``kept``, whether that is the row's
    own.  ASCII letters are compared in lower case, words end at ASCII white
    space.  A text of fewer than five words is one shingle; a text that is
    null or without words, and a row with a null key, links with nothing and is
    kept.  Rows that share a key are one node.  Other columns are not read.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    signed = materialize(rows.mapInArrow(_sign, "id long, n long, sum long, xor long, bands array<long>"), "signatures")
    mark = ["n", "sum", "xor"]
    alike = signed.where("id is not null and n > 0").groupBy(*mark).agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    alike = materialize(alike, "equal-sets")
    reps = signed.join(alike.select(F.col("rep").alias("id")).distinct(), "id", "left_semi").where("n > 0").dropDuplicates(["id", *mark])
    banded = reps.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(banded.join(shared, "band"), "buckets")
    degree = members.groupBy("id").agg(F.sum("size").alias("degree"))
    central = members.join(degree, "id").groupBy("band").agg(F.max_by("id", F.struct("degree", "id")).alias("family"))
    family = materialize(members.join(central, "band").select("family", "id").distinct(), "families")

    # Block i of a family meets block j in tile (i, j), and itself in tile (i, i).
    blocks = family.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / _TILE).cast("int").alias("blocks"))
    tiles = (
        family.join(blocks, "family")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("family", "id", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("tile"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    candidates = may_have(rows, ["id"], family).where("_may_have").drop("_may_have")
    dealt = candidates.join(tiles, "id").repartition("family", "tile").sortWithinPartitions("family", "tile")
    links = materialize(dealt.mapInArrow(_link_tiles, "a long, b long"), "text-links")
    found = connected_components(links)

    classes = alike.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(*mark, F.coalesce("component_id", "rep").alias("component_id"))
    joined = signed.select("id", *mark).join(classes, mark, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return joined.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that ``near_duplicates`` keeps, with all their columns; one of those that share key and text."""
    found = materialize(near_duplicates(docs, key, text).select(F.col(key).alias("_near_id"), "kept"), "near-duplicates")
    dropped = found.where("not kept").select("_near_id")
    repeated = found.where("kept and _near_id is not null").groupBy("_near_id").count().where("count > 1").select("_near_id")
    marked = may_have(docs.withColumn("_near_id", F.col(key).cast("long")), ["_near_id"], dropped.union(repeated))
    concerned = F.col("_may_have") & F.col("_near_id").isNotNull()
    # Hardly any but repeated rows are left here, so few texts are compared.
    kept = marked.where(concerned).join(dropped, "_near_id", "left_anti").dropDuplicates(["_near_id", text])
    return marked.where(~concerned).select(*docs.columns).union(kept.select(*docs.columns))
