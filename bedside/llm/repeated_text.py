"""Remove passages that an earlier document already has, keeping the first.

The text of a document is a row of windows of 50 bytes, and a window is a
repeat if it also starts in a document with a smaller id.  In suffix order,
repeats of a window are neighbours, and the nearest position that belongs to a
smaller id, before or after it, gives the longest earlier match: the
longest-previous-factor array.

Sorting all suffixes of a corpus would move 50 bytes for every byte of text.
Instead every window names the 16 bytes in it whose hash is least, its anchor.
Equal windows have equal anchors, and consecutive windows mostly share one, so
runs of about 17 windows travel as two hashes: of the anchor and of the run's
text.  Runs with equal text settle each other.  Only runs that share an anchor
but not their text, which is where repeats begin and end, go through the suffix
order, with their bytes.

Where a very common passage begins or ends, each document has other text beside
the same anchor.  Such an anchor's runs are put in order in parts of bounded size, and then
the first windows of each part are compared with those of the others by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedside.llm.substrings import SubstringHasher, mix
from bedside.session import materialize

WINDOW = 50
_ANCHOR = 16
_BUCKET_BYTES = 8 << 20
_SORTED = 1 << 19  # suffixes put in order at a time, and one anchor's part more at most
_PART = 1 << 14  # runs of one anchor put in order together
# A run of windows travels as one number, start * 64 + windows; a run has at most 35.
_RUN = "id long, place long"


def runs_of(data: np.ndarray, hasher: SubstringHasher) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and text hash of each run of windows with one anchor."""
    windows = len(data) - WINDOW + 1
    if windows < 1:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel()
    anchors = mix(words[: -_ANCHOR + 8] * np.uint64(0x9FB21C651E98DF25) + mix(words[_ANCHOR - 8 :]))
    least = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    width, wanted = 1, WINDOW - _ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.r_[0, np.flatnonzero(place[1:] != place[:-1]) + 1]
    run = np.diff(np.r_[starts, windows])
    return starts, run, anchors[place[starts]], hasher.hash(data, starts, starts + run + WINDOW - 1)


def _settle(ids: np.ndarray, anchor: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs: which repeat a run of a smaller id, and which are first but share their anchor with another text."""
    order = np.lexsort((ids, text, anchor))
    a, t, i = anchor[order], text[order], ids[order]
    new_text = np.r_[True, (a[1:] != a[:-1]) | (t[1:] != t[:-1])]
    new_anchor = np.r_[True, a[1:] != a[:-1]]
    repeat = i > i[np.flatnonzero(new_text)][new_text.cumsum() - 1]
    starts = np.flatnonzero(new_anchor)
    group = new_anchor.cumsum() - 1
    mixed = (np.add.reduceat(new_text, starts) > 1) & (np.minimum.reduceat(i, starts) < np.maximum.reduceat(i, starts))
    out = np.empty((2, len(ids)), bool)
    out[0, order], out[1, order] = repeat, mixed[group] & ~repeat
    return out[0], out[1]


def _send(buckets: int):
    """Runs of each batch by bucket of their anchor; repeats within the batch are settled here."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHasher()
        for batch in batches:
            ids, found = [], []
            for key, text in zip(batch.column(0), batch.column(1)):
                runs = runs_of(np.frombuffer(text.as_py(), np.uint8), hasher)
                ids.append(np.full(len(runs[0]), key.as_py(), np.int64))
                found.append(runs)
            if not ids or not sum(map(len, ids)):
                continue
            start, run, anchor, text = (np.concatenate(c) for c in zip(*found))
            key = np.concatenate(ids)
            repeat, _ = _settle(key, anchor, text)
            # Settled runs need not meet others, so a common passage doesn't gather them.
            bucket = (np.where(repeat, mix(key.view(np.uint64)), anchor) % np.uint64(buckets)).astype(np.int64) * 2 + repeat
            # Within a bucket the upper half of an anchor is enough to tell most apart; their bytes decide later.
            columns = key, start * 64 + run, (anchor >> np.uint64(32)).astype(np.uint32).view(np.int32), text.view(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.r_[0, np.flatnonzero(np.diff(bucket[order])) + 1, len(order)]
            settled = bucket[order][cuts[:-1]] % 2 == 1
            lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(c[order])) for c in columns]
            none = pa.scalar(None, lists[2].type), pa.scalar(None, lists[3].type)
            lists[2:] = [pc.if_else(pa.array(settled), n, c) for n, c in zip(none, lists[2:])]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts[:-1]] // 2), *lists], ["bucket", "id", "place", "anchor", "text"])

    return send


def _parts(anchor: np.ndarray, most: int) -> np.ndarray:
    """Deal the runs of each anchor that has more than ``most`` into parts from 1 on; 0 for other runs."""
    order = np.argsort(anchor, kind="stable")
    first = np.searchsorted(anchor[order], anchor[order])
    size = np.searchsorted(anchor[order], anchor[order], side="right") - first
    part = np.empty(len(anchor), np.int32)
    part[order] = np.where(size > most, 1 + (np.arange(len(anchor)) - first) // most, 0)
    return part


def _meet(most: int):
    """All runs of one bucket: the repeats (anchor null) and those that the suffix order must settle."""

    def meet(table: pa.Table) -> pa.Table:
        flat = lambda rows, c: rows[c].combine_chunks().flatten().to_numpy()
        settled = table.filter(pc.is_null(table["anchor"]))
        rows = table.filter(pc.is_valid(table["anchor"]))
        ids, place, anchor, text = (flat(rows, c) for c in ("id", "place", "anchor", "text"))
        repeat, still_open = _settle(ids, anchor, text) if len(ids) else (np.empty(0, bool),) * 2
        whole = anchor.astype(np.int64) << 32 | (table["bucket"][0].as_py() & 0xFFFFFFFF)
        known = np.r_[ids[repeat], flat(settled, "id")], np.r_[place[repeat], flat(settled, "place")]
        anchors = pa.array(np.r_[whole[still_open], np.zeros(len(known[0]), np.int64)], mask=np.arange(still_open.sum() + len(known[0])) >= still_open.sum())
        parts = np.r_[_parts(whole[still_open], most), np.zeros(len(known[0]), np.int32)]
        return pa.table({"id": np.r_[ids[still_open], known[0]], "place": np.r_[place[still_open], known[1]], "anchor": anchors, "part": parts})

    return meet


def earlier_factors(texts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every window of ``texts``: text, start, whether a text of a smaller id has it too, and hash.

    Suffixes are ordered by their first 50 bytes and then by id.  The previous
    smaller position of a suffix is then the first one of its equals, and no
    next one can be smaller; the previous factor has 50 bytes where that first
    one has a smaller id.
    """
    length = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    count = length - WINDOW + 1
    text = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(text)) - np.repeat(count.cumsum() - count, count)
    at = start + np.repeat(length.cumsum() - length, count)
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(">u8").ravel()
    # Seven words cover 50 bytes; the last one overlaps the one before.
    keys = [words[at + k].astype(np.uint64) for k in (0, 8, 16, 24, 32, 40, WINDOW - 8)]
    order = np.lexsort((ids[text], *reversed(keys)))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    own = ids[text][order]
    repeat = own > own[np.flatnonzero(new)][new.cumsum() - 1] if len(own) else new[:0]
    window = np.zeros(len(order), np.uint64)
    for k in keys:
        window = mix((window ^ k[order]) * np.uint64(0x9FB21C651E98DF25) + np.uint64(1))
    return text[order], start[order], repeat, window.view(np.int64)


def _order_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows among the open runs (window null), and the first ones of an anchor's part.

    The runs of an anchor's part come one after another.
    """
    held: list[pa.RecordBatch] = []
    size = 0

    def flush(rows: pa.Table) -> pa.RecordBatch:
        start, ids = rows["start"].to_numpy(), rows["id"].to_numpy()
        text, at, repeat, window = earlier_factors(rows["bytes"].to_pylist(), ids)
        told = repeat | (rows["part"].to_numpy() > 0)[text]
        text, at = text[told], at[told]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[text]), pa.array((start[text] + at) * 64 + 1), pa.array(window[told], mask=repeat[told])], ["id", "place", "window"]
        )

    for batch in batches:
        held.append(batch)
        size += batch.num_rows * 17
        if size >= _SORTED:
            rows = pa.Table.from_batches(held)
            anchor, part = rows["anchor"].to_numpy(), rows["part"].to_numpy()
            # The last part may go on in the next batch.
            others = np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))
            if len(others):
                whole = int(others[-1]) + 1
                yield flush(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
                size = sum(b.num_rows for b in held) * 17
    if held:
        yield flush(pa.Table.from_batches(held))


def ordered_windows(pieces: DataFrame) -> DataFrame:
    """The repeated windows of open runs, and the first ones of parts, which may have equals in other parts."""
    dealt = pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return dealt.mapInArrow(_order_suffixes, f"{_RUN}, window long")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1), batch.column(2)):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            if runs.is_valid:
                place = runs.values.to_numpy()
                np.add.at(edge, place // 64, 1)
                np.add.at(edge, place // 64 + place % 64 + WINDOW - 1, -1)
            gone = edge.cumsum()[:-1] > 0
            rows.append((len(data), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(np.int8)]) == 1).sum()), data[~gone].tobytes()))
        columns = list(zip(*rows)) or [[]] * 4
        added = [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *added], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by 50 bytes that also start in a document with a smaller key.

    Returns per row: the key (an integer), ``n_bytes``, ``n_removed``, ``n_spans``, the number of
    removed stretches, and ``kept``, the remaining bytes.  Texts are judged as they
    are given, not by what is left of them, and a match never crosses documents.
    A null text counts as empty.  A row with a null key stays whole and removes
    nothing; rows that share a key must be copies, and don't shorten each
    other.  Other columns are not read.
    """
    every = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    rows = every.where("id is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sent = rows.where(f"octet_length(text) >= {WINDOW}").mapInArrow(
        _send(total // _BUCKET_BYTES + 1), "bucket long, id array<long>, place array<long>, anchor array<int>, text array<long>"
    )
    met = materialize(sent.groupBy("bucket").applyInArrow(_meet(_PART), f"{_RUN}, anchor long, part int"), "shared-runs")

    # Both joins below deal the texts by id, which Spark does once for the two.
    start, run = F.floor(F.col("place") / 64).cast("int"), (F.col("place") % 64).cast("int")
    still_open = met.where("anchor is not null").hint("merge")
    pieces = rows.join(still_open, "id").select("anchor", "part", "id", start.alias("start"), F.substring("text", start + 1, run + WINDOW - 1).alias("bytes"))
    # A first window comes once from each part of its anchor, but for repeats within a document; repeats stand alone.
    settled = F.col("window").isNull()
    alike = Window.partitionBy(settled, F.coalesce("window", F.xxhash64("id", "place")))
    edges = ordered_windows(pieces).withColumn("first", F.min("id").over(alike)).where(settled | (F.col("id") > F.col("first")))
    repeats = met.where("anchor is null").select("id", "place").union(edges.select("id", "place")).groupBy("id").agg(F.collect_list("place").alias("runs"))
    cleaned = rows.join(repeats.hint("merge"), "id", "left").select("id", "text", "runs")
    nameless = every.where("id is null").select("id", "text", F.lit(None).cast("array<long>").alias("runs"))
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return cleaned.union(nameless).mapInArrow(_remove, schema).withColumnRenamed("id", key)
