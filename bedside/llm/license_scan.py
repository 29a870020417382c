"""License texts found by diagonal voting.

Every two neighbouring words of a text are hashed and joined with the word pairs of
a small table of license phrases and notices.  A pair at word ``p`` of the
text and word ``q`` of a notice votes for the diagonal ``p - q``: the pairs of an
undisturbed copy all vote for the same one.  Words put in or left out move the rest
of a copy to a diagonal close by, so the votes of neighbouring diagonals are merged with
those of the strongest.  What is left is verified by the share of the notice's word
pairs that voted.

The table of pairs is broadcast; it is a parameter and doesn't grow with the texts.
Texts never leave their task, only votes do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedside.llm.substrings import SubstringHasher, mix


class Notice(NamedTuple):
    """2 to 64 words that tell a license; those of an exact one must stand side by side."""

    label: str
    words: str
    exact: bool = False


#: Short names of licenses, which must stand word for word.
PHRASES = (
    Notice("gpl", "gnu general public license", exact=True),
    Notice("apache", "apache license", exact=True),
    Notice("cc-by", "cc by", exact=True),
    Notice("mit", "mit license", exact=True),
)
#: Sentences by which license texts and file headers are known.
NOTICES = (
    Notice("agpl", "gnu affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("cc-by-nc", "licensed under cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa"),
    Notice("cc0", "to the extent possible under law the author has waived all copyright and related rights"),
    Notice("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
)

#: Words are runs of digits, letters a to z in either case, and characters beyond ASCII.
_WORD_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in range(256)).lower()
#: Stands before the pairs of every text and votes for the text itself.
_TEXT = 0
_BYTES = 1 << 20


def _pairs(hasher: SubstringHasher, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text in ``data``, cut at ``borders``, and ``_TEXT`` with the pairs of each in turn."""
    inside = np.r_[False, data != 32, False]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = borders[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    firsts = np.searchsorted(starts, borders)
    words = np.diff(firsts)
    hashes = hasher.hash(data, starts, ends) if len(starts) else np.empty(0, np.uint64)
    pairs = np.full(len(starts), _TEXT, np.uint64)
    pairs[:-1] = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) | np.uint64(1)
    # The last word of a text starts no pair.
    keep = np.ones(len(starts), bool)
    keep[firsts[1:][words > 0] - 1] = False
    before = np.r_[0, np.cumsum(np.maximum(words - 1, 0))[:-1]]
    return words, np.insert(pairs[keep], before, np.uint64(_TEXT))


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SubstringHasher()
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary()).fill_null(b"")
        borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(borders, borders[at] + _BYTES, "right")) - 1)
            own = borders[at : end + 1]
            data = texts.buffers()[2][int(own[0]) : int(own[-1])].to_pybytes() if own[-1] > own[0] else b""
            words, pairs = _pairs(hasher, np.frombuffer(data.translate(_WORD_BYTES), np.uint8), own - own[0])
            sizes = np.r_[0, np.cumsum(np.maximum(words - 1, 0) + 1)]
            lists = pa.ListArray.from_arrays(pa.array(sizes.astype(np.int32)), pa.array(pairs.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(at, end - at) for k in (0, 1)), pa.array(words), lists], ["id", "mark", "n_words", "pairs"])
            at = end


def _notice_pairs(notices: Sequence[Notice]) -> list[tuple]:
    """Rows (pair, notice, place, bit, label, exact, of): the word pairs of all notices, and the one of every text."""
    hasher, rows = SubstringHasher(), [(_TEXT, -1, 0, 1, None, True, 1)]
    for k, (label, words, exact) in enumerate(notices):
        data = np.frombuffer(words.encode().translate(_WORD_BYTES), np.uint8)
        (n,), pairs = _pairs(hasher, data, np.array([0, len(data)]))
        if not 2 <= n <= 64:
            raise ValueError(f"a notice has 2 to 64 words: {words!r}")
        rows += [(int(pair), k, place, 1 << place, label, exact, int(n) - 1) for place, pair in enumerate(pairs.view(np.int64)[1:])]
    return rows


def find_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = PHRASES + NOTICES,
    *,
    slack: int = 3,
    share: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """License phrases and notices in whole texts.

    A notice is found where at least ``share`` of its word pairs stand in order with
    up to ``slack`` words put in or left out; an exact one only word for word.
    Returns per text: the key, ``n_words``, and ``found``, the places in the order of
    the text as (``first_word`` and ``last_word``, counted from 0, ``notice``, its
    number in ``notices``, ``label``, ``share``).  A null or empty text has no words and
    no place.  Rows that share both key and text give one row, rows with the same
    key and other texts one each; the key may be null.  Other columns are not read.
    """
    table = docs.sparkSession.createDataFrame(_notice_pairs(notices), "pair long, notice int, place int, bit long, label string, exact boolean, of int")
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("mark"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    paired = rows.mapInArrow(_word_pairs, f"id {kind}, mark long, n_words long, pairs array<long>")
    votes = paired.select("id", "mark", "n_words", F.posexplode("pairs").alias("nth", "pair")).join(F.broadcast(table), "pair")
    # One shuffle by text serves all that follows.
    votes = votes.withColumn("at", F.col("nth") - 1).repartition("id", "mark")
    voted = F.bit_or("bit").alias("voted")
    diagonal = (F.col("at") - F.col("place")).cast("long").alias("diagonal")
    lines = votes.groupBy("id", "mark", "n_words", "notice", "label", "exact", "of", diagonal).agg(voted, F.min("at").alias("first"), F.max("at").alias("last"))

    near = Window.partitionBy("id", "mark", "notice").orderBy("diagonal").rangeBetween(-slack, slack)
    strength = F.struct(F.bit_count("voted"), -F.col("diagonal"))
    merged = lines.select(
        "*",
        F.max(strength).over(near).alias("strongest"),
        *[F.when(F.col("exact"), F.col(c)).otherwise(f(c).over(near)).alias(f"all_{c}") for c, f in (("voted", F.bit_or), ("first", F.min), ("last", F.max))],
    )
    part = F.bit_count("all_voted") / F.col("of")
    place = F.struct(F.col("all_first").cast("long").alias("first_word"), (F.col("all_last") + 1).cast("long").alias("last_word"), "notice", "label", part.alias("share"))
    holds = F.when(F.col("exact"), part == 1).otherwise((strength == F.col("strongest")) & (part >= share))
    found = F.sort_array(F.collect_list(F.when((F.col("notice") >= 0) & holds, place))).alias("found")
    return merged.groupBy("id", "mark", "n_words").agg(found).select(F.col("id").alias(key), "n_words", "found")
