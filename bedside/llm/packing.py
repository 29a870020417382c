"""Pack tokenised documents into as few fixed-length sequences as possible.

Spark tokenises the texts and counts the pieces of each length.  How to fill a
sequence depends on those counts alone, at most one number per length, so the
packing is planned once for all pieces of a length: a filling and how often to
use it.  Each piece then finds its sequence from its rank among the pieces of
its length.

The plan is a bin-completion search: the longest piece left opens a sequence,
undominated fillings of the room beside it are tried from the least waste up,
and a branch ends when its waste could no longer beat the best plan known,
which at first is a best-fit one.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.operators.sequence import dense_index
from bedside.session import materialize

Filling = tuple[tuple[int, int], ...]  # (length, pieces of it), longest first

_CACHE = 600_000  # words, in about 200 MB
_TRIES = 500
_LOOKS_PER_TRY = 2
_TRIES_PER_LENGTH = 4  # a complete plan takes one or two fillings for each length


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of whole texts by a word-level BPE file, as little-endian uint32 bytes.

    No token spans white space, so a text's ids are those of its words, one
    after another, and a word met before is not encoded again.  Words of ASCII
    and Latin letters, digits and signs are split here and go straight to the
    BPE model; all others go through the whole tokenizer.
    """

    _SIMPLE = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
    _PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}
        # Byte-level models write bytes that are no visible Latin-1 character as characters from 256 on.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        self._shown = {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in visible)}

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            shown = part.encode().decode("latin-1").translate(self._shown)
            ids = _as_bytes([t.id for t in self._tokenizer.model.tokenize(shown)])
            if len(self._parts) >= _CACHE:
                self._parts.clear()
            self._parts[part] = ids
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._SIMPLE.fullmatch(text) and "<|" not in text:
            ids = b"".join(map(self._part, self._PARTS.findall(text.lower())))
        else:
            ids = _as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self._words) >= _CACHE:
            self._words.clear()
        self._words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        known = self._words.get
        return b"".join([known(w) or self._word(w) for w in text.encode().split()])


def _cut(tokenizer: str, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    for column, value in zip(out, (key, piece, at // 4, len(own) // 4, zlib.crc32(own))):
                        column.append(value)
            keys = pa.array([k.as_py() for k in out[0]], batch.schema.types[0])
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(c, t) for c, t in zip(out[1:], (pa.int32(), pa.int64(), pa.int32(), pa.int64())))], ["key", "piece", "start", "length", "ids_crc32"])

    return cut


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fill one sequence after another with the longest pieces that still fit."""
    left, plan = dict(sorted(counts.items(), reverse=True)), []
    while left:
        room, filling = capacity, []
        for size, n in left.items():
            if used := min(n, room // size):
                filling.append((size, used))
                room -= used * size
        times = min(left[s] // c for s, c in filling)
        plan.append((tuple(filling), times))
        for s, c in filling:
            left[s] -= c * times
            if not left[s]:
                del left[s]
    return plan


def _fillings(left: dict[int, int], room: int, waste: int, looks: Iterator[int]) -> Iterator[Filling]:
    """Undominated fillings of ``room`` from the pieces ``left``, from the least waste up to ``waste``.

    Ends early when ``looks``, of which each filling looked at takes one, is used up:
    where pieces of nearly all lengths are left, almost every filling with a gap is dominated.
    """
    sizes = sorted((s for s, n in left.items() if n and s <= room), reverse=True)
    mask = (1 << (room + 1)) - 1
    reach = [1] * (len(sizes) + 1)  # bit k of reach[i]: sizes[i:] can fill exactly k
    for i in range(len(sizes) - 1, -1, -1):
        bits, n, step = reach[i + 1], min(left[sizes[i]], room // sizes[i]), 1
        while n:
            use = min(step, n)
            bits |= (bits << (use * sizes[i])) & mask
            n, step = n - use, step * 2
        reach[i] = bits

    def exact(i: int, total: int) -> Iterator[Filling]:
        if total == 0:
            yield ()
            return
        while i < len(sizes) and reach[i] >> total & 1:
            for n in range(min(left[sizes[i]], total // sizes[i]), 0, -1):
                if reach[i + 1] >> (total - n * sizes[i]) & 1:
                    for rest in exact(i + 1, total - n * sizes[i]):
                        yield ((sizes[i], n), *rest)
            i += 1

    for gap in range(min(waste, room) + 1):
        if reach[0] >> (room - gap) & 1:
            for filling in exact(0, room - gap):
                if next(looks, None) is None:
                    return
                used = dict(filling)
                spare = [s for s in sizes if left[s] > used.get(s, 0)]
                # Dominated: a spare piece fits the gap, or could take the place of a shorter one.
                if not any(s <= gap or any(0 < s - u <= gap for u in used) for s in spare):
                    yield filling


def plan_sequences(counts: dict[int, int], capacity: int, tries: int | None = None) -> list[tuple[Filling, int]]:
    """Fillings and how often to use each, so that every piece is placed in few sequences.

    Stops at the lower bound, when the search is exhausted, or after ``tries``
    fillings; the best plan found by then packs every piece in any case.  Unless
    given, ``tries`` grows with the number of lengths, so that several plans can
    be completed.
    """
    tries = max(_TRIES, _TRIES_PER_LENGTH * len(counts)) if tries is None else tries
    looks = iter(range(_LOOKS_PER_TRY * tries))
    best = best_fit_plan(counts, capacity)
    used = sum(t for _, t in best)
    total = sum(s * n for s, n in counts.items())
    least = -(-total // capacity)
    left = {s: n for s, n in counts.items() if n}
    path: list[tuple[Filling, int]] = []
    wasted = 0
    stack: list[Iterator[Filling]] = []

    def open_next() -> Iterator[Filling]:
        longest = max(left)
        left[longest] -= 1
        found = _fillings(left, capacity - longest, (used - 1) * capacity - total - wasted, looks)
        first = next(found, None)
        left[longest] += 1
        if first is None:
            return iter(())

        def merged() -> Iterator[Filling]:
            filling = first
            while filling is not None:
                whole = dict(filling)
                whole[longest] = whole.get(longest, 0) + 1
                yield tuple(sorted(whole.items(), reverse=True))
                left[longest] -= 1
                filling = next(found, None)
                left[longest] += 1

        return merged()

    if used > least:
        stack.append(open_next())
    while stack and used > least and tries:
        tries -= 1
        filling = next(stack[-1], None)
        if filling is None:
            stack.pop()
            if path:
                undone, times = path.pop()
                for s, c in undone:
                    left[s] = left.get(s, 0) + c * times
                wasted -= times * (capacity - sum(s * c for s, c in undone))
            continue
        waste = capacity - sum(s * c for s, c in filling)
        times = min(left[s] // c for s, c in filling)
        if waste:
            times = min(times, max(1, ((used - 1) * capacity - total - wasted) // waste))
        path.append((filling, times))
        wasted += waste * times
        for s, c in filling:
            left[s] -= c * times
            if not left[s]:
                del left[s]
        if not left:
            best, used = list(path), sum(t for _, t in path)
            stack.append(iter(()))
        else:
            stack.append(open_next() if wasted <= (used - 1) * capacity - total else iter(()))
    return best


def _places(plan: list[tuple[Filling, int]]) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, offset), sorted."""
    rows, ranks, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for size, n in filling:
            rows.append((size, ranks.get(size, 0), n, sequence, offset))
            ranks[size] = ranks.get(size, 0) + n * times
            offset += n * size
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every text, end it with id 0, cut it into pieces and place them in sequences.

    ``tokenizer`` is the path of a word-level BPE file that every task can read.
    Returns per piece: the key, ``piece``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` there.  Only
    documents longer than a sequence are cut.  A null or empty text is the
    end id alone; rows that share a key are packed one by one; an empty table
    gives no sequence.  Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, piece int, start long, length int, ids_crc32 long"
    pieces = materialize(rows.mapInArrow(_cut(tokenizer, length), schema), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, length))
    ranked = dense_index(pieces, ["key", "piece", "ids_crc32"], name="rank", partition_by=["length"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            size, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy().astype(np.int64) for c in ("length", "rank"))
            row = places[np.searchsorted(start, size << 48 | rank, "right") - 1]
            nth = rank - row[:, 1]
            found = row[:, 3] + nth // row[:, 2], row[:, 4] + nth % row[:, 2] * size
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, found)], [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long").withColumnRenamed("key", key)
