"""Packing: token ids equal the tokenizer's, sequences have no gap or overlap, plans reach small optima."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from bedside.llm.jobs import word_bpe_file
from bedside.llm.packing import WordEncoder, best_fit_plan, pack_documents, plan_sequences
from tests.conftest import data_dir
from tests.llm.rows import ODD, documents, prose


def test_ids_equal_the_whole_tokenizer(spark):
    tokenizer, encoder = Tokenizer.from_file(word_bpe_file()), WordEncoder(word_bpe_file())
    texts = [r[0] or "" for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("text").collect()]
    odd = ["It's we'll 'sun o'clock 12.5€", "á é ́x ΑΣ ΑΣ.", "ª º × ÷ ß İ <|endoftext|> <|x", "a\x1cb\x85c d", "日本語 한국어", "ÀÉ­ é"]
    for text in [*texts, *odd, *(t or "" for t in ODD)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]


def test_documents_fill_sequences_without_gaps(spark):
    texts = [*ODD, *(prose(i, i * 3 % 50) for i in range(200))]
    got = pack_documents(documents(spark, texts), word_bpe_file(), length=64).toPandas()
    tokenizer = Tokenizer.from_file(word_bpe_file())
    for doc, rows in got.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        assert rows["length"].sum() == len(ids) and (rows["length"].iloc[:-1] == 64).all()
        for r in rows.itertuples():
            assert r.start == 64 * r.piece and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    assert got["doc_id"].nunique() == len(texts)
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert list(rows["offset"]) == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 64
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 64) + 1
    assert pack_documents(documents(spark, texts).limit(0), word_bpe_file()).count() == 0


def fewest(sizes: tuple, capacity: int) -> int:
    """Fewest sequences, by trying every set that holds the longest piece."""
    if not sizes:
        return 0
    rest = sizes[1:]
    sets = [s for n in range(len(rest) + 1) for s in combinations(range(len(rest)), n) if sizes[0] + sum(rest[i] for i in s) <= capacity]
    return 1 + min(fewest(tuple(x for i, x in enumerate(rest) if i not in s), capacity) for s in sets)


def test_plans_are_complete_and_reach_the_optimum():
    rnd = random.Random(3)
    for _ in range(60):
        sizes = tuple(sorted((rnd.randint(2, 14) for _ in range(7)), reverse=True))
        counts = {s: sizes.count(s) for s in sizes}
        plan = plan_sequences(counts, 20, tries=5000)
        placed: dict[int, int] = {}
        for filling, times in plan:
            assert sum(s * n for s, n in filling) <= 20
            for s, n in filling:
                placed[s] = placed.get(s, 0) + n * times
        assert placed == counts
        assert sum(t for _, t in plan) == fewest(sizes, 20) <= sum(t for _, t in best_fit_plan(counts, 20))


def test_plan_of_all_lengths_reaches_the_lower_bound():
    counts = {s: (100 if s <= 1024 else 90) + s * s % 13 for s in range(1, 2049)}
    least = -(-sum(s * n for s, n in counts.items()) // 2048)
    plan = plan_sequences(counts, 2048)
    assert sum(t for _, t in plan) == least < sum(t for _, t in best_fit_plan(counts, 2048))
    placed = dict.fromkeys(counts, 0)
    for filling, times in plan:
        assert sum(s * n for s, n in filling) <= 2048
        for s, n in filling:
            placed[s] += n * times
    assert placed == counts
