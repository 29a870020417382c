"""Perplexity of a character model: equal to its formula, quality of the decision, odd texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedside.llm import fluency, jobs
from tests.conftest import data_dir
from tests.llm.rows import ODD, documents, prose


def five_grams(text: str) -> list[str]:
    padded = "\n" * 4 + text.lower()
    return [padded[i : i + 5] for i in range(len(text))]


def plain_model(trusted: list[str]):
    """The probability of a gram's last character, straight from the definition."""
    counts = {5: Counter(g for t in trusted for g in five_grams(t))}
    for k in range(4, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])

    def cut(k: int, n: int) -> float:
        of = Counter(counts[k].values())
        i = min(n, 3)
        if not (of[1] and of[i]):
            return 0.5
        return min(max(i - (i + 1) * of[1] / (of[1] + 2 * of[2]) * of[i + 1] / of[i], 0.1), i)

    def p(gram: str) -> float:
        k = len(gram)
        if not k:
            return 1 / 4096
        same = {g: n for g, n in counts[k].items() if g[:-1] == gram[:-1]}
        if not same:
            return p(gram[1:])
        own = same.get(gram, 0)
        freed = sum(cut(k, n) for n in same.values())
        return (own - (cut(k, own) if own else 0) + freed * p(gram[1:])) / sum(same.values())

    return p


@pytest.mark.parametrize("shard", [fluency.SHARD_GRAMS, 150])
def test_equals_the_formula(spark, monkeypatch, shard):
    monkeypatch.setattr(fluency, "SHARD_GRAMS", shard)
    texts = [prose(1, 12), prose(2, 9), "The end of the road", prose(3, 5), "xyz and the rest", "été"]
    docs = documents(spark, texts)
    got = fluency.add_perplexity(docs, docs.where("doc_id < 3")).collect()
    p = plain_model(texts[:3])
    assert len(got) == len(texts)
    for row in got:
        found = five_grams(texts[row["doc_id"]])
        assert row["perplexity"] == pytest.approx(math.exp(-sum(math.log(p(g)) for g in found) / len(found)), rel=1e-5)
        words = [found[m.start() : m.end()] for m in re.finditer(r"[^\W\d_]{4,}", texts[row["doc_id"]])]
        worst = max((math.exp(-sum(math.log(p(g)) for g in w) / len(w)) for w in words), default=None)
        assert row["word_perplexity"] == (worst and pytest.approx(worst, rel=1e-5))


def test_long_text_is_read_whole():
    text = prose(4, 20_000)
    found = [g for piece in fluency.grams(text) for g in piece.tolist()]
    assert len(text) > fluency._PIECE
    assert found == [sum(ord(c) << 12 * (4 - i) for i, c in enumerate(g)) for g in five_grams(text)]


def test_words_across_pieces_are_whole(monkeypatch):
    text = "a longer word, then x9yzzy and 12 more of them"
    found = {}
    for piece in (fluency._PIECE, 5):
        monkeypatch.setattr(fluency, "_PIECE", piece)
        words, at = fluency._Words(), 0
        for part in fluency.grams(text):
            words.add(part, np.arange(at, at + len(part), dtype=float))
            at += len(part)
        found[piece] = words.means().tolist()
    assert list(found.values()) == [[(m.start() + m.end() - 1) / 2 for m in re.finditer("[a-z]{4,}", text)]] * 2


def test_labelled_documents(spark):
    """Rejects most bad and toxic documents and next to no good ones among those the model never counted."""
    d = data_dir("sf0.1")
    labels = spark.read.parquet(f"{d}/labels.parquet")
    judged = jobs.document_fluency(spark, d).join(labels, "doc_id").where("quality = 0 or toxic = 1 or crc32(cast(doc_id as string)) % 5 = 0")
    kept = F.avg(F.col("kept").cast("int"))
    share = {(r["quality"], r["toxic"]): r["kept"] for r in judged.groupBy("quality", "toxic").agg(kept.alias("kept")).collect()}
    assert share[1, 0] > 0.97 and share[0, 0] < 0.3 and share[0, 1] < 0.3
    by_lang = {r["lang"]: r["kept"] for r in judged.where("toxic = 1 and quality = 1").groupBy("lang").agg(kept.alias("kept")).collect()}
    assert by_lang["en"] < 0.05


def test_odd_texts(spark):
    docs = documents(spark, ODD * 2, langs=["en", None] * len(ODD)).withColumn("kept", F.lit("replaced")).withColumn("log_p", F.lit(3))
    for trusted in (docs.limit(0), docs.where("doc_id > 7")):
        scored = fluency.add_perplexity(docs, trusted)
        got = fluency.judge_fluency(scored, F.col("doc_id") % 3 == 0)
        assert set(got.columns) == {*docs.columns, "perplexity", "most", "word_perplexity", "word_most"} - {"text"}
        rows = {r["doc_id"]: r for r in got.collect()}
        assert len(rows) == 2 * len(ODD)
        for i, text in enumerate(ODD * 2):
            assert (rows[i]["perplexity"] is None) == (not text)
            assert text or not rows[i]["kept"]
        assert all(r["kept"] == bool(r["perplexity"]) for r in fluency.judge_fluency(scored, F.lit(None).cast("boolean")).collect())
    assert fluency.judge_fluency(fluency.add_perplexity(docs.limit(0), docs), F.lit(True)).count() == 0
