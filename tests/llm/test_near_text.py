"""Near-duplicate texts against all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from bedside.llm import near_text
from tests.conftest import data_dir
from tests.llm.rows import ODD, documents, prose


def shingle_set(text: str | None) -> set:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def edited(text: str, rnd: random.Random, words: int) -> str:
    parts = text.split(" ")
    for _ in range(words):
        parts[rnd.randrange(len(parts))] = f"new{rnd.randrange(99)}"
    return "  ".join(parts).capitalize()


def check(docs, texts: dict[int, str | None]) -> None:
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_text.near_duplicates(docs).collect()}
    assert got == expected(texts)


@pytest.mark.parametrize("tile", [2048, 8])
def test_same_groups_as_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_text, "_TILE", tile)
    rnd = random.Random(1)
    texts = [*ODD, "The quick  fox", "the QUICK\tfox", "É b c d e", "é b c d e"]
    passage = prose(77, 60)
    for base in range(12):
        text = prose(100 + base, 150) + " " + passage * (base % 3)
        texts += [text, text.upper(), *(edited(text, rnd, n) for n in (1, 2, 3, 4, 5, 6, 8) for _ in range(3))]
    rnd.shuffle(texts)
    check(documents(spark, texts), dict(enumerate(texts)))


def test_table_of_a_data_folder(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    check(docs, {r["doc_id"]: r["text"] for r in docs.collect()})


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", None, None, "x"])
    kept = near_text.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4]
    assert near_text.near_duplicates(docs.limit(0)).count() == 0
    assert sorted(r["doc_id"] for r in near_text.drop_near_duplicates(docs.union(docs)).collect()) == [0, 2, 3, 4]
    nameless = near_text.near_duplicates(docs.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert len(nameless) == 5 and all(r["kept"] for r in nameless)
