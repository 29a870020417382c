"""Repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bedside.llm import repeated_text
from tests.conftest import data_dir
from tests.llm.rows import ODD, documents, prose


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    out = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        spans = sum(1 for n, g in enumerate(gone) if g and (n == 0 or not gone[n - 1]))
        out[i] = len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)
    return out


def check(docs, texts: dict[int, str | None]) -> None:
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_text.remove_repeated_text(docs).collect()}
    want = expected(texts)
    assert got.keys() == want.keys()
    assert [i for i in want if got[i] != want[i]] == []


@pytest.mark.parametrize("bucket_bytes,part", [(8 << 20, 1 << 14), (2000, 1 << 14), (2000, 3)])
def test_same_bytes_as_all_windows(spark, monkeypatch, bucket_bytes, part):
    monkeypatch.setattr(repeated_text, "_BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(repeated_text, "_PART", part)
    rnd = random.Random(2)
    passages = [prose(i, 40) for i in range(6)] + ["é" * 60, "ab" * 80, "\x00" * 55]
    texts = [*ODD, *ODD, prose(9, 9)[:49], prose(9, 9)[:50], prose(9, 9)[:51], prose(9, 9)[:50]]
    for i in range(120):
        part = rnd.choice(passages)
        cut = rnd.randrange(len(part))
        texts.append(prose(1000 + i, rnd.randrange(20)) + part[cut:] + prose(2000 + i, rnd.randrange(9)) + rnd.choice(passages)[: rnd.randrange(45, 90)])
    rnd.shuffle(texts)
    check(documents(spark, texts).repartition(5), dict(enumerate(texts)))


def test_table_of_a_data_folder(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    check(docs, {r["doc_id"]: r["text"] for r in docs.collect()})


def test_empty_table_and_null_keys(spark):
    docs = documents(spark, [prose(1, 50)] * 3)
    assert repeated_text.remove_repeated_text(docs.limit(0)).count() == 0
    nameless = repeated_text.remove_repeated_text(docs.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert [r["n_removed"] for r in nameless] == [0, 0, 0]


def test_no_task_orders_a_common_passage_alone(spark, monkeypatch):
    """A passage that all documents share, each with its own text beside it, is put in order in small parts."""
    monkeypatch.setattr(repeated_text, "_PART", 20)
    tables = {}
    for name in ("materialize", "ordered_windows"):
        original = getattr(repeated_text, name)
        monkeypatch.setattr(repeated_text, name, lambda *args, name=name, original=original: tables.setdefault(name, original(*args)))
    texts = [prose(100 + i, 15) + prose(1, 40) + prose(900 + i, 15) for i in range(300)]
    check(documents(spark, texts).repartition(7), dict(enumerate(texts)))
    runs = tables["materialize"].where("anchor is not null")
    assert runs.groupBy("anchor").count().agg(F.max("count")).first()[0] > 100
    assert runs.groupBy("anchor", "part").count().agg(F.max("count")).first()[0] <= 20
    firsts = tables["ordered_windows"].where("window is not null")
    assert firsts.groupBy("window").count().agg(F.max("count")).first()[0] <= 300 / 20 + 1
