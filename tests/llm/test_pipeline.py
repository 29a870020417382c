"""The corpus pipeline: every stage keeps the columns, and its decision takes effect."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import ODD, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_odd_documents(spark):
    # Made up for the test, the address included.
    texts = [*ODD, *(prose(i, 60) for i in range(30)), prose(3, 60) + " again", "write to someone@mail.example now"]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").persist()
        kept[name] = docs.collect()
        if name != "sequences":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    with_letters = {i for i, t in enumerate(texts) if any(c.isalpha() for c in t or "")}
    assert {r["doc_id"] for r in kept["languages"]} == with_letters
    assert all(r["lang"] == "en" for r in kept["languages"])
    assert with_letters - {r["doc_id"] for r in kept["near-duplicates"]} == {11, len(texts) - 2}
    assert [r["text"] for r in kept["personal data"] if r["doc_id"] == len(texts) - 1] == ["write to [EMAIL] now"]
    words = lambda rows, s: sum(len(r["text"].split()) for r in rows if r["source"] == s)
    assert words(kept["source mix"], "a") > 2 * words(kept["personal data"], "a")
    assert {r["doc_id"] for r in kept["sequences"]} == {r["doc_id"] for r in kept["source mix"]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_texts_without_language_or_size(spark):
    """Made-up rows: none has a language, so only the text tells which have a letter."""
    docs = spark.createDataFrame([(0, "12 34"), (1, "été"), (2, None), (3, "call 5")], "doc_id long, text string")
    known = corpus_pipeline.keep_known_languages(spark, docs.selectExpr("*", "cast(null as string) lang"), "")
    assert sorted(r["doc_id"] for r in known.collect()) == [1, 3]
    assert corpus_pipeline.redact(spark, docs, "").columns == docs.columns
