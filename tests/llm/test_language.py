"""Language identification: accuracy on rows that training never saw, and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from bedside.llm import jobs, language
from tests.conftest import data_dir
from tests.llm.rows import ODD, documents


def test_held_out_accuracy(spark):
    d = data_dir("sf0.01")
    truth = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "lang")
    got = jobs.document_languages(spark, d).join(truth, "doc_id").toPandas()
    assert len(got) == truth.count()
    held = got[got["held_out"] & got["lang"].notna()]
    assert len(held) > 100 and (held["lang"] == held["lang_pred"]).mean() > 0.97


def test_odd_texts_and_no_training_rows(spark):
    docs = documents(spark, ODD).withColumn("score", F.lit("replaced"))
    model = language.fit_language_model(documents(spark, ["the house and the tree", "la maison et l'arbre", None, "x"], langs=["en", "fr", "fr", None]))
    assert model.languages == ("en", "fr")
    got = {r["doc_id"]: r for r in language.predict_language(docs, model).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        known = any(c.isalpha() for c in text or "")
        assert (got[i]["lang_pred"] in model.languages) == known and (got[i]["lang_pred"] == "und") != known
        assert 0 <= got[i]["score"] <= 1 and got[i]["size"] == 7
    untrained = language.fit_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in language.predict_language(docs, untrained).collect()} == {"und"}
