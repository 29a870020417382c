"""The operators of this package applied to the whole tables of a data folder."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm import fluency, language, license_scan, mixing, near_text, near_vectors, packing, pii, placement, repeated_text, top_products, whitening
from bedside.llm.id_filter import may_have
from bedside.session import materialize
from bedside.sources.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = language.is_held_out(F.col("doc_id"))
    model = language.fit_language_model(docs.where(~held_out))
    found = language.predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document on one of eight shards, and on one of nine, by its id."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    placed = placement.place_documents(docs, placement.tree_of(8), placement.tree_of(9))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like the trusted ones of their language: good by all their labels, and not toxic."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    trusted = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).where("quality = 1 and toxic = 0")
    trusted = materialize(trusted.select("doc_id", language.is_held_out(F.col("doc_id")).alias("sets_limit")), "trusted")
    teachers = trusted.where("not sets_limit")
    # Only texts that may be among them are moved to find them.
    likely = may_have(docs, ["doc_id"], teachers).where("_may_have").select(*docs.columns)
    scored = fluency.add_perplexity(docs, likely.join(teachers, "doc_id", "left_semi"))
    judged = fluency.judge_fluency(scored.join(trusted, "doc_id", "left"), F.col("sets_limit"))
    return judged.select("doc_id", "lang", "perplexity", "most", "word_perplexity", "word_most", "kept")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and a list of the personal data found in every document."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    spans = F.col("pii_spans")
    base = F.filter(spans, lambda s: s["kind"].isin([k.name for k in pii.BASE_KINDS]))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, k.name))).cast("long").alias(f"n_{k.name}") for k in pii.BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(pii.render_spans(base).cast("binary"), 256).alias("base_sha256"),
        pii.render_spans(spans).alias("spans"),
        F.transform(spans, lambda s: s["score"]).alias("scores"),
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return packing.pack_documents(docs, word_bpe_file())


def word_bpe_file() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, weighed 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_text.near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding, within its label."""
    return near_vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))


def vector_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by inner product of components in steps of 1/256."""
    rows = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = rows.where(finite).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    return top_products.top_products(rows, rows.where("id % 50 = 0"))


def document_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    cleaned = repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases of every document with their places, and the labels of all notices found."""
    found = license_scan.find_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    base = F.filter("found", lambda x: x["notice"] < len(license_scan.PHRASES))
    starts = F.transform(base, lambda x: x["first_word"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four main components of all distinct ones, in steps of 1/256."""
    rows = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    fitted = whitening.fit_whitening(rows)
    # A row for each width of vectors, of which a table has few.
    schema = "width int, n long, sums array<decimal(38,0)>, explained array<double>, identity_error double"
    facts = spark.createDataFrame([(w, m.n, [Decimal(s) for s in m.sums], m.explained, m.identity_error) for w, m in fitted.items()], schema)
    found = whitening.whiten(rows, fitted).withColumn("width", F.size("vector")).join(F.broadcast(facts), "width")
    # Exact in whole numbers, and null where they don't fit a long.
    apart = F.zip_with("vector", "sums", lambda x, s: F.try_subtract(F.try_multiply("n", x), s.try_cast("long")))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    found = found.select("*", deviation.alias("deviation"), F.posexplode(F.arrays_zip("whitened", "explained")).alias("nth", "c"))
    return found.select("vec_id", (F.col("nth") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
