"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that its
predecessor kept and returns documents with the same columns; the last returns
the pieces of the packed sequences.  ``run`` writes the result of every step
under the session's checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm import jobs, language, mixing, near_text, packing, pii
from bedside.session import materialize
from bedside.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and put the predicted language where none is given."""
    model = language.fit_language_model(docs)
    found = language.predict_language(docs, model, into="_lang", score="_score")
    # A model without languages can't tell which texts have a letter.
    known = found.where(F.col("_lang") != language.UNKNOWN) if model.languages else found.where(F.col("text").rlike(r"\p{L}"))
    return known.withColumn("lang", F.coalesce("lang", F.nullif("_lang", F.lit(language.UNKNOWN)))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_text.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    redacted = pii.redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    return mixing.take_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts into sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.word_bpe_file())


STAGES = [
    ("languages", keep_known_languages),
    ("near-duplicates", drop_near_copies),
    ("personal data", redact),
    ("source mix", mix),
    ("sequences", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
