"""Small tables that the tests of this folder build; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, `_key` string"
WORDS = "the of and to in is that with for was on are by this have from or had not but what all were when".split()


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "ing", "ed", "ly", str(rnd.randrange(9))]) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None, langs: list[str | None] | None = None) -> DataFrame:
    """Documents with ids 0.. and two extra columns whose names operators use themselves."""
    n = len(texts)
    rows = [(i, t, (langs or ["en"] * n)[i], (sources or ["s"] * n)[i], len(t or ""), 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "\t\n", "a", "é", "12 34", "\U0001F600", "x" * 70_000, prose(1, 9000), prose(2, 40), prose(2, 40), "ß ǅ́ end", "nul\x00byte"]
