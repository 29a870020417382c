"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts, per language, how often each hashed n-gram occurs; Spark adds
the counts of all tasks.  The model is one matrix of log-probabilities, buckets
by languages, whose size depends on neither the number nor the length of the
texts, so it is sent to every task.  A text's score for a language is the sum
of the rows its n-grams select.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
_BITS = 15
_PIECE = 1 << 16  # characters scored at a time, so a long text needs little memory
_MIX = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code-point order, and log-probabilities with one row per bucket."""

    languages: tuple[str, ...]
    log_prob: np.ndarray
    log_prior: np.ndarray


def buckets(text: str) -> np.ndarray:
    """Hashed 2-grams and 3-grams of the lower-cased text; empty without letters.

    ASCII characters other than letters count as spaces, so digits,
    punctuation and mark-up say nothing about the language.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = (codes < 128) & ((codes < 97) | (codes > 122))
    if plain.all() or not any(c.isalpha() for c in text):
        return np.empty(0, np.uint32)
    codes = np.where(plain, np.uint32(32), codes)
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
    two = codes[:-1] * np.uint32(8191) + codes[1:]
    three = two[:-1] * np.uint32(131071) + codes[2:]
    hashed = np.concatenate([two, three]) * _MIX
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x85EBCA6B)
    return hashed >> np.uint32(32 - _BITS)


def _pieces(text: str) -> Iterator[np.ndarray]:
    for at in range(0, len(text), _PIECE):
        yield buckets(text[at : at + _PIECE])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1)):
            lang = lang.as_py()
            counts = seen.setdefault(lang, np.zeros(1 << _BITS, np.int64))
            docs[lang] = docs.get(lang, 0) + 1
            for found in _pieces(text.as_py()):
                counts += np.bincount(found, minlength=len(counts))
    for lang, counts in seen.items():
        at = np.flatnonzero(counts)
        columns = [[lang] * (len(at) + 1), np.r_[-1, at].astype(np.int32), np.r_[docs[lang], counts[at]]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64()))], ["lang", "bucket", "n"])


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row that has a text and a language.

    At most languages times 32,769 sums reach the driver, whatever the number of
    rows.  Without any usable row the model knows no language.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sums = rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = tuple(sorted(sums["lang"].unique()))
    counts, docs_of = np.zeros((1 << _BITS, len(names))), np.ones(len(names))
    column = sums["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(int)
    bucket, n = sums["bucket"].to_numpy(), sums["n"].to_numpy()
    counts[bucket[bucket >= 0], column[bucket >= 0]] = n[bucket >= 0]
    docs_of[column[bucket < 0]] = n[bucket < 0]
    smooth = counts + 0.5
    return LanguageModel(names, np.log(smooth / smooth.sum(axis=0)).astype(np.float32), np.log(docs_of / docs_of.sum()))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add ``into``, the likeliest language of each whole text, and ``score``, its posterior probability.

    A text that is null or has no letter, and any text under a model without
    languages, gets ``und`` and score 0.  Ties go to the first language.
    Columns already named like the two new ones are replaced, others kept.
    """
    docs = docs.drop(into, score)
    # Plain arrays, which workers can read without this package.
    sent = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_prob, model.log_prior))
    at = docs.columns.index(text)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_prob, log_prior = sent.value
        for batch in batches:
            langs, scores = [], []
            for value in batch.column(at):
                total, letters = log_prior.copy(), False
                for found in _pieces(value.as_py() or "") if languages else ():
                    letters |= len(found) > 0
                    total += log_prob[found].sum(axis=0, dtype=np.float64)
                best = int(total.argmax()) if letters else -1
                langs.append(languages[best] if letters else UNKNOWN)
                scores.append(float(1 / np.exp(total - total[best]).sum()) if letters else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, into, score])

    added = [T.StructField(into, T.StringType()), T.StructField(score, T.DoubleType())]
    return docs.mapInArrow(label, T.StructType([*docs.schema.fields, *added]))


def is_held_out(key: Column, folds: int = 5) -> Column:
    """One fold of the rows, chosen by the key's text; a null key is never held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))
