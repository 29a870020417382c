"""Text quality by the perplexity of a character model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over 5-grams of
characters, one for each language.  A gram is one 60-bit number, 12 bits a
character, so its context and its shorter suffix are shifts and masks.

Spark counts the grams of all texts and works out the probability of each by
joins of its count with those of its suffixes.  That table is what the texts are
scored with.  It grows far more slowly than they do, but without a bound, so it
goes to the tasks in shards of bounded size.  A text is kept unless its perplexity,
or that of its least likely word, exceeds a quantile of what trusted texts of its
language, left out of the counts, reach.  The mean over a text hides a few foreign
words, such as insults in normal prose; the least likely word shows them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedside.session import materialize

ORDER = 5
QUANTILE = 0.99
WORD = 4  # letters; shorter words have too few for a mean
SHARD_GRAMS = 1 << 22  # 50 MB in every task
_BITS = 12
_PIECE = 1 << 16  # characters read at a time, so a long text needs little memory
_BUFFER = 1 << 22  # grams held by a counting task
_LETTER = np.array([chr(c).isalpha() for c in range(1 << _BITS)])
_SCORES = ("perplexity", "word_perplexity")
_COUNTED = "lang string, gram long, n long"
_COUNTS = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])


def grams(text: str) -> Iterator[np.ndarray]:
    """One gram for every character of the lower-cased text, which starts after line breaks.

    Characters from U+1000 on share their 12 bits with others.
    """
    before = "\n" * (ORDER - 1)
    for at in range(0, len(text), _PIECE):
        piece = text[at : at + _PIECE]
        codes = np.frombuffer((before + piece).lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes = (codes ^ (codes >> _BITS)) & ((1 << _BITS) - 1)
        found = codes[: len(codes) - ORDER + 1].copy()
        for k in range(1, ORDER):
            found <<= _BITS
            found |= codes[k : len(codes) - ORDER + 1 + k]
        yield found
        before = piece[1 - ORDER :]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, bool], list[np.ndarray]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, counted), parts in held.items():
            found, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(found), np.int8))), pa.array(found), pa.array(n * counted)], schema=_COUNTS)
        held.clear()

    for batch in batches:
        for text, lang, counted in zip(*batch.columns):
            for found in grams(text.as_py()):
                held.setdefault((lang.as_py(), counted.as_py()), []).append(found)
                size += len(found)
                if size >= _BUFFER:
                    yield from flush()
                    size = 0
    yield from flush()


def _discounted(level: DataFrame) -> DataFrame:
    """Add ``cut``, what smoothing takes off each count: one of three discounts for each language.

    Where too few grams occur once to four times to estimate a discount, it is 0.5.
    """
    n = F.col("n")
    seen = level.groupBy("lang").agg(*(F.count_if(n == i).alias(f"n{i}") for i in range(1, 5)))
    share = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    cuts = [F.coalesce(i - (i + 1) * share * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}")), F.lit(0.5)) for i in (1, 2, 3)]
    cuts = [F.least(F.greatest(cut, F.lit(0.1)), F.lit(float(i))).alias(f"cut{i}") for i, cut in enumerate(cuts, 1)]
    cut = F.when(n == 0, 0.0).when(n == 1, F.col("cut1")).when(n == 2, F.col("cut2")).otherwise(F.col("cut3"))
    # One row per language.
    return level.join(F.broadcast(seen.select("lang", *cuts)), "lang").select("lang", "gram", "n", cut.alias("cut"))


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``p``, its last character's probability after the others.

    ``counts`` has every gram to be scored, with ``n`` 0 where trusted text lacks it.
    A shorter gram counts the different characters that come before it.
    """
    levels = [counts]
    for k in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << _BITS * k) - 1).alias("gram")
        levels.append(materialize(levels[-1].groupBy("lang", suffix).agg(F.count_if(F.col("n") > 0).alias("n")), "grams"))
    shorter = None
    for k, level in enumerate(reversed(levels), 1):
        context = Window.partitionBy("lang", F.shiftright("gram", _BITS))  # at most 4096 grams
        level = _discounted(level).select("*", F.sum("n").over(context).alias("total"), F.sum("cut").over(context).alias("freed"))
        if shorter is None:
            level = level.withColumn("less", F.lit(1.0 / (1 << _BITS)))
        else:
            level = level.withColumn("suffix", F.col("gram").bitwiseAND((1 << _BITS * (k - 1)) - 1)).join(shorter, ["lang", "suffix"])
        p = F.when(F.col("total") > 0, (F.col("n") - F.col("cut") + F.col("freed") * F.col("less")) / F.col("total")).otherwise(F.col("less"))
        probabilities = level.select("lang", "gram", p.alias("p"))
        shorter = probabilities.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("less"))
    return probabilities


class _Words:
    """The mean of each word's values, from the grams and values of a text piece by piece."""

    def __init__(self) -> None:
        self._sums, self._sizes = [np.zeros(1)], [np.zeros(1, np.int64)]
        self._inside = False

    def add(self, found: np.ndarray, values: np.ndarray) -> None:
        letter = _LETTER[found & ((1 << _BITS) - 1)]
        word = np.cumsum(letter & ~np.r_[self._inside, letter[:-1]])  # 0 goes on from the piece before
        self._inside = letter[-1]
        for held, new in ((self._sums, np.bincount(word, values * letter)), (self._sizes, np.bincount(word[letter], minlength=word[-1] + 1))):
            new[0] += held[-1][-1]
            held[-1] = held[-1][:-1]
            held.append(new)

    def means(self) -> np.ndarray:
        sums, sizes = np.concatenate(self._sums), np.concatenate(self._sizes)
        return (sums[sizes >= WORD] / sizes[sizes >= WORD]).astype(np.float32)


def _add_shard(texts: DataFrame, shard: DataFrame) -> DataFrame:
    """Add to ``log_p`` of every text, and to its ``words``, what the grams of one shard contribute."""
    rows = shard.toArrow()
    model = {}
    langs = rows["lang"].combine_chunks().dictionary_encode()
    for i, lang in enumerate(langs.dictionary.to_pylist()):
        own = np.flatnonzero(langs.indices.to_numpy() == i)
        found = rows["gram"].to_numpy()[own]
        order = np.argsort(found)
        model[lang] = found[order], rows["log_p"].to_numpy()[own][order]
    sent = texts.sparkSession.sparkContext.broadcast(model)
    at = {name: texts.columns.index(name) for name in ("text", "lang", "log_p", "length", "words")}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, lengths = batch.column(at["log_p"]).to_numpy().copy(), np.zeros(batch.num_rows, np.int64)
            means, before = [], batch.column(at["words"])
            for i, (text, lang) in enumerate(zip(batch.column(at["text"]), batch.column(at["lang"]))):
                known, log_p = sent.value.get(lang.as_py(), (np.empty(0, np.int64), np.empty(0, np.float32)))
                words = _Words()
                for found in grams(text.as_py() or ""):
                    lengths[i] += len(found)
                    order = np.argsort(found)  # neighbours are then looked up together
                    place = np.searchsorted(known, found[order])
                    hit = place < len(known)
                    hit[hit] = known[place[hit]] == found[order[hit]]
                    values = np.zeros(len(found))
                    values[order[hit]] = log_p[place[hit]]
                    sums[i] += values.sum()
                    words.add(found, values)
                means.append(words.means() + (before[i].values.to_numpy() if before[i].is_valid else np.float32(0)))
            columns = list(batch.columns)
            columns[at["log_p"]], columns[at["length"]] = pa.array(sums), pa.array(lengths)
            columns[at["words"]] = pa.array(means, pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return texts.mapInArrow(add, texts.schema)


def add_perplexity(docs: DataFrame, trusted: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Replace the text of ``docs`` by its ``perplexity`` under a model of the ``trusted`` texts.

    ``word_perplexity`` is that of its least likely word of four letters or more,
    null where it has none.
    Both tables have the two named columns.  A null or empty text has no perplexity.
    Null is a language of its own, and without trusted text in a language all
    characters are equally likely.  Columns already named like the new ones are
    replaced, others are kept.
    """
    language = F.coalesce(F.col(lang), F.lit("")).alias("lang")
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in (text, *_SCORES))).alias("rest")
    texts = docs.select(rest, F.col(text).alias("text"), language, F.lit(0.0).alias("log_p"), F.lit(0).cast("long").alias("length"), F.lit(None).cast("array<float>").alias("words"))
    counted = trusted.select(F.col(text).alias("text"), language, F.lit(True)).where("text != ''").mapInArrow(_count, _COUNTED)
    wanted = texts.select("text", "lang", F.lit(False)).where("text != ''").mapInArrow(_count, _COUNTED)
    counts = materialize(counted.union(wanted).groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    model = materialize(gram_probabilities(counts).select("lang", "gram", F.log("p").cast("float").alias("log_p")), "gram-probabilities")
    shards = max(1, -(-model.count() // SHARD_GRAMS))
    for i in range(shards):
        texts = _add_shard(texts, model.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == i))
        if i + 1 < shards:
            texts = materialize(texts, "partly-scored")
    perplexity = F.when(F.col("length") > 0, F.exp(-F.col("log_p") / F.col("length")))
    scores = perplexity.alias("perplexity"), F.exp(-F.array_min("words")).alias("word_perplexity")
    return materialize(texts.select("rest", *scores), "perplexities").select("rest.*", *_SCORES)


def judge_fluency(scored: DataFrame, sets_limit: Column, lang: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """Add ``most`` and ``word_most``, the highest perplexities allowed in the row's language, and ``kept``.

    Each limit is the ``quantile`` of the rows where ``sets_limit`` holds: trusted
    ones that the model was not trained on.  A language without such a row has a
    null limit and keeps all its texts.  A row without perplexity is not kept.
    Columns already named like the new ones are replaced.
    """
    scored = scored.drop("most", "word_most", "kept")
    limit = [F.percentile_approx(score, quantile, 10_000).alias(most) for score, most in zip(_SCORES, ("most", "word_most"))]
    limits = scored.where(sets_limit).groupBy(F.col(lang).alias("_limit_lang")).agg(*limit)
    fluent = [F.coalesce(F.col(score) <= F.col(most), F.lit(True)) for score, most in zip(_SCORES, ("most", "word_most"))]
    kept = F.col("perplexity").isNotNull() & fluent[0] & fluent[1]
    # One row per language.
    judged = scored.join(F.broadcast(limits), F.col(lang).eqNullSafe(F.col("_limit_lang")), "left")
    return judged.drop("_limit_lang").withColumn("kept", kept)
