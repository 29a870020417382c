"""Mix sources to target weights by whole copies of documents.

A source's target over its size is the number of copies each of its documents
should have.  The whole part is given to all; the fraction is settled by
pivotal rounding: two documents with a fraction left trade words until one of
them reaches 0 or 1 copies, the direction drawn at random so that each
document's expected copies stay what they were.  Words are conserved in every
trade, so a source misses its target only by the last document's fraction.

Documents are rounded in chunks of bounded size; the one fraction that each
chunk leaves goes on to the next level, until a source has one left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedside.llm.id_filter import may_have
from bedside.session import materialize

#: Words are maximal runs of characters other than space, tab, line and page breaks.
WORD = "[^\\x20\\x09-\\x0D]+"
_CHUNK = 256
_ITEM = "struct<less:bigint,id:bigint,size:bigint,p:double>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], cap: float) -> DataFrame:
    """Targets of a table of (source, source_size): shares of the total by weight, at most ``cap`` times the size.

    What a cap cuts off goes to the other sources by weight.  With the sources
    ordered by how soon they reach their cap, the capped ones are a prefix, so
    running sums give the answer without repeating the sharing.  The table has
    one row per source and is ordered in one task.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").isNull(), "source")
    soonest = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    from_here = soonest.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(named) - 1) % len(weights) + 1)
    return (
        sizes.withColumns({"weight": weight, "most": F.col("source_size") * F.lit(float(cap)), "total": F.sum("source_size").over(everything)})
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(from_here))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", "target")
    )


def _draw(*cols: Column) -> Column:
    """A number in (0, 1) that depends on the given values alone."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _trade(seed: int):
    """One step of pivotal rounding: ``acc.open`` and the next item trade words until one is settled."""

    def step(acc: Column, x: Column) -> Column:
        a = acc["open"]
        up = F.least((1 - a["p"]) * a["size"], x["p"] * x["size"])
        down = F.least(a["p"] * a["size"], (1 - x["p"]) * x["size"])
        rise = _draw(a["id"], x["id"], F.lit(seed)) * (up + down) < down
        moved = F.when(rise, up).otherwise(-down)
        # Which of the two is settled follows from the limit that was reached.
        a_done = F.when(rise, (1 - a["p"]) * a["size"] <= x["p"] * x["size"]).otherwise(a["p"] * a["size"] <= (1 - x["p"]) * x["size"])
        new_a = F.when(a_done, F.when(rise, 1.0).otherwise(0.0)).otherwise(a["p"] + moved / a["size"])
        new_x = F.when(a_done, x["p"] - moved / x["size"]).otherwise(F.when(rise, 0.0).otherwise(1.0))
        with_p = lambda s, p: F.struct(s["less"].alias("less"), s["id"].alias("id"), s["size"].alias("size"), p.alias("p"))
        pair = F.array(with_p(a, new_a), with_p(x, new_x))
        settled = F.when(a_done, pair[0]).otherwise(pair[1])
        rest = F.when(a_done, pair[1]).otherwise(pair[0])
        return F.struct(rest.alias("open"), F.concat(acc["done"], F.array(settled)).alias("done"))

    return step


def _round_chunks(items: DataFrame, seed: int) -> DataFrame:
    """Round each chunk (source, chunk) of items; returns its settled items and the one left open."""
    one = F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("less"), "id", "size", "p").cast(_ITEM)))
    rows = items.groupBy("source", "chunk").agg(one.alias("all"))
    start = F.struct(F.col("all")[0].alias("open"), F.array().cast(f"array<{_ITEM}>").alias("done"))
    return rows.withColumn("r", F.aggregate(F.slice("all", 2, _CHUNK * 1000), start, _trade(seed))).select("source", "chunk", "r.open", "r.done")


def mix_sources(
    docs: DataFrame,
    *,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    cap: float = 3.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Copies of each document that bring every source near its share of all words.

    Sources are weighed by ``weights``, repeating, in code-point order with null
    last, and share 100% of the words; a target stops at ``cap`` times the
    source's words.  Returns one row per (key, source): ``size`` in words,
    ``n_rows`` that share the key, ``source_size``, ``target`` and ``copies``.
    Null texts and texts without words have size 0 and are rounded on their
    own.  Rows that share key and source are one unit and get equal copies.
    The result depends on the rows and ``seed`` alone.
    """
    unit = (
        docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy("key", "source")
        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n_rows"))
    )
    unit = materialize(unit, "mix-units")
    per_source = unit.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_units"))
    targets = source_targets(per_source.select("source", "source_size"), weights, cap).withColumnRenamed("source", "_source")
    per_source = materialize(
        per_source.join(targets.drop("source_size"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-targets"
    )
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    near = F.round(share)
    share = F.when(F.abs(share - near) < 1e-12, near).otherwise(share)
    sources = per_source.withColumnRenamed("source", "_source")
    rows = (
        unit.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumns({"id": F.xxhash64("key", "source"), "whole": F.floor(share), "p": share - F.floor(share)})
    )
    chunks = F.ceil(F.col("n_units") / _CHUNK)
    items = rows.where((F.col("p") > 0) & (F.col("size") > 0)).select(
        "source", F.pmod(F.xxhash64("id", F.lit(seed)), chunks).alias("chunk"), "id", "size", "p"
    )
    most = per_source.agg(F.max(chunks)).first()[0] or 0
    settled = []
    while True:
        level = materialize(_round_chunks(items, seed + len(settled)), "mix-level")
        settled.append(level.select("source", F.explode("done").alias("d")).select("d.id", "d.p"))
        items = level.select("source", F.floor(F.col("chunk") / _CHUNK).alias("chunk"), "open.*").drop("less")
        if most <= 1:
            break
        most = -(-most // _CHUNK)
    settled.append(items.select("id", F.when(_draw(F.col("id"), F.lit(seed)) < F.col("p"), 1.0).otherwise(0.0).alias("p")))
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.unionByName(more)
    extra = extra.withColumnsRenamed({"id": "_id", "p": "extra"})
    own = F.when(_draw(F.col("id"), F.lit(seed)) < F.col("p"), 1.0).otherwise(0.0)
    return rows.join(extra, F.col("id") == F.col("_id"), "left").select(
        F.col("key").alias(key),
        F.col("source").alias(source),
        "size",
        "n_rows",
        "source_size",
        "target",
        (F.col("whole") + F.coalesce("extra", own)).cast("long").alias("copies"),
    )


def take_copies(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` gives them copies, with the same columns.

    Most documents of a source get the same number of copies, which its name tells; only
    the others' texts are joined with their own number.
    """
    mixed = mix_sources(docs, key=key, source=source, text=text, **settings).select(key, source, F.col("copies").alias("_mix_copies"))
    mixed = materialize(mixed, "mix-copies")
    usual = materialize(mixed.groupBy(F.col(source).alias("_mix_source")).agg(F.mode("_mix_copies").alias("_mix_copies")), "mix-usual")
    same = lambda name, other: F.col(name).eqNullSafe(F.col(other))
    others = mixed.join(usual.withColumnRenamed("_mix_copies", "_mix_usual"), same(source, "_mix_source")).where("_mix_copies != _mix_usual")
    marked = may_have(docs, [key, source], others.select(key, source))
    named = mixed.withColumnsRenamed({key: "_mix_key", source: "_mix_source"})
    taken = marked.where("not _may_have").join(usual, same(source, "_mix_source")).select(*docs.columns, "_mix_copies")
    taken = taken.union(marked.where("_may_have").join(named, same(key, "_mix_key") & same(source, "_mix_source")).select(*docs.columns, "_mix_copies"))
    repeated = taken.where("_mix_copies > 0").withColumn("_mix_nth", F.explode(F.sequence(F.lit(1), "_mix_copies")))
    return repeated.select(*docs.columns)
