"""Whiten vectors along their principal components, by shifted Cholesky QR.

The covariance of badly scaled vectors loses its small eigenvalues to rounding, so
it is never decomposed itself.  Instead the centred rows A are made orthogonal in
passes: every task adds up the Gram matrix of its rows, the Cholesky factor R of the
sum turns the rows into A R^-1, and the next pass starts from those.  A small shift
keeps the first factor from breaking down.  After three passes the rows are
orthogonal to working precision; the product of the factors is the R of A = QR,
whose singular values and right vectors are those of A.

Only matrices of the vectors' width reach the driver.  Vectors are whole numbers,
such as embeddings in steps of 1/256, so means are exact and no result depends on
the order of the rows beyond rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.session import materialize

_PASSES = 3
#: Components whose deviation is below this share of the first one's are rounding errors.
_LEAST = 1e-10


class Whitening(NamedTuple):
    """What ``fit_whitening`` learned from vectors of one width.

    ``n`` distinct vectors with exact ``sums`` per dimension; ``weights`` has a column
    for each component, ``explained`` its share of the variance, and
    ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity.
    """

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: list[float]
    identity_error: float


def _by_width(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and matrix of the vectors of each width."""
    widths = column.value_lengths().to_numpy(zero_copy_only=False)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        yield at, column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per width and dimension, in two halves that can't overflow."""
    for batch in batches:
        for at, x in _by_width(batch.column(0)):
            width = x.shape[1]
            halves = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
            columns = np.full(width, width), np.arange(width), np.full(width, len(at)), *halves
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["width", "i", "n", "high", "low"])


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Rows less their mean; the whole part of the mean is taken off first, without rounding."""
    whole, rest = zip(*(divmod(s, n) for s in sums))
    return x.astype(np.float64) - np.array(whole, np.float64) - np.array(rest, np.float64) / n


def _gram(vectors: DataFrame, totals: dict[int, tuple[int, list[int]]], turn: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The Gram matrix of the centred and turned vectors of each width."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_width(batch.column(0)):
                rows = turn(_centred(x, *totals[x.shape[1]]))
                found[x.shape[1]] = found.get(x.shape[1], 0) + rows.T @ rows
        for width, gram in found.items():
            if not gram.size:
                continue
            yield pa.RecordBatch.from_arrays([pa.array([width] * len(gram), pa.int64()), pa.array(range(len(gram)), pa.int64()), pa.array(list(gram))], ["width", "i", "sums"])

    def add(table: pa.Table) -> pa.Table:
        rows = np.stack(table["sums"].to_numpy()).sum(axis=0)
        return pa.table({"width": table["width"][:1], "i": table["i"][:1], "sums": pa.array([rows])})

    fields = "width long, i long, sums array<double>"
    rows = vectors.mapInArrow(task, fields).groupBy("width", "i").applyInArrow(add, fields).collect()
    return {w: np.array([r["sums"] for r in sorted(rows, key=lambda r: r["i"]) if r["width"] == w]) for w in {r["width"] for r in rows}}


def _triangle(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper R with R'R = ``gram``, plus a shift if asked for or needed."""
    least = 11 * len(gram) * np.finfo(float).eps * np.trace(gram)
    shift = least if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(least, 10 * shift)


def fit_whitening(rows: DataFrame, vector: str = "vector", components: int = 4) -> dict[int, Whitening]:
    """Components of the distinct vectors, by width.

    ``vector`` is an array<bigint>; null and empty vectors take no part, and a vector
    with a null component must not be there.  There are at most ``components``, by
    falling variance, and none where all vectors are equal.  Equal vectors count once,
    so large groups of copies don't bend the components.
    """
    own = rows.select(F.col(vector).alias("x")).where(F.size("x") > 0).distinct()
    own = materialize(own, "distinct-vectors")
    sums = own.mapInArrow(_sum_up, "width long, i long, n long, high long, low long").groupBy("width", "i")
    sums = sums.agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("width", "i").collect()
    totals = {w: (next(r["n"] for r in sums if r["width"] == w), [(r["high"] << 32) + r["low"] for r in sums if r["width"] == w]) for w in {r["width"] for r in sums}}

    factors: list[dict[int, np.ndarray]] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        for factor in factors:
            if x.shape[1] in factor:
                x = np.linalg.solve(factor[x.shape[1]].T, x.T).T
        return x

    for nth in range(_PASSES):
        grams = _gram(own, totals, orthogonal)
        factors.append({w: _triangle(g, nth == 0) for w, g in grams.items() if np.trace(g) > 0})

    weights, explained = {}, {}
    for width, (n, _) in totals.items():
        weights[width], explained[width] = np.empty((width, 0)), []
        if width in factors[-1]:
            _, deviation, axes = np.linalg.svd(np.linalg.multi_dot([f[width] for f in reversed(factors)]))
            k = min(components, int((deviation > _LEAST * deviation[0]).sum()))
            weights[width] = axes[:k].T * (np.sqrt(n) / deviation[:k])
            explained[width] = (deviation[:k] ** 2 / (deviation**2).sum()).tolist()
    grams = _gram(own, totals, lambda x: x @ weights[x.shape[1]])
    error = {w: float(np.abs(g / totals[w][0] - np.eye(len(g))).max(initial=0)) for w, g in grams.items()}
    return {w: Whitening(*totals[w], weights[w], explained[w], error.get(w, 0.0)) for w in totals}


def whiten(rows: DataFrame, fitted: dict[int, Whitening], vector: str = "vector", into: str = "whitened") -> DataFrame:
    """``rows`` with the whitened components of every vector as an array of doubles.

    It is empty for an empty vector or a width that wasn't fitted, and null for a null vector.
    """
    models = {w: tuple(m[:3]) for w, m in fitted.items()}
    others = [c for c in rows.columns if c != into]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(vector))
            found = [[] if ok else None for ok in column.is_valid().to_pylist()]
            for at, x in _by_width(column.fill_null([])):
                if x.shape[1] in models:
                    n, sums, weights = models[x.shape[1]]
                    for i, values in zip(at, _centred(x, n, sums) @ weights):
                        found[i] = values
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))], [*batch.schema.names, into])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*others).schema.fields)
    return rows.select(*others).mapInArrow(task, f"{fields}, `{into}` array<double>")
