"""Exact top-k search by inner product over an impact-ordered index.

Vectors are whole numbers, one posting per component.  A block of vectors keeps
its postings in segments of equal quantised impact, the size of the component.
Queries take the segments in descending order and add up scores as they go.
What the segments not yet read can add to a vector is at most the product of
the query's norm and the norm of the vector's remaining components.  Reading
stops once that proves that few vectors can still be among the best; those
are scored exactly.  Stopping later or sooner never changes the result.

Blocks of vectors meet batches of queries, both of bounded size, and each
meeting returns k rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedside.llm.near_vectors import stack
from bedside.session import materialize

_ROWS = 8192
_QUERIES = 512
_LEVELS = 12
_EXACT = float(1 << 53)


def best_products(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, vector) that contain the ``k`` best vectors of every query.

    ``own`` marks pairs that take no part.  Scores are processed by segments of
    descending impact.
    """
    k = min(k, vectors.shape[0])
    size = np.abs(vectors)
    step = max(1.0, size.max(initial=0) / _LEVELS)
    level = np.minimum(size // step, _LEVELS - 1)
    score = np.where(own, -np.inf, 0.0)
    norm = np.sqrt((queries**2).sum(axis=1))[:, None]
    enough = max(4 * k, vectors.shape[0] // 64)
    for now in range(_LEVELS - 1, -1, -1):
        segment = np.where(level == now, vectors, 0.0)
        if not segment.any():
            continue
        score += queries @ segment.T
        rest = np.where(level < now, vectors, 0.0)
        # A little more than the exact bound, for the rounding of the norms.
        open_part = norm * np.sqrt((rest**2).sum(axis=1)) * (1 + 1e-9)
        if now and open_part.mean() > np.abs(score[:, : 8 * k]).max(initial=0, where=np.isfinite(score[:, : 8 * k])):
            continue  # far from a proof
        least = np.partition(score - open_part, -k, axis=1)[:, -k, None]
        possible = (score + open_part >= least) & ~own
        if now == 0 or possible.sum(axis=1).max() <= enough:
            return np.nonzero(possible)
    return np.nonzero(~own)


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        width = len(table["vector"][0])
        asked = table["asks"].to_numpy(zero_copy_only=False)
        ids, whole = table["id"].to_numpy(), stack(table["vector"], width)
        queries, vectors = whole[asked], whole[~asked]
        query_ids, vector_ids = ids[asked], ids[~asked]
        out: list[np.ndarray] = []
        for at in range(0, len(queries) if len(vectors) else 0, 128):
            part = slice(at, at + 128)
            q, v = best_products(queries[part], vectors, query_ids[part, None] == vector_ids, k)
            a, b = queries[part][q], vectors[v]
            if np.abs(queries).max() * np.abs(vectors).max() * width < _EXACT:
                score = np.einsum("ij,ij->i", a, b).astype(np.int64)
            else:
                score = (a.astype(np.int64) * b.astype(np.int64)).sum(axis=1)
            order = np.lexsort((vector_ids[v], -score, q))
            q, v, score = q[order], v[order], score[order]
            first = np.searchsorted(q, q)
            best = np.arange(len(q)) - first < k
            out.append(np.stack([query_ids[part][q[best]], vector_ids[v[best]], score[best]]))
        found = np.concatenate(out, axis=1) if out else np.empty((3, 0), np.int64)
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    return search


def top_products(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of ``rows`` with the largest inner product for every query.

    Both tables have ``id`` (an integer) and ``vector`` (whole numbers, stored as
    doubles).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a vector with the query's own id takes no part.  Null
    ids and null or empty vectors take no part, and vectors meet only queries
    of their own length.  A query without candidates has no row.
    """
    usable = F.col("id").isNotNull() & (F.size("vector") > 0)
    rows, queries = (materialize(t.where(usable).select("id", "vector", F.size("vector").alias("width")), "vectors") for t in (rows, queries))
    blocks, batches = -(-rows.count() // _ROWS), -(-queries.count() // _QUERIES)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(n, 1))).cast("int")
    sides = rows.select("*", F.lit(False).alias("asks"), place(blocks).alias("block")).withColumn("batch", spread(batches))
    asking = queries.select("*", F.lit(True).alias("asks"), spread(blocks).alias("block")).withColumn("batch", place(batches))
    found = sides.unionByName(asking).groupBy("width", "block", "batch").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
