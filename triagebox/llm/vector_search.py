"""Exact top-k inner products by no-random-access aggregation.

For every dimension the vectors lie in a sorted list. All lists are read in step from the end
that suits the sign of the query's component. After each stretch, what has been read gives every
vector a lower and an upper bound; reading stops once few enough vectors can still qualify,
and only their scores are worked out in full.

Queries and vectors meet in blocks of bounded size; each block gives at most k answers a query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagebox.llm.common import saved
from triagebox.sources.tables import read_table

VECTOR_BLOCK = 8192
QUERY_BLOCK = 512
DEPTHS = (0.5, 0.75, 0.9, 1.0)  # shares of each sorted list read before the bounds are compared again
FEW = 0.1  # share of the vectors that may still qualify when reading stops
SCALE = 256


def may_qualify(queries: np.ndarray, vectors: np.ndarray, itself: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """Which vectors can still be among each query's k best when reading stops, and the share of the lists read.

    ``itself`` marks the pairs of a query and its own vector, which never qualify.
    """
    n = len(vectors)
    order, place = np.argsort(vectors, axis=0, kind="stable"), np.empty(vectors.shape, int)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    ordered = np.take_along_axis(vectors, order, axis=0).astype(float)
    values, up, down = vectors.astype(float), np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    for share in DEPTHS:
        depth = max(1, math.ceil(share * n))
        high, low = place >= n - depth, place < depth  # read so far from the upper and the lower end
        # What is not read yet counts as the last value read, or as the far end of its list.
        upper = up @ np.where(high, values, ordered[n - depth]).T + down @ np.where(low, values, ordered[depth - 1]).T
        lower = upper if depth == n else up @ np.where(high, values, ordered[0]).T + down @ np.where(low, values, ordered[-1]).T
        lower = np.where(itself, -np.inf, lower)
        sure = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(queries), -np.inf)
        slack = 1e-9 * np.abs(sure, where=np.isfinite(sure), out=np.zeros(len(sure)))
        open_ = (upper >= (sure - slack)[:, None]) & ~itself
        if depth == n or open_.mean() <= FEW:
            break
    return open_, depth / n


def best_in_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and scores of its k best vectors, by score, then smaller id.

    ``own`` holds each query's id; the vector with that id is left out.
    """
    found = []
    for row, query in zip(may_qualify(queries, vectors, own[:, None] == ids[None, :], k)[0], queries, strict=True):
        at = np.flatnonzero(row)
        score = vectors[at] @ query
        found.append((at[best := np.lexsort((ids[at], -score))[:k]], score[best]))
    return found


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Whole-number components; a vector shorter than the others ends in zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = np.floor(np.asarray(row, np.float64) * SCALE)
    return out


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id, score: the k highest inner products of each query row, exact.

    ``is_query`` is a condition on vec_id. Every other vector is a candidate; fewer than k
    candidates are all returned. Ties go to the smaller vec_id, and equal vectors stay apart.
    Rows without an id or with a missing vector, or one with a missing or non-finite component,
    take no part. An empty table gives an empty result. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = saved(vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))))
    query = usable.where(is_query)
    vector_blocks = max(1, math.ceil(usable.count() / VECTOR_BLOCK))
    query_blocks = max(1, math.ceil(query.count() / QUERY_BLOCK))
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = query.select("*", block(query_blocks).alias("qb"), every(vector_blocks).alias("vb"))
    right = usable.select("*", block(vector_blocks).alias("vb"), every(query_blocks).alias("qb"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or rows.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        width = max(queries["embedding"].map(len).max(), rows["embedding"].map(len).max())
        ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        best = best_in_block(matrix(queries["embedding"], width), matrix(rows["embedding"], width), own, ids, k)
        found = [pd.DataFrame({"query_id": q, "vec_id": ids[at], "score": score}) for q, (at, score) in zip(own, best, strict=True)]
        return pd.concat(found)[columns]

    cells = left.groupBy("qb", "vb").cogroup(right.groupBy("qb", "vb"))
    found = cells.applyInPandas(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
