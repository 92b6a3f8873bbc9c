"""Exact top-k search by inner product with block-at-a-time pruning."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadflow.session import stored

CHUNK = 16_384  # vectors that one task searches
BLOCK = 64  # vectors under one set of term maxima
QUERIES = 512  # queries that one task answers


def quantized(embedding: Column) -> Column:
    """floor(256 * x) of every component; null if the vector or a component is null or not finite."""
    x = F.transform(embedding, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * 256)))


def _blocks(vectors: np.ndarray) -> np.ndarray:
    """An order of the vectors that puts those with the same leading terms side by side."""
    lead = np.argsort(-vectors, axis=1, kind="stable")[:, :2]
    return np.lexsort((-vectors.max(axis=1), lead[:, 1], lead[:, 0]))


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query_id, vec_id, score) of the k best vectors of each query, itself left out; ties to smaller ids.

    A block's bound is the sum over the terms of the most that the term can add.
    Blocks are scored in the order of their bounds until a bound falls below the kth score.
    """
    order = _blocks(vectors)
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    out = []
    for query_id, query, bound in zip(query_ids, queries, bounds):
        best: list[tuple] = []  # the worst of the k best is first
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[b] < best[0][0]:
                break
            rows = slice(starts[b], starts[b] + BLOCK)
            scores = vectors[rows] @ query
            able = np.flatnonzero(scores >= best[0][0]) if len(best) == k else range(len(scores))
            for i in able:
                found = (scores[i], -ids[rows][i])
                if ids[rows][i] == query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        out += [(query_id, -vec_id, int(score)) for score, vec_id in best]
    return out


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vector: str = "embedding", id_column: str = "vec_id"
) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: (query_id, rank, vec_id, score).

    Components count as floor(256 * x).  A query never finds rows with its own id; ties go to smaller
    ids, and queries with fewer candidates get all of them.  Rows whose id or vector is
    null, or whose vector is empty or has a null or non-finite component, take no part. Vectors
    only meet queries of their own length.  Repeated ids count once, with the
    largest of their vectors.

    Vectors are dealt into chunks and queries into blocks.  Every chunk answers
    every block of queries in a task of its own, and the chunks' answers are merged.
    """

    def usable(df: DataFrame) -> DataFrame:
        terms = df.select(F.col(id_column).alias("id"), quantized(F.col(vector)).alias("terms"))
        terms = terms.where(F.col("id").isNotNull() & (F.size("terms") > 0))
        return terms.groupBy("id").agg(F.max("terms").alias("terms")).withColumn("terms_count", F.size("terms"))

    pool, asked = stored(usable(vectors), "vectors"), stored(usable(queries), "queries")
    chunks, groups = pool.count() // CHUNK + 1, asked.count() // QUERIES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    pool = pool.withColumn("chunk", part(chunks)).withColumn("block", every(groups))
    asked = asked.withColumn("block", part(groups)).withColumn("chunk", every(chunks))

    def answer(rows: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(questions):
            # Doubles hold these sums exactly while they stay below 2 ** 53.
            matrix, wanted = (np.array(df["terms"].tolist(), dtype=np.float64) for df in (rows, questions))
            if np.abs(matrix).max() * np.abs(wanted).max() * matrix.shape[1] >= 2**53:
                matrix, wanted = matrix.astype(np.int64), wanted.astype(np.int64)
            found = search(rows["id"].to_numpy(), matrix, questions["id"].to_numpy(), wanted, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["terms_count", "chunk", "block"]
    near = pool.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(answer, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
