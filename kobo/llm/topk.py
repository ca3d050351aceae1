"""Exact search for the vectors with the largest inner products.

Vectors are summarised at several resolutions: cut into segments, each known by its mean and
standard deviation. By Cauchy's inequality two segments' inner product is at most
``length * (mean * mean + deviation * deviation)``, so summaries bound the score, or the distance
from below, and finer ones bound it tighter. Only vectors whose bound reaches the best scores
found so far are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.llm.text import stored
from kobo.session import ship_package

#: Segments of each resolution, coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Vectors that a task holds at once, about; each block of queries meets each block of vectors.
QUERY_BLOCK, VECTOR_BLOCK = 4096, 8192
#: Queries that are bounded together.
CHUNK = 256


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products bound those of the vectors from above."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    parts = []
    for a, b in zip(edges[:-1], edges[1:]):
        piece = vectors[:, a:b]
        parts += [piece.mean(axis=1) * np.sqrt(b - a), piece.std(axis=1) * np.sqrt(b - a)]
    return np.stack(parts, axis=1) if parts else np.zeros((len(vectors), 1))


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of each query's k best vectors, and of those that tie with the last."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    levels = [(summaries(queries, s), summaries(vectors, s)) for s in RESOLUTIONS]
    # Sums of squares bound the rounding error of the bounds.
    slack = 1e-9 * (np.linalg.norm(queries, axis=1)[:, None] * (np.linalg.norm(vectors, axis=1).max(initial=0)) + 1)
    out = []
    for c in range(0, len(queries), CHUNK):
        q = queries[c:c + CHUNK]
        own = ids[None, :] == query_ids[c:c + CHUNK, None]
        scores = np.full((len(q), len(ids)), -np.inf)
        # The coarse bound's favourites give a first limit that the others must reach.
        bound = np.where(own, -np.inf, levels[0][0][c:c + CHUNK] @ levels[0][1].T)
        first = np.argpartition(-bound, min(8 * k, len(ids) - 1), axis=1)[:, :8 * k]
        tried = np.einsum("qd,qnd->qn", q, vectors[first])
        tried[np.take_along_axis(own, first, axis=1)] = -np.inf
        limit = np.sort(tried, axis=1)[:, -k][:, None] if tried.shape[1] >= k else np.full((len(q), 1), -np.inf)
        limit = limit - slack[c:c + CHUNK]
        alive = ~own & (bound >= limit)
        for coarse, fine in levels[1:]:
            alive &= coarse[c:c + CHUNK] @ fine.T >= limit
        left = np.flatnonzero(alive.any(axis=0))
        scores = np.where(alive[:, left], q @ vectors[left].T, -np.inf)
        for i, row in enumerate(scores):
            top = np.lexsort((ids[left], -row))[:k] if len(row) <= 64 else _top(row, k)
            top = top[row[top] > -np.inf]
            out.append((np.full(len(top), query_ids[c + i]), ids[left][top], row[top]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def _top(row: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest values; of equal ones the first."""
    least = -np.partition(-row, k - 1)[k - 1]
    places = np.flatnonzero(row >= least)
    return places[np.argsort(-row[places], kind="stable")][:k]


def _search(k: int):
    def search(group: pa.Table) -> pa.Table:
        width = len(group["vector"][0])
        flat = group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = flat.astype(np.float64).reshape(-1, width)
        ids, asks = group["vec_id"].to_numpy(), group["asks"].to_numpy(zero_copy_only=False)
        if asks.all() or not asks.any():
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        q, v, s = best_matches(ids[asks], vectors[asks], ids[~asks], vectors[~asks], k)
        return pa.table({"query_id": q.astype(np.int64), "vec_id": v.astype(np.int64), "score": s.astype(np.int64)})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query.

    ``vectors`` has vec_id and vector, an array of whole numbers without nulls. Equal scores go to the
    smaller vec_id. A vector isn't compared with itself or with vectors of another length. Of
    rows that share a vec_id one takes part, and rows without one take none. Scores are exact
    up to 2^53.
    """
    ship_package(vectors.sparkSession)
    named = stored(vectors.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("vector").alias("vector"))
                   .withColumn("width", F.size("vector")).where("width > 0").withColumn("asks", is_query), "vectors")
    asked, rows = named.agg(F.count_if("asks"), F.count("*")).first()
    query_blocks, vector_blocks = -(-asked // QUERY_BLOCK) or 1, -(-rows // VECTOR_BLOCK) or 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    row = ["width", "vec_id", "vector"]
    queries = named.where("asks").select(*row, F.lit(True).alias("asks"), block(query_blocks).alias("q"), every(vector_blocks).alias("v"))
    others = named.select(*row, F.lit(False).alias("asks"), every(query_blocks).alias("q"), block(vector_blocks).alias("v"))
    found = queries.unionByName(others).groupBy("width", "q", "v") \
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every 50th embedding, in steps of 1/256."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    steps = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("embedding").isNotNull()).where(sound).select("vec_id", steps.alias("vector"))
    return nearest_vectors(usable, F.col("vec_id") % 50 == 0)
