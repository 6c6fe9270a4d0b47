"""Exact top-k inner products by MaxScore.

A query's dimensions are its terms.  Within a shard of vectors, each term's
contribution lies between known bounds.  Terms whose bounds together cannot lift
a vector to the query's current k-th score are non-essential: all vectors are
scored on the essential terms only, and the others are probed just for vectors
that may still compete.  Every task keeps its best, and a last step merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstack.llm.tables import read_table, staged

TOP = 5
QUERY_STEP = 50
SCALE = 256
QUERIES_AT_ONCE = 2048
SHARD = 2048
# More than the relative error of a sum of some thousand products.
ROUNDING = 2.0**-40

_BEST = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros, longer ones cut to the queries' width."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(sizes), width), dtype=np.int64)
    for at, part in enumerate(np.split(values, np.cumsum(sizes)[:-1])):
        rows[at, : len(part)] = part[:width]
    return rows


class _Best:
    """The best (query, vector, score) entries so far, ``k`` for each query at most."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.query = np.zeros(0, dtype=np.int64)
        self.vector = np.zeros(0, dtype=np.int64)
        self.score = np.zeros(0, dtype=np.int64)
        self.least = np.full(n_queries, -np.inf)

    def add(self, query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        query, vector = np.append(self.query, query), np.append(self.vector, vector)
        score = np.append(self.score, score)
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        begins = np.searchsorted(query, query)
        kept = np.arange(len(query)) - begins < self.k
        last = np.arange(len(query)) - begins == self.k - 1
        self.least[query[last]] = score[last]
        self.query, self.vector, self.score = query[kept], vector[kept], score[kept]


def _score_shard(best: _Best, query_ids: np.ndarray, exact_queries: np.ndarray, ids: np.ndarray, exact_vectors: np.ndarray) -> None:
    # Bounds are real numbers, which products of large components round a little: hence the slack.
    queries, vectors = exact_queries.astype(np.float64), exact_vectors.astype(np.float64)
    slack = np.abs(queries) @ np.abs(vectors).max(axis=0) * ROUNDING
    least = best.least - slack
    low, high = queries * vectors.min(axis=0), queries * vectors.max(axis=0)
    low, high = np.minimum(low, high), np.maximum(low, high)
    # From the narrowest term up: what a vector reaches if only these terms do it any good.
    order = np.argsort(high - low, axis=1)
    reach = low.sum(axis=1)[:, None] + np.cumsum(np.take_along_axis(high - low, order, axis=1), axis=1)
    essential = np.empty(queries.shape, dtype=bool)
    np.put_along_axis(essential, order, reach >= least[:, None], axis=1)
    partial = (queries * essential) @ vectors.T
    rest = np.where(essential, 0, high).sum(axis=1)
    query, vector = np.nonzero(partial + rest[:, None] >= least[:, None])
    other = query_ids[query] != ids[vector]
    query, vector = query[other], vector[other]
    score = np.empty(len(query), dtype=np.int64)
    for start in range(0, len(query), 1 << 16):
        part = slice(start, start + (1 << 16))
        score[part] = np.einsum("ij,ij->i", exact_queries[query[part]], exact_vectors[vector[part]])
    best.add(query, ids[vector], score)


def _searcher(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        best = _Best(len(query_ids), k)
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            vectors = _matrix(batch.column("parts"), queries.shape[1])
            start, size = 0, 32  # small at first, until each query has a score to beat
            while start < len(ids):
                _score_shard(best, query_ids, queries, ids[start : start + size], vectors[start : start + size])
                start, size = start + size, min(4 * size, SHARD)
        arrays = [pa.array(query_ids[best.query]), pa.array(best.vector), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(arrays, schema=_BEST)

    return search


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Both tables hold ``vec_id`` and ``parts``, an array of integers without nulls.
    Scores are exact as long as they fit 64 bits.
    Ties go to the smaller id, and a vector never matches a query of its own id.
    Repeated queries count once.  Returns (query_id, rank, vec_id, score).

    Queries reach the tasks in blocks of about ``QUERIES_AT_ONCE``, one pass over
    the vectors for each.
    """
    spark = vectors.sparkSession
    queries = queries.dropDuplicates(["vec_id"])
    n_blocks = -(-queries.count() // QUERIES_AT_ONCE)
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for block in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).collect()
        if not rows:
            continue
        width = max(len(r.parts) for r in rows)
        matrix = np.array([r.parts + [0] * (width - len(r.parts)) for r in rows], dtype=np.int64)
        shared = spark.sparkContext.broadcast((np.array([r.vec_id for r in rows]), matrix))
        found = found.union(vectors.mapInArrow(_searcher(shared, k), found.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """Embeddings as integers, floor(SCALE * x); rows without an id or with unusable components are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("parts"),
    )


def top_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """Best matches in the whole ``embeddings`` table for every row whose id ``QUERY_STEP`` divides."""
    vectors = staged(scaled_vectors(read_table(spark, folder, "embeddings")), "vectors")
    return top_scores(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
