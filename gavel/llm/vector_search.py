"""Exact top-k search by inner product, a block at a time.

Vectors are kept in blocks of neighbouring rows, each with the largest and
smallest value of every component.  They bound a block's best score for a
query; a query visits blocks from the highest bound down and stops once the
bounds fall below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.common import stored

BLOCK = 16
# Queries sent to every task at a time; larger query sets take several passes.
QUERIES_AT_ONCE = 8192
HITS = "query_id bigint, vec_id bigint, score bigint"


def scaled(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; NULL if a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def padded(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows of a matrix; components that a vector lacks are 0."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[: min(len(vector), width)] = vector[:width]
    return out


class TopScores:
    """The k best (score, vec_id) of each query so far, ties to the smaller vec_id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.kth = k, np.full(queries, -np.inf)
        self.query, self.vec_id, self.score = (np.empty(0, dtype=np.int64) for _ in range(3))

    def add(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        query, vec_id = np.concatenate([self.query, query]), np.concatenate([self.vec_id, vec_id])
        score = np.concatenate([self.score, score.astype(np.int64)])
        order = np.lexsort((vec_id, -score, query))
        query, vec_id, score = query[order], vec_id[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.vec_id, self.score = query[kept], vec_id[kept], score[kept]
        last = rank == self.k - 1
        self.kth[query[last]] = score[last]


def search_range(vec_ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, top: TopScores) -> None:
    """Add the hits among one range of documents, visiting its blocks by falling bound."""
    spare = -len(vectors) % BLOCK
    blocks = np.concatenate([vectors, np.repeat(vectors[-1:], spare, axis=0)]).reshape(-1, BLOCK, vectors.shape[1])
    ids = np.concatenate([vec_ids, np.repeat(vec_ids[-1:], spare)]).reshape(-1, BLOCK)
    real = (np.arange(ids.size) < len(vectors)).reshape(ids.shape)
    most = np.maximum(queries, 0) @ blocks.max(axis=1).T + np.minimum(queries, 0) @ blocks.min(axis=1).T
    order = np.argsort(-most, axis=1, kind="stable")
    bounds = np.take_along_axis(most, order, axis=1)
    start, step = 0, 2
    while start < order.shape[1]:
        query, at = np.nonzero(bounds[:, start : start + step] >= top.kth[:, None])
        if not len(query):
            break
        block = order[query, start + at]
        by_block = np.argsort(block, kind="stable")
        query, block = query[by_block], block[by_block]
        hits = []
        for part in np.split(np.arange(len(block)), np.flatnonzero(np.diff(block)) + 1):
            b, asked = block[part[0]], query[part]
            scores = queries[asked] @ blocks[b].T
            hit = (scores >= top.kth[asked][:, None]) & real[b] & (ids[b] != query_ids[asked][:, None])
            row, column = np.nonzero(hit)
            hits.append((asked[row], ids[b][column], scores[row, column]))
        top.add(*map(np.concatenate, zip(*hits)))
        start, step = start + step, step * 4


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        top = TopScores(len(query_ids), k)
        for batch in batches:
            if not len(batch):
                continue
            vectors = padded([value.values.to_numpy() for value in batch.column(1)], queries.shape[1])
            largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * queries.shape[1]
            # The fastest type that holds every score exactly.
            kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
            search_range(batch.column(0).to_numpy(), vectors.astype(kind), query_ids, queries.astype(kind), top)
        columns = [pa.array(query_ids[top.query], pa.int64()), pa.array(top.vec_id), pa.array(top.score)]
        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """The ``k`` best vectors for each query: query_id, rank (from 1), vec_id, score.

    Both tables have a long ``key`` and an array of longs ``vector``; rows
    with a NULL vector take no part.  The score is the inner product, where
    components that one side lacks count as 0 and sums stay below 2^63.  Ties
    go to the smaller ``key``.  A query never finds rows with its own key.
    With fewer than ``k`` candidates all are returned; repeated rows are
    candidates of their own.

    Queries are sent to the tasks ``QUERIES_AT_ONCE`` or so at a time, and
    every pass reads all vectors.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.where(F.col(vector).isNotNull()).select(F.col(key).cast("bigint"), vector), "search-vectors")
    asked = stored(queries.where(F.col(vector).isNotNull()).select(F.col(key).cast("bigint"), vector), "search-queries")
    passes = -(-asked.count() // QUERIES_AT_ONCE)
    found = [spark.createDataFrame([], HITS)]
    for number in range(passes):
        own = asked.where(F.pmod(F.xxhash64(key), F.lit(passes)) == number).dropDuplicates([key]).collect()
        if own:
            width = max(len(row[1]) for row in own)
            packed = np.array([row[0] for row in own], np.int64), padded([np.array(row[1], np.int64) for row in own], width)
            found.append(stored(rows.mapInArrow(_search(spark.sparkContext.broadcast(packed), k), HITS), "search-hits"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("vec_id").alias(key), "score")
