"""Nearest vectors by inner product with multiprobe p-stable hashing.

Vectors are scaled by the largest norm and given one more component that brings
them all to length one; the largest inner product is then the smallest
Euclidean distance, which p-stable hashes preserve: each hash projects a vector
on a random normal direction and cuts the line into equal steps, and the steps of
several hashes name a bucket.  A query looks into its own bucket and those
reached by moving single hashes a step up or down, in the order in which they
are likeliest to hold near vectors, given how close the query is to each step's
edge.  What the tables find together is ranked by exact inner products.

The indexed vectors are dealt into shards by a hash of their id, and every shard
is searched for every query, so equal or crowded vectors never pile up in one task.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.texts import read_table, saved

HASHES, STEP, TABLES, PROBES, HASH_SEED = 6, 2.0, 8, 32, 11
MOVES = np.array(list(product((-1, 0, 1), repeat=HASHES)))


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Columns ``id`` and ``vector`` of rows whose vector is finite, complete and not zero."""
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(id_column).alias("id"), vector.alias("vector"))


def _buckets(points: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """The step of every hash of a table, and how far into the step each point lies."""
    random = np.random.default_rng([HASH_SEED, table])
    lines = random.standard_normal((points.shape[1], HASHES))
    place = points @ lines / STEP + random.random(HASHES)
    steps = np.floor(place)
    return steps.astype(np.int64), place - steps


def _names(steps: np.ndarray) -> np.ndarray:
    return ((steps + (1 << 9)) << np.arange(0, 10 * HASHES, 10)).sum(-1)


def _best(query: np.ndarray, own_id: int, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` nearest of some rows; equal scores go to the smaller id."""
    rows = rows[ids[rows] != own_id]
    rough = vectors[rows] @ query
    if len(rows) > k:
        # Products of a matrix may differ in the last digit for equal vectors: keep all that could tie.
        least = np.partition(rough, len(rows) - k)[len(rows) - k]
        rows = rows[rough >= least - 1e-9 * max(1.0, abs(least))]
    score = np.einsum("ij,j->i", vectors[rows], query, optimize=False)
    order = np.lexsort((ids[rows], -score))[:k]
    return ids[rows][order], score[order]


def search_shard(shard: pd.DataFrame, queries: pd.DataFrame, k: int, longest: float, every_row: bool) -> pd.DataFrame:
    """The ``k`` nearest vectors of one shard for every query."""
    found = []
    if len(shard) and len(queries):
        ids, vectors = shard["id"].to_numpy(), np.stack(shard["vector"]).astype(np.float64)
        asked = np.stack(queries["vector"]).astype(np.float64)
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1, keepdims=True)))
        points = np.hstack([scaled, rest])
        aims = np.hstack([asked / np.linalg.norm(asked, axis=1, keepdims=True), np.zeros((len(asked), 1))])
        seen = np.zeros((len(asked), len(ids)), bool) if not every_row else np.ones((len(asked), len(ids)), bool)
        for table in range(0 if every_row else TABLES):
            names = _names(_buckets(points, table)[0])
            kinds, place = np.unique(names, return_inverse=True)
            steps, into = _buckets(aims, table)
            # Squared distance to the edge that each hash would have to cross, summed over the hashes moved.
            edge = np.stack([into**2, np.zeros_like(into), (1 - into) ** 2], axis=2)
            cost = sum(edge[:, h, MOVES[:, h] + 1] for h in range(HASHES))
            likeliest = np.argpartition(cost, PROBES, axis=1)[:, :PROBES]
            visited = _names(steps[:, None] + MOVES[likeliest])
            at = np.minimum(np.searchsorted(kinds, visited), len(kinds) - 1)
            asking = np.zeros((len(asked), len(kinds)), bool)
            np.logical_or.at(asking, (np.arange(len(asked))[:, None], at), kinds[at] == visited)
            seen |= asking[:, place]
        for own, query, rows in zip(queries["id"], asked, seen):
            near, score = _best(query, own, np.flatnonzero(rows), ids, vectors, k)
            found.append(pd.DataFrame({"query_id": own, "vec_id": near, "score": score}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _each(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = 8000, query_rows: int = 4000) -> DataFrame:
    """Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    Both tables have ``id`` and ``vector``, as :func:`usable` returns them; a query
    is never its own neighbour.  Queries for which the buckets hold fewer than ``k``
    vectors are compared with all.  Equal scores go to the smaller id; rows that
    repeat an id count once.
    """
    vectors = saved(vectors, "vectors")
    size = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    shards, longest = max(1, -(-size[0] // shard_rows)), float(size[1] or 1.0) ** 0.5 * (1 + 1e-9)
    indexed = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))

    def search(asked: DataFrame, every_row: bool) -> DataFrame:
        blocks = max(1, -(-asked.count() // query_rows))
        sent = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
                .withColumn("shard", _each(shards)))
        dealt = indexed.withColumn("block", _each(blocks))
        return dealt.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInPandas(
            lambda rows, own: search_shard(rows, own, k, longest, every_row), "query_id long, vec_id long, score double")

    found = saved(search(queries, False).distinct(), "nearest")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = saved(queries.join(enough, queries["id"] == enough["query_id"], "left_anti"), "short-queries")
    if not short.isEmpty():
        found = found.union(search(short, True)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = usable(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("id % 20 = 0"), 20)
