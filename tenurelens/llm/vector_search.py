"""Nearest neighbours by inner product, with candidates abandoned early.

Vectors are rotated at random and sorted into lists around centroids. A query
scans the lists nearest to it, block of columns by block of columns. After each
block a hypothesis test extrapolates the partial distances: candidates that are
beyond the query's reach with high confidence are abandoned, the others go on
to the next block. What is left is scored exactly on the original vectors.

A query is sent only to the lists it scans. A list that holds many vectors, or is
scanned by many queries, is dealt over several tasks at random, so that no task
holds more than about ``CELL_ROWS`` vectors and ``QUERY_ROWS`` queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurelens.session import materialize, table_path

NEIGHBOURS = 20
QUERY_STEP = 20
LISTS = 256
#: Share of the true neighbours among sampled vectors that must lie in the lists a query scans.
COVERED = 0.98
TRIAL_QUERIES = 512
SAMPLE_ROWS = 20_000
CELL_ROWS = 16_384
QUERY_ROWS = 4_096
COLUMN_BLOCKS = 4
#: Standard errors that a partial distance may lie above the reach before a candidate is abandoned.
CONFIDENCE = 3.0
RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"

_PROBE_ROWS = 512
_SCAN_QUERIES = 256


@dataclass
class Index:
    """A random rotation, list centroids and how many lists a query scans; its size depends on the vectors' length only."""

    rotation: np.ndarray
    centroids: np.ndarray
    probed: int = 1

    def lists(self, rotated: np.ndarray) -> np.ndarray:
        return (rotated @ self.centroids.T).argmax(axis=1)

    def probes(self, rotated: np.ndarray) -> np.ndarray:
        """For each query and list, whether the query scans it."""
        near = rotated @ self.centroids.T
        return near >= np.partition(near, -self.probed, axis=1)[:, [-self.probed]]

    def needed(self, rotated: np.ndarray, k: int, covered: float) -> int:
        """How many lists hold the share ``covered`` of the ``k`` nearest of these vectors, for some of them as queries."""
        queries = rotated[:TRIAL_QUERIES]
        scores = queries @ rotated.T
        np.fill_diagonal(scores, -np.inf)
        k = min(k, len(rotated) - 1)
        if k < 1:
            return 1
        nearest = np.argpartition(scores, -k, axis=1)[:, -k:]
        order = np.argsort(np.argsort(-(queries @ self.centroids.T), axis=1), axis=1)
        places = np.take_along_axis(order, self.lists(rotated)[nearest], axis=1)
        return int(np.quantile(places, covered, method="higher")) + 1


def fit_index(
    vectors: DataFrame,
    dimension: int,
    lists: int = LISTS,
    sample: int = SAMPLE_ROWS,
    seed: int = 7,
    k: int = NEIGHBOURS,
    covered: float = COVERED,
) -> Index:
    """Fit centroids on at most ``sample`` vectors, chosen by a hash of their id.

    The same vectors show how many lists a query must scan to find its neighbours.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toPandas()
    return fit_points(np.stack(rows["vector"].to_numpy()), dimension, lists, seed, k, covered)


def fit_points(
    vectors: np.ndarray, dimension: int, lists: int = LISTS, seed: int = 7, k: int = NEIGHBOURS, covered: float = COVERED
) -> Index:
    """The index of some vectors."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(dimension, dimension)))[0].astype(np.float32)
    rotated = vectors.astype(np.float32) @ rotation
    points = rotated / np.linalg.norm(rotated, axis=1, keepdims=True)
    centroids = points[random.choice(len(points), min(lists, max(1, len(points) // 64)), replace=False)]
    for _ in range(8):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-6, sums / np.maximum(norms, 1e-6), centroids)
    index = Index(rotation, centroids)
    index.probed = index.needed(rotated, k, covered)
    return index


def scan(index: Index, vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of the given vectors for each query."""
    exact, asked = (np.stack(t["vector"].to_numpy()).astype(np.float64) for t in (vectors, queries))
    ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    x, q = exact.astype(np.float32) @ index.rotation, asked.astype(np.float32) @ index.rotation
    x_norm, q_norm = (x**2).sum(axis=1), (q**2).sum(axis=1)
    # The k-th best of some vectors is a reach that the k nearest of all can't fall short of.
    # One more is taken, as the query may be among them.
    some = q @ x[:_PROBE_ROWS].T
    reach = np.partition(some, -k - 1, axis=1)[:, -k - 1] if some.shape[1] > k else np.full(len(q), -np.inf, np.float32)
    reach = reach - 1e-4 * (1 + np.abs(reach))
    reach[~np.isfinite(reach)] = -np.inf
    dimension = x.shape[1]
    bounds = np.unique(np.linspace(0, dimension, COLUMN_BLOCKS + 1).astype(int))
    best: list[pd.DataFrame] = []
    for first in range(0, len(q), _SCAN_QUERIES):
        askers, members = np.arange(first, min(first + _SCAN_QUERIES, len(q))), np.arange(len(x))
        # Squared distance at which the inner product equals the reach.
        limit = q_norm[askers, None] + x_norm - 2 * reach[askers, None]
        partial, open_pairs = np.zeros(limit.shape, np.float32), np.ones(limit.shape, bool)
        for start, end in zip(bounds, bounds[1:]):
            a, b = q[askers, start:end], x[members, start:end]
            partial += (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
            slack = 1.0 if end == dimension else (1 + CONFIDENCE / end**0.5) ** 2
            open_pairs &= partial * (dimension / end) <= limit * slack + 1e-4
            left = open_pairs.any(axis=0)
            members, partial, open_pairs, limit = members[left], partial[:, left], open_pairs[:, left], limit[:, left]
        at, member = np.nonzero(open_pairs)
        asker, member = askers[at], members[member]
        other = query_ids[asker] != ids[member]
        asker, member = asker[other], member[other]
        parts = [slice(i, i + 65536) for i in range(0, len(asker), 65536)]
        scores = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", asked[asker[p]], exact[member[p]]) for p in parts)])
        order = np.lexsort((ids[member], -scores, asker))
        asker, member, scores = asker[order], member[order], scores[order]
        near = np.arange(len(asker)) - np.searchsorted(asker, asker) < k
        best.append(pd.DataFrame({"query_id": query_ids[asker[near]], "vec_id": ids[member[near]], "score": scores[near]}))
    return pd.concat(best)


def place(index: Index, vectors: DataFrame, is_query: Column) -> DataFrame:
    """``vec_id, vector, list, probes``: each vector's list, and the lists it scans if it is a query."""

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                rotated = np.stack(rows["vector"].to_numpy()).astype(np.float32) @ index.rotation
                asks = rows.pop("asks").to_numpy(dtype=bool)
                probes = index.probes(rotated) & asks[:, None]
                yield rows.assign(list=index.lists(rotated), probes=[np.flatnonzero(p) for p in probes])

    asking = vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
    return asking.mapInPandas(lists, "vec_id bigint, vector array<double>, list int, probes array<int>")


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the rows that can be compared.

    Vectors that are null, zero, or hold a null or non-finite component are left
    out. Rows that repeat a ``vec_id`` count once, with the smallest vector.
    """
    values = F.col(vector).cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return (
        rows.select(F.col("vec_id").cast("bigint"), values.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda v: v != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def nearest_neighbours(
    rows: DataFrame, is_query: Column, k: int = NEIGHBOURS, covered: float = COVERED, vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows of every query row: ``query_id, rank, vec_id, score``.

    ``is_query`` may use ``vec_id``. Nearness is the inner product in double
    precision; ties go to the smaller ``vec_id``. Vectors of another length than
    most have take no part.
    """
    vectors = usable_vectors(rows, vector)
    common = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors = materialize(vectors.where(F.size("vector") == common["length"]), "vectors")
    index = fit_index(vectors, common["length"], k=k, covered=covered)
    placed = materialize(place(index, vectors, is_query), "placed-vectors")
    # New column identities, as both sides of the search come from one table.
    renewed = [F.col(c).alias(c) for c in ("vec_id", "vector")]
    askers = placed.select(*renewed, F.explode("probes").alias("list"))
    # One row for each list: over how many tasks its vectors and its queries are dealt.
    tasks = lambda rows, most, name: rows.groupBy("list").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    dealt = F.broadcast(tasks(placed, CELL_ROWS, "cells").join(tasks(askers, QUERY_ROWS, "blocks"), "list"))
    part = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    key = ["list", "cell", "block"]
    left = placed.join(dealt, "list").select("vec_id", "vector", "list", part("cells", 1).alias("cell"), every("blocks").alias("block"))
    right = askers.join(dealt, "list").select("vec_id", "vector", "list", part("blocks", 2).alias("block"), every("cells").alias("cell"))

    def search(cell: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(cell) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return scan(index, cell, asked, k)

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, RESULT_SCHEMA)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def vector_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_neighbours(embeddings, F.col("vec_id") % QUERY_STEP == 0)
