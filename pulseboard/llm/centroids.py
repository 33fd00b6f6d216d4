"""Exact clustering of integer vectors around centroids, with progressive distance search.

Vectors and centroids go through a Walsh-Hadamard transform, which keeps squared distances up to a
constant factor and gathers most of a difference in its first, coarse coefficients.  A vector's
distance to its likeliest centroid is worked out in full.  Differences to the others are added up
from coarse to fine, and a centroid is left out as soon as its part of the sum is strictly worse.
Those that remain are summed to the last coefficient, so the nearest centroid is exact, ties included.

A round reads the vectors once; each task passes on one sum per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.top_products import scaled
from pulseboard.session import fresh_dir

SLICE_ROWS = 4096
FIRST_STEP = 4
# Below this size, sums of squared coefficients of 64 components fit in 64 bits.
LARGEST = 1 << 24


class Clusters(NamedTuple):
    rows: DataFrame  # vec_id, cluster, distance (squared)
    centroids: list[list[int]]


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, the coarsest first; the row size is a power of two."""
    size = rows.shape[1]
    order = np.argsort((np.diff(_butterflies(np.eye(size, dtype=np.int64)), axis=1) != 0).sum(1), kind="stable")
    return _butterflies(rows)[:, order]


def _butterflies(rows: np.ndarray) -> np.ndarray:
    count, size, step = *rows.shape, 1
    while step < size:
        halves = rows.reshape(count, size // (2 * step), 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(count, size)
        step *= 2
    return rows


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row (ties: the smaller number) and the squared distance to it."""
    size = rows.shape[1]
    if max(np.abs(rows).max(initial=0), np.abs(centroids).max(initial=0)) >= LARGEST:
        rows, centroids = rows.astype(object), centroids.astype(object)
    rows, centroids = transform(rows), transform(centroids)
    each, step = np.arange(len(rows)), min(FIRST_STEP, size)
    so_far = ((rows[:, None, :step] - centroids[None, :, :step]) ** 2).sum(2)
    guess = so_far.argmin(1)
    best = so_far[each, guess] + ((rows[:, step:] - centroids[guess, step:]) ** 2).sum(1)
    row, centroid = np.nonzero(so_far <= best[:, None])
    total = so_far[row, centroid]
    while step < size:
        total = total + ((rows[row, step:2 * step] - centroids[centroid, step:2 * step]) ** 2).sum(1)
        near = total <= best[row]
        row, centroid, total, step = row[near], centroid[near], total[near], 2 * step
    order = np.lexsort((centroid, total, row)) if total.dtype != object else np.array(
        sorted(range(len(row)), key=lambda i: (row[i], total[i], centroid[i])), dtype=np.int64)
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return centroid[first], (total[first] // size).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, vectors, nearest centroids and distances, some thousand rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            rows = part.column(1).flatten().to_numpy().reshape(len(part), -1)
            yield part.column(0), rows, *nearest(rows, centroids)


def _sums(centroids: np.ndarray):
    """Per task and centroid: number and componentwise sum of its vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, rows, cluster, _ in _slices(batches, centroids):
            counts += np.bincount(cluster, minlength=len(centroids))
            for i in np.unique(cluster):
                sums[i] += rows[cluster == i].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _slices(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024,
                    seed: int = 3) -> Clusters:
    """Cluster vectors (vec_id, embedding) in ``rounds`` rounds; see ``Clusters`` for what is returned.

    Each component becomes the integer floor(scale * x).  Vectors that are null, hold null, NaN or
    infinity, or don't have exactly ``components`` (a power of two) take no part.  Centroids start as
    the vectors whose ids have the smallest hashes under ``seed``; with fewer vectors there are fewer
    centroids, and an empty table gives an empty result.  A round moves every centroid to the rounded-
    down mean of its vectors, and one without vectors stays.  Repeated rows count each time, and equal
    distances go to the smaller centroid number.  Squared distances must fit in a long.
    """
    spark = vectors.sparkSession
    kept = vectors.where(F.size("embedding") == components).select("vec_id", scaled(F.col("embedding"), scale).alias("embedding"))
    stored = fresh_dir(spark, "vectors")
    kept.where("embedding is not null").write.parquet(stored)
    kept = spark.read.parquet(stored)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["embedding"] for r in kept.orderBy(key, "embedding").limit(clusters).collect()],
                         np.int64).reshape(-1, components)
    schema = f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    if not len(centroids):
        return Clusters(spark.createDataFrame([], schema), [])
    for _ in range(rounds):
        sums = (kept.mapInArrow(_sums(centroids), "cluster long, n long, sums array<long>")
                .select("cluster", "n", F.posexplode("sums").alias("place", "sum")).groupBy("cluster", "place")
                .agg(F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).where("n > 0"))
        moved = centroids.copy()
        for r in sums.collect():
            moved[r["cluster"], r["place"]] = int(r["sum"]) // r["n"]
        if (moved == centroids).all():  # no later round would change anything
            break
        centroids = moved
    return Clusters(kept.mapInArrow(_assign(centroids), schema), centroids.tolist())
