"""Exact top-k search by inner product over integer vectors.

Candidates are dealt into parts by length, and queries into groups; every group meets every part.
Inside a part, candidates are read longest first in small buckets.  A query's k-th best product so
far says which cosine a candidate of the next bucket needs to get in.  Above 1, the bucket and all
later ones are done with.  A high cosine leaves a narrow band on the query's largest coordinates,
and only candidates in all bands are multiplied; at lower ones, candidates too short are left out
and the rest is multiplied as a matrix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 8192
GROUP_ROWS = 1024
BUCKET_ROWS = 512
HIGH_COSINE = 0.9
BANDS = 3
_NONE = np.iinfo(np.int64).min


def scaled(embedding: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for vectors that hold null, NaN or infinity."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.when(finite & (F.size(embedding) > 0),
                  F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def best_of_each(ids: np.ndarray, others: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the k highest scores of each id, in order, ties to the smaller other id."""
    order = np.lexsort((others, -scores, ids))
    starts = np.flatnonzero(np.append(True, ids[order][1:] != ids[order][:-1])[:len(order)])
    nth = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[nth < k]


def _multiply(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact products of all pairs: as doubles while every sum fits in 53 bits, else as 64-bit integers."""
    largest = [float(max(m.max(initial=0), -m.min(initial=0))) for m in (queries, candidates)]
    if largest[0] * largest[1] * queries.shape[1] < 2 ** 53:
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    return queries @ candidates.T


def _in_bands(units: np.ndarray, queries: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) that can reach the query's cosine, judged on its largest coordinates.

    Within an angle of the query, a vector's angle to an axis differs from the query's by no more.
    """
    angle = np.arccos(np.clip(cosine, -1, 1))
    inside = np.ones((len(queries), len(units)), bool)
    for axis in np.argsort(-np.abs(queries), axis=1)[:, :BANDS].T:
        own = np.arccos(np.clip(queries[np.arange(len(queries)), axis], -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + angle)) - 1e-9, np.cos(np.maximum(0, own - angle)) + 1e-9
        along = units[:, axis].T
        inside &= (along >= low[:, None]) & (along <= high[:, None])
    return np.nonzero(inside)


def _search(k: int):
    def run(asked: pa.Table, part: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(asked) and len(part):
            ids, queries = asked.column("vec_id").to_numpy(), _matrix(asked.column("embedding"))
            lengths = part.column("length").to_numpy()
            order = np.argsort(-lengths, kind="stable")
            lengths, others, vectors = lengths[order], part.column("vec_id").to_numpy()[order], _matrix(part.column("embedding"))[order]
            norms = np.maximum(np.linalg.norm(queries.astype(float), axis=1), 1e-300)
            row_of = {i: n for n, i in enumerate(ids.tolist())}
            floor = np.full(len(ids), -np.inf)
            for start in range(0, len(others), BUCKET_ROWS):
                bucket, near = vectors[start:start + BUCKET_ROWS], others[start:start + BUCKET_ROWS]
                long = np.maximum(lengths[start:start + BUCKET_ROWS], 1e-300)
                needed = floor / (norms * long[0]) - 1e-9
                if (needed > 1).all():
                    break
                pairs = []
                wide = np.flatnonzero(needed < HIGH_COSINE)
                if len(wide):
                    enough = np.flatnonzero(long >= (floor[wide] / norms[wide]).min() * (1 - 1e-9))
                    scores = _multiply(queries[wide], bucket[enough])
                    q, c = np.nonzero(scores >= floor[wide][:, None])
                    pairs.append((ids[wide][q], near[enough][c], scores[q, c]))
                narrow = np.flatnonzero((needed >= HIGH_COSINE) & (needed <= 1))
                if len(narrow):
                    q, c = _in_bands(bucket / long[:, None], queries[narrow] / norms[narrow][:, None], needed[narrow])
                    pairs.append((ids[narrow][q], near[c], (queries[narrow][q] * bucket[c]).sum(1)))
                a, b, s = (np.concatenate([old, *new]) for old, new in zip(found, zip(*pairs)))
                a, b, s = (x[a != b] for x in (a, b, s))
                kept = best_of_each(a, b, s, k)
                found = [a[kept], b[kept], s[kept]]
                full, at, count = np.unique(found[0], return_index=True, return_counts=True)
                for i, last in zip(full[count == k].tolist(), (at + count - 1)[count == k].tolist()):
                    floor[row_of[i]] = found[2][last]
        return pa.table([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k largest inner products: query_id, rank from 1, vec_id and score.

    Both tables have vec_id and embedding, an array of long (see ``scaled``); all vectors need one
    size, and scores must fit in a long.  Rows with the query's own vec_id are no candidates.  Ties
    go to the smaller vec_id; with fewer than k candidates all are returned.  Null vectors and null
    ids take no part.  Rows that repeat both id and vector count once; of rows that repeat only the
    id, each is a candidate, and the query's largest products over its rows are returned.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    vectors, queries = (d.where("embedding is not null and vec_id is not null").select("vec_id", "embedding").distinct()
                        for d in (vectors, queries))
    parts, groups = max(1, -(-vectors.count() // PART_ROWS)), max(1, -(-queries.count() // GROUP_ROWS))
    # Vectors of one length are split by id, so no length gathers in one part.
    dealt = (vectors.withColumn("length", length).repartitionByRange(parts, F.desc("length"), "vec_id")
             .withColumn("part", F.pmod(F.spark_partition_id(), F.lit(parts)))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    asked = (queries.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    found = (asked.groupBy("group", "part").cogroup(dealt.groupBy("group", "part"))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
