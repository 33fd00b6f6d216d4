"""Approximate nearest neighbours by inner product, over learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and that graph is cut into
parts of equal size with few links between them.  A small classifier learns each vector's part from
the vector itself.  It then places every row of the table, and sends a query to its most probable
parts until their probabilities add up to a share that reached the wanted recall on the sample.
Queries that lie between parts so visit many and clear ones a few; all rows there are compared.
Parts lie together on shelves, and each shelf returns only a query's best rows over all of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.top_products import best_of_each

SAMPLE_ROWS = 6_000
LINKS = 10
MOST_PARTS = 64
PART_ROWS = 500
SHELF_BYTES = 32 << 20
LEAST_SHELVES = 8  # so that searches of small tables also run side by side
QUERY_ROWS = 2_048
HIDDEN = 64


def _neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """Each row's ``links`` nearest other rows by inner product."""
    near = np.zeros((len(vectors), min(links, len(vectors) - 1)), np.int64)
    for start in range(0, len(vectors), 1000):
        scores = vectors[start:start + 1000] @ vectors.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        near[start:start + 1000] = np.argpartition(-scores, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
    return near


def _balanced_parts(near: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Cut a graph into parts of at most 5% over equal size.

    Parts first grow along links until full; then nodes move to the part that holds most of their
    neighbours, while there is room.
    """
    room, part = int(np.ceil(1.05 * len(near) / parts)), np.full(len(near), -1)
    sizes, now, front, rest = np.zeros(parts, int), 0, [], iter(range(len(near)))
    for _ in range(len(near)):
        while front and part[front[-1]] >= 0:
            front.pop()
        node = front.pop() if front else next(i for i in rest if part[i] < 0)
        if sizes[now] >= len(near) / parts and now < parts - 1:
            now, front = now + 1, []
        part[node], sizes[now] = now, sizes[now] + 1
        front.extend(near[node][part[near[node]] < 0].tolist())
    for _ in range(rounds):
        moved = 0
        for node in range(len(near)):
            votes = np.bincount(part[near[node]], minlength=parts)
            votes[sizes >= room] = -1
            best = int(votes.argmax())
            if best != part[node] and votes[best] > (part[near[node]] == part[node]).sum():
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node], moved = best, moved + 1
        if not moved:
            break
    return part


def _probabilities(model: tuple[np.ndarray, ...], vectors: np.ndarray) -> np.ndarray:
    scale, inner, bias, outer, offset = model
    scores = np.maximum(vectors / scale @ inner + bias, 0) @ outer + offset
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def _classifier(vectors: np.ndarray, part: np.ndarray, parts: int, epochs: int = 40) -> tuple[np.ndarray, ...]:
    """A network with one hidden layer that names a vector's part, fitted by Adam."""
    draw = np.random.Generator(np.random.PCG64(1))
    size = vectors.shape[1]
    scale = np.maximum(np.sqrt((vectors ** 2).mean()), 1e-12)
    weights = [draw.normal(0, size ** -0.5, (size, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN ** -0.5, (HIDDEN, parts)), np.zeros(parts)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = draw.permutation(len(vectors))
        for rows in np.array_split(order, max(1, len(order) // 128)):
            x = vectors[rows] / scale
            hidden = np.maximum(x @ weights[0] + weights[1], 0)
            error = _probabilities((scale, *weights), vectors[rows])
            error[np.arange(len(rows)), part[rows]] -= 1
            error /= len(rows)
            back = (error @ weights[2].T) * (hidden > 0)
            step += 1
            for i, gradient in enumerate((x.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * gradient
                second[i] = 0.999 * second[i] + 0.001 * gradient ** 2
                weights[i] -= 0.005 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return scale, *weights


def _visits(chances: np.ndarray, share: float) -> np.ndarray:
    """For each row, which parts it visits: the most probable ones up to ``share`` in total."""
    order = np.argsort(-chances, axis=1)
    upto = np.cumsum(np.take_along_axis(chances, order, 1), axis=1)
    visited = np.zeros(chances.shape, bool)
    np.put_along_axis(visited, order, np.hstack([np.ones((len(chances), 1), bool), upto[:, :-1] < share]), 1)
    return visited


def fit_partitions(sample: np.ndarray, rows: int, recall: float = 0.97) -> tuple[tuple[np.ndarray, ...], float]:
    """The classifier and the share of probability that a query visits, from a sample of a table of ``rows``."""
    parts = int(np.clip(rows // PART_ROWS, 1, min(MOST_PARTS, max(1, len(sample) // 30))))
    near = _neighbour_graph(sample, LINKS)
    model = _classifier(sample, _balanced_parts(near, parts), parts)
    chances = _probabilities(model, sample)
    home = chances.argmax(1)
    for share in (0.5, 0.8, 0.9, 0.95, 0.98, 0.99, 0.995, 0.998, 0.999, 0.9995, 0.9999):
        if np.take_along_axis(_visits(chances, share), home[near], 1).mean() >= recall:
            return model, share
    return model, 2.0


def _place(model: tuple[np.ndarray, ...], share: float | None):
    """Add to each vector the most probable part or, for a query with ``share``, the list of all that it visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            chances = _probabilities(model, batch.column(1).flatten().to_numpy().reshape(len(batch), -1))
            if share is None:
                name, part = "part", pa.array(chances.argmax(1), pa.int32())
            else:
                visited = _visits(chances, share)
                ends = np.append(0, np.cumsum(visited.sum(1)))
                name, part = "parts", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(visited)[1], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, part], names=["vec_id", "embedding", name])
    return run


def _shelves(sizes: dict[int, int], room: int) -> list[list[int]]:
    """The shelves of each part: one for a part that fits in ``room`` rows, several for a larger one."""
    shelves, before = [], 0
    for part in range(MOST_PARTS):
        size = sizes.get(part, 0)
        middle = (before + size // 2) // room
        shelves.append([] if not size else [middle] if size <= room else list(range(before // room, (before + size - 1) // room + 1)))
        before += size
    return shelves


def _rerank(k: int):
    """One shelf: each query's k best rows over the parts that it visits."""
    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        ids = asked.column("vec_id").to_numpy()
        if len(asked) and len(rows):
            queries, vectors = (t.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (asked, rows))
            part, parts = rows.column("part").to_numpy(), asked.column("parts").combine_chunks()
            visitor, visited = np.repeat(np.arange(len(ids)), pc.list_value_length(parts).to_numpy()), parts.flatten().to_numpy()
            for here in np.unique(part):
                near, others = vectors[part == here], rows.column("vec_id").to_numpy()[part == here]
                visitors = visitor[visited == here]
                for start in range(0, len(visitors), 256):
                    mine = visitors[start:start + 256]
                    scores = queries[mine] @ near.T
                    scores[ids[mine][:, None] == others[None, :]] = -np.inf
                    top = min(k, len(others))
                    least = np.partition(scores, len(others) - top, axis=1)[:, len(others) - top]
                    q, c = np.nonzero((scores >= least[:, None] - 1e-9) & (scores > -np.inf))
                    exact = np.einsum("ij,ij->i", queries[mine[q]], near[c])
                    kept = best_of_each(mine[q], others[c], exact, k)
                    found.append((mine[q][kept], others[c][kept], exact[kept]))
        query, other, score = (np.concatenate(x) for x in zip(*found))
        kept = best_of_each(query, other, score, k)
        return pa.table([pa.array(x[kept]) for x in (ids[query], other, score)], names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """Each query's k nearest vectors found: query_id, rank from 1, vec_id and score.

    Both tables have vec_id and embedding, an array of numbers of one size.  The score is the inner
    product in double precision; ties go to the smaller vec_id.  Rows with the query's own vec_id are
    no candidates.  Vectors that are null, zero or hold null, NaN or infinity take no part, nor do
    null ids; rows that repeat both id and vector count once.  The index is fitted on at most
    ``SAMPLE_ROWS`` rows and holds every row.
    """
    double = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
              & F.exists("embedding", lambda x: x != 0))
    vectors, queries = (d.where(usable & F.col("vec_id").isNotNull()).select("vec_id", double.alias("embedding")).distinct()
                        for d in (vectors, queries))
    rows = vectors.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if rows < 2:
        return vectors.sparkSession.createDataFrame([], schema)
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    sample = drawn.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(drawn), -1)
    model, share = fit_partitions(sample, rows, recall)

    groups = max(1, -(-queries.count() // QUERY_ROWS))
    homes = vectors.mapInArrow(_place(model, None), "vec_id long, embedding array<double>, part int")
    sizes = dict(homes.groupBy("part").count().collect())
    room = max(1, min(SHELF_BYTES // (8 * sample.shape[1]), -(-rows // LEAST_SHELVES)))
    shelves = F.array(*[F.array(*map(F.lit, each)).cast("array<int>") for each in _shelves(sizes, room)])
    mine = shelves[F.col("part")]
    homes = (homes.withColumn("shelf", mine[F.pmod(F.xxhash64("vec_id"), F.size(mine)).cast("int")])
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    visits = (queries.mapInArrow(_place(model, share), "vec_id long, embedding array<double>, parts array<int>")
              .withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
              .withColumn("shelf", F.explode(F.array_distinct(F.flatten(F.transform("parts", lambda part: shelves[part]))))))
    keys = ["shelf", "group"]
    found = visits.groupBy(*keys).cogroup(homes.groupBy(*keys)).applyInArrow(_rerank(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
