"""Clusters against a plain k-means on integers, with ties, repeated rows and odd vectors."""

import hashlib
import math

import numpy as np

from pulseboard.llm import centroids


def _plain(rows, clusters, rounds, scale, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    middle = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    home = lambda v: min(range(len(middle)), key=lambda c: (far(v, middle[c]), c))
    for _ in range(rounds):
        groups = [[] for _ in middle]
        for _, v in kept:
            groups[home(v)].append(v)
        middle = [[sum(x) // len(g) for x in zip(*g)] if g else old for g, old in zip(groups, middle)]
    return sorted((i, home(v), far(v, middle[home(v)])) for i, v in kept), middle


def test_clusters_equal_a_plain_search(spark):
    draw = np.random.default_rng(5)
    rows = [(i, v) for i, v in enumerate((np.repeat(draw.normal(size=(6, 8)), 40, 0) + draw.normal(0, 0.3, (240, 8))).tolist())]
    rows += [(1000 + i, rows[7][1]) for i in range(30)] + [(7, rows[7][1])]
    odd = [(-1, None), (-2, [1.0] * 7), (-3, [None] * 8), (-4, [float("nan")] * 8), (-5, [float("inf")] * 8), (-6, [])]
    table = spark.createDataFrame([(*r, 9, 9) for r in rows + odd], "vec_id long, embedding array<double>, cluster int, distance int")
    for clusters, rounds in ((8, 3), (3, 10)):
        found, middle = centroids.cluster_vectors(table, clusters, rounds, components=8, scale=16)
        expected, plain = _plain(rows, clusters, rounds, 16, 3)
        assert sorted(map(tuple, found.collect())) == expected
        assert middle == plain


def test_few_vectors_and_none(spark):
    two = spark.createDataFrame([(1, [0.5] * 4), (2, [0.5] * 4)], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, centroids.cluster_vectors(two, components=4).rows.collect())) == [(1, 0, 0), (2, 0, 0)]
    found, middle = centroids.cluster_vectors(two.limit(0), components=4)
    assert (found.count(), middle) == (0, [])


def test_elimination_is_exact_for_large_components():
    draw = np.random.default_rng(6)
    for largest in (3, 10 ** 6, 10 ** 8):
        rows, middle = draw.integers(-largest, largest, (500, 16)), draw.integers(-largest, largest, (9, 16))
        far = ((rows[:, None] - middle[None]) ** 2).sum(2)
        cluster, distance = centroids.nearest(rows, middle)
        assert (cluster == far.argmin(1)).all() and (distance == far.min(1)).all()
