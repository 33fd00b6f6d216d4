"""Vector searches against a full comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseboard.llm import neighbours, top_products


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(3000, 8)) * draw.uniform(0.1, 3, (3000, 1))
    rows[100:200] = rows[99]
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [float("inf")] * 8), (-5, [0.0] * 8)]
    return rows, spark.createDataFrame([(i, r) for i, r in enumerate(rows.tolist())] + odd, "vec_id long, embedding array<double>")


def _expected(rows, query, k):
    scores = rows @ rows[query]
    others = np.array([i for i in range(len(rows)) if i != query])
    return [(int(i), scores[i]) for i in others[np.lexsort((others, -scores[others]))][:k]]


def test_exact_search_finds_the_highest_products(vectors):
    rows, table = vectors
    whole = np.floor(rows * 256).astype(np.int64)
    scaled = table.select("vec_id", top_products.scaled(F.col("embedding")).alias("embedding")).where("vec_id <> -5")
    found = top_products.top_products(scaled, scaled.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    for query in range(0, len(rows), 50):
        assert [(r["vec_id"], r["score"]) for r in found if r["query_id"] == query] == _expected(whole, query, 5)
    assert top_products.top_products(scaled.limit(0), scaled.limit(0)).count() == 0


def test_learned_partitions_reach_the_recall(vectors):
    rows, table = vectors
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20).collect()
    assert all(r["vec_id"] >= 0 for r in found)
    got = {(r["query_id"], r["vec_id"]) for r in found}
    wanted = [(q, i) for q in range(0, len(rows), 20) for i, _ in _expected(rows, q, 20)]
    assert sum(pair in got for pair in wanted) >= 0.9 * len(wanted)
    assert all(r["score"] == pytest.approx(rows[r["query_id"]] @ rows[r["vec_id"]]) for r in found)
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_a_shelf_returns_a_query_once_for_all_parts_it_visits():
    rows = np.random.default_rng(8).normal(size=(90, 4))
    table = pa.table({"vec_id": range(90), "embedding": rows.tolist(), "part": pa.array([i % 3 for i in range(90)], pa.int32())})
    asked = pa.table({"vec_id": [0, 1], "embedding": rows[:2].tolist(), "parts": pa.array([[0, 2], [1]], pa.list_(pa.int32()))})
    found = neighbours._rerank(5)(asked, table).to_pylist()
    for query, parts in ((0, (0, 2)), (1, (1,))):
        best = [i for i, _ in _expected(rows, query, 90) if i % 3 in parts][:5]
        assert [r["vec_id"] for r in found if r["query_id"] == query] == best


def test_parts_share_shelves_and_large_ones_get_several():
    shelves = neighbours._shelves({0: 10, 1: 10, 2: 10, 4: 250}, room=40)
    assert shelves[:5] == [[0], [0], [0], [], [0, 1, 2, 3, 4, 5, 6]]
    assert not any(shelves[5:])
