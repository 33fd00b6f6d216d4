"""Connected components against a plain union of sets."""

import random

import pytest

from pulseboard.llm.components import connected


def _components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root if find(x) != x}


def _random_links(seed, nodes, links):
    draw = random.Random(seed)
    return [(draw.randrange(nodes), draw.randrange(nodes)) for _ in range(links)]


@pytest.mark.parametrize("links", [
    [],
    [(1, 1), (None, 2), (3, None)],
    [(i, i + 1) for i in range(300)],
    [(999, i) for i in range(500)] + [(999, i) for i in range(500)],
    [(0, i) for i in range(1, 500)],
    [(i, 500 - i) for i in range(200)] + [(i, i + 7) for i in range(0, 200, 7)],
    _random_links(1, 400, 300),
    _random_links(2, 1000, 900),
], ids=["empty", "loops and nulls", "path", "largest in the middle", "smallest in the middle", "ladders", "sparse", "tangled"])
def test_components_equal_a_plain_union(spark, links):
    found = connected(spark.createDataFrame(links, "a long, b long").repartition(3)).collect()
    assert len(found) == len({row["node"] for row in found})
    assert {row["node"]: row["root"] for row in found} == _components(links)
