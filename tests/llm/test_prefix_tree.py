"""The prefix tree against a plain count over all openings, on made-up conversations."""

import collections
import hashlib
import random
import re

import pytest

from pulseboard.llm import prefix_tree
from pulseboard.llm.prefix_tree import RESULT, TurnTree, conversation_steps


def plain_tree(conversations):
    """All nodes as tuples in the order of ``RESULT``; ``conversations`` maps an id to its (role, text) turns."""
    members = collections.defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path in members:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(members[path]) - 1) * words
    ends = {path: ",".join(str(i) for i in found if len(conversations[i]) == len(path)) for path, found in members.items()}
    return sorted((found[0], len(path), members[path[:-1]][0] if path else None, len(found), children[path], leaves[path], saved[path],
                   hashlib.sha256(ends[path].encode()).hexdigest()) for path, found in members.items())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nodes_equal_a_plain_count(spark, seed):
    draw = random.Random(seed)
    kinds = [("user", "a b"), ("user", "a  b c"), ("bot", "x"), ("bot", None), (None, ""), (None, "user")]
    conversations = {i: [draw.choice(kinds[:draw.choice((2, 6))]) for _ in range(draw.choice((0, 1, 2, 3, 7)))] for i in range(400)}
    conversations |= {i: [kinds[0], kinds[2], kinds[1]] for i in range(1000, 1600)}  # one opening that many share
    conversations[2000] = [kinds[i % 3] for i in range(300)]
    rows = [(i, t or None, *turn, "other", 1) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "", 0)],
                                  "conv_id long, turn int, role string, text string, path string, depth int")
    steps = conversation_steps(table)
    silent = spark.createDataFrame([(i, None) for i, turns in conversations.items() if not turns], "conv_id long, steps array<string>")
    found = prefix_tree.prefix_tree(steps.union(silent))
    assert found.columns == RESULT
    plain = {i: [(role or "", text or "") for role, text in turns] for i, turns in conversations.items()}
    key = lambda row: (row[0], row[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_tree(plain), key=key)


def test_empty_and_silent_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree.prefix_tree(conversation_steps(none)).count() == 0
    silent = spark.createDataFrame([(4, []), (3, None)], "conv_id long, steps array<string>")
    assert [tuple(r) for r in prefix_tree.prefix_tree(silent).collect()] == [
        (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]


def test_middle_first_keeps_searches_short():
    tree = TurnTree()
    for i in prefix_tree._middle_first(1023):
        tree.insert([i], 1, i)
    longest, waiting = 0, [(tree.equal[0], 1)]
    while waiting:
        node, depth = waiting.pop()
        longest = max(longest, depth)
        waiting += [(side[node], depth + 1) for side in (tree.low, tree.high) if side[node]]
    assert longest == 10
