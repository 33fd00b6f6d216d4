"""Prefix tree of conversations: which openings they share, and how many tokens that could save.

A turn becomes a step: a digest of its role and text, with its number of words.  Conversations are
sorted by their steps and cut into ranges.  Each range numbers its distinct turns and builds a ternary
search tree over these numbers, inserting the middle conversation first, so that the search among
siblings stays short.  One pass from the last node to the first adds up members, leaves and savings.

Only nodes on a range's first and last conversation can go on in another range.  These boundary
nodes, two paths for each range, are merged afterwards; all other nodes are final in their range.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.mixing import word_count
from pulseboard.session import fresh_dir

STEP_BYTES, DIGEST_BYTES = 20, 16
TURNS_PER_RANGE = 1_000_000
OUT_ROWS = 20_000
_NODES = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("words", pa.int64()), ("ends_sha256", pa.string()), ("range", pa.int32()), ("ends", pa.binary())])
_STORED = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
           "n_leaves long, saved_tokens long, words long, ends_sha256 string, range int, ends binary")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_steps(turns: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, steps) from one row per turn (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, and then by role; a null role or text is empty.
    Rows without a conv_id are left out.  Texts stay where they are: only steps are shuffled.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    step = F.concat(digest, F.lpad(F.hex(word_count(text)), 2 * (STEP_BYTES - DIGEST_BYTES), "0"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), step.alias("step")).alias("row"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .select("conv_id", F.col("rows.step").alias("steps")))


class TurnTree:
    """A ternary search tree of sequences of numbers; node 0 is the empty sequence."""

    def __init__(self):
        self.turn, self.low, self.equal, self.high, self.parent = (array("q", [0]) for _ in range(5))
        self.depth, self.members, self.least = array("q", [0]), array("q", [0]), array("q", [2 ** 63 - 1])

    def insert(self, turns: list[int], members: int, least: int) -> int:
        """Add a sequence that ``members`` conversations have, the smallest of them ``least``; returns its last node."""
        node = 0
        self._count(0, members, least)
        for turn in turns:
            links, at = self.equal, node
            while (found := links[at]) and self.turn[found] != turn:
                links, at = self.low if turn < self.turn[found] else self.high, found
            if not found:
                found = links[at] = len(self.turn)
                for column, value in ((self.turn, turn), (self.low, 0), (self.equal, 0), (self.high, 0), (self.parent, node),
                                      (self.depth, self.depth[node] + 1), (self.members, 0), (self.least, least)):
                    column.append(value)
            self._count(found, members, least)
            node = found
        return node

    def _count(self, node: int, members: int, least: int) -> None:
        self.members[node] += members
        if least < self.least[node]:
            self.least[node] = least

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = [node]
        while node:
            node = self.parent[node]
            found.append(node)
        return found[::-1]


def _middle_first(count: int) -> Iterator[int]:
    """All of range(count), each middle before the halves around it."""
    waiting = [(0, count)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[int]]]:
    """Each distinct path of a sorted range with the ids of its conversations, in order."""
    path, ids = None, []
    for batch in batches:
        for conv_id, now in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if now != path:
                if ids:
                    yield path, ids
                path, ids = now, []
            ids.append(conv_id)
    if ids:
        yield path, ids


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range.  Boundary nodes have a key, and sums over what lies only in this range."""
    paths, members, least, ends = [], [], [], []
    joined: dict[int, bytes] = {}  # ids that end at the first path, and at the last one and all paths that it begins with
    for path, ids in _runs(batches):
        text = ",".join(map(str, ids)).encode()
        joined = {i: t for i, t in joined.items() if not i or path.startswith(paths[i])} | {len(paths): text}
        paths.append(path)
        members.append(len(ids))
        least.append(ids[0])
        ends.append(hashlib.sha256(text).hexdigest())
    if not paths:
        return
    steps = sorted({path[i:i + STEP_BYTES] for path in paths for i in range(0, len(path), STEP_BYTES)})
    number = {step: i for i, step in enumerate(steps)}
    words = array("q", [int.from_bytes(step[DIGEST_BYTES:], "big") for step in steps])
    tree, last_node = TurnTree(), [0] * len(paths)
    for i in _middle_first(len(paths)):
        path = paths[i]
        last_node[i] = tree.insert([number[path[j:j + STEP_BYTES]] for j in range(0, len(path), STEP_BYTES)], members[i], least[i])

    keys = {}
    for i in (0, len(paths) - 1):
        digest = hashlib.blake2b(digest_size=DIGEST_BYTES)
        for node in tree.path(last_node[i]):
            if node:
                digest.update(steps[tree.turn[node]])
            keys[node] = digest.digest()
    ending, chunks = dict(zip(last_node, ends)), {last_node[i]: text for i, text in joined.items()}
    children, leaves, saved = (array("q", bytes(8 * len(tree.turn))) for _ in range(3))
    part, columns = TaskContext.get().partitionId(), [[] for _ in _NODES]
    for node in range(len(tree.turn) - 1, -1, -1):  # children come after their parents, so all of them are done
        parent, own = tree.parent[node], words[tree.turn[node]] if node else 0
        if node not in keys:
            leaves[node] = leaves[node] or 1
            saved[node] += (tree.members[node] - 1) * own
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        row = (keys.get(node), keys.get(parent) if node else None, tree.least[node], tree.depth[node],
               None if parent in keys else tree.least[parent], tree.members[node], children[node], leaves[node], saved[node],
               own, None if node in keys else ending.get(node, NO_ENDS), part, chunks.get(node))
        for column, value in zip(columns, row):
            column.append(value)
        if len(columns[0]) == OUT_ROWS or not node:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)
            columns = [[] for _ in _NODES]


def _merge(table: pa.Table) -> pa.Table:
    """Whole-tree values of the boundary nodes, from the deepest up."""
    rows = sorted(table.to_pylist(), key=lambda r: -r["depth"])
    by_key = {r["key"]: r for r in rows}
    for r in rows:
        r["n_leaves"] = r["n_leaves"] or 1
        r["saved_tokens"] += (r["n_convs"] - 1) * r["words"]
        parent = by_key.get(r["parent_key"])
        r["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += r["n_leaves"]
            parent["saved_tokens"] += r["saved_tokens"]
    names = ["key", *RESULT[:-1]]
    return pa.table({n: pa.array([r[n] for r in rows], _NODES.field(n).type) for n in names})


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids that end at each boundary node, from their parts in the order of ranges."""
    key, digest = None, None
    for batch in batches:
        for now, part in zip(batch.column(0), batch.column(2)):
            if now.as_py() != key:
                if digest:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
                key, digest = now.as_py(), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(part.as_buffer())
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations (conv_id, steps; see ``conversation_steps``).

    A node of depth d stands for the conversations that share their first d turns; conv_id is the
    smallest of them, and the root (depth 0) stands for all.  Columns: conv_id, depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (childless nodes in its subtree, itself
    included), saved_tokens (words that need not be read again if each node of the subtree is read
    once for all its conversations) and ends_sha256 (digest of the ids of conversations that end here,
    ascending, joined by commas).  Null steps count as no turns.  conv_id must be unique; an empty
    table has no nodes.
    """
    spark, folder = conversations.sparkSession, fresh_dir(conversations.sparkSession, "prefix-tree")
    path = F.unhex(F.array_join(F.coalesce("steps", F.array().cast("array<string>")), ""))
    conversations.where("conv_id is not null").select("conv_id", path.alias("path")).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    turns = (paths.agg(F.sum(F.octet_length("path").cast("long"))).first()[0] or 0) // STEP_BYTES
    ranges = max(spark.sparkContext.defaultParallelism, math.ceil(turns / TURNS_PER_RANGE))
    (paths.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
     .mapInArrow(_range_nodes, _STORED).write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")

    shared = nodes.where("key is not null")
    sums = shared.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("words").alias("words"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    merged = sums.groupBy().applyInArrow(_merge, "key binary, " + ", ".join(f"{c} long" for c in RESULT[:-1]))
    ends = (shared.where("ends is not null").select("key", "range", "ends").repartition("key")
            .sortWithinPartitions("key", "range").mapInArrow(_joined_ends, "key binary, ends_sha256 string"))
    merged = merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).checkpoint()
    inner = nodes.where("key is null")
    hung = (inner.where("parent_key is not null").drop("parent_conv_id")
            .join(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key"))
    return (inner.where("parent_key is null").select(*RESULT).union(hung.select(*RESULT)).union(merged.select(*RESULT)))
