"""Near-duplicate documents: every link between texts that share most of their five-word runs.

Each text's set of word shingles gets a MinHash signature, which is cut into the keys of several
trees.  A tree is an order of all texts by their whole key; texts whose keys begin alike are a region
of it.  Two texts over the threshold share a region in all but about two cases in a million.

1. Each text is compared with its region's smallest document, which joins most groups of copies
   with one pair each.
2. In regions that still hold several groups, each text is compared with its neighbour in the
   sorted order, whose key has the longest prefix in common with its own, passing over texts of its own
   group.  The groups that this joins are passed over in the next round, so a crowded region is searched
   deeper, by as many rows as it has texts.
3. What is still apart is compared in full, so no link depends on an order.  Sketches tell which
   groups may be linked, and these are compared on their texts.  Regions of any size are cut into
   blocks that meet in pairs, and what is joined on the way is not compared again.

Candidate pairs are confirmed on the full shingle sets.  Texts with equal sets are one
class and only one of them takes part, so a thousand copies cost no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.components import connected
from pulseboard.llm.texts import blocks, mix, word_bounds, word_hashes
from pulseboard.session import checkpoint_root, limit_batches

TREES, DEPTH, REGION = 16, 8, 2
_PERMUTE = np.random.Generator(np.random.PCG64(7)).integers(0, 2 ** 32, (2, TREES * DEPTH), dtype=np.uint32)
_PERMUTE[1] |= 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_PAIR_ROWS = 256
SKETCH_BLOCK, TEXT_BLOCK = 512, 128
SMALL_PAIRS = 500_000
NEIGHBOUR_ROUNDS = 3


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    for _, data, offsets in blocks(texts):
        starts, ends, first = word_bounds(data, offsets)
        hashes = word_hashes(data, starts, ends)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            runs = runs * _STEP + hashes[i:i + len(runs)]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for i in range(a, b):
                    whole = mix(whole * _STEP + hashes[i:i + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(TREES * DEPTH, 2 ** 32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 4096):
        part = (short[start:start + 4096, None] ^ _PERMUTE[0]) * _PERMUTE[1]
        low = np.minimum(low, (part ^ (part >> np.uint32(15))).min(0))
    return low


def signatures(documents: DataFrame, words: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit digest of its shingle set, its MinHash signature and a sketch of it.

    The sketch is the last byte of each value.  It agrees wherever the signature does and hardly ever
    elsewhere, so it tells similar texts apart from others at a quarter of the size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signs, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                spread = mix(shingles ^ _STEP)
                digests.append(np.array([shingles.sum(dtype=np.uint64), spread.sum(dtype=np.uint64)]).tobytes())
                signature = _signature(shingles)
                signs.append(signature.astype(">u4").tobytes())
                sketches.append(signature.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (digests, signs, sketches))],
                names=["doc_id", "n_shingles", "digest", "signature", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, signature binary, sketch binary")


def _region(tree: int) -> Column:
    return F.xxhash64(F.lit(tree), F.substring("signature", 1 + 4 * DEPTH * tree, 4 * REGION))


def regions(classes: DataFrame, *more: str) -> DataFrame:
    """One row per document and tree, with the region in which the tree puts it."""
    return classes.select("doc_id", *more, F.explode(F.array(*map(_region, range(TREES)))).alias("region"))


def _crowded(rooted: DataFrame) -> DataFrame:
    """Documents (doc_id, root) of regions with several roots, and the rest of their key in the region's tree.

    Regions of two documents are left out: these have been compared already.
    """
    mixed = (regions(rooted, "root").groupBy("region")
             .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
             .where("low < high and n > 2").select("region"))
    rest = lambda tree: F.substring("signature", 1 + 4 * (DEPTH * tree + REGION), 4 * (DEPTH - REGION))
    places = F.array(*[F.struct(_region(tree).alias("region"), rest(tree).alias("key")) for tree in range(TREES)])
    return rooted.select("doc_id", "root", F.explode(places).alias("place")).select("place.*", "doc_id", "root").join(
        mixed, "region", "left_semi")


def _neighbour_pairs(crowded: DataFrame) -> DataFrame:
    """Each document with the one before it in its region's order that has another root (a, b and their roots)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region, doc, root = (batch.column(c).to_numpy() for c in ("region", "doc_id", "root"))
            place = np.arange(len(doc))
            starts = np.append(True, (region[1:] != region[:-1]) | (root[1:] != root[:-1]))[:len(doc)]
            before = np.maximum.accumulate(np.where(starts, place, 0)) - 1
            near = (before >= 0) & (region[before] == region)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[before[near]], doc[near], root[before[near]], root[near])],
                                             names=["a", "b", "ra", "rb"])

    ordered = crowded.repartitionByRange("region", "key", "doc_id").sortWithinPartitions("region", "key", "doc_id")
    pairs = ordered.select("region", "doc_id", "root").mapInArrow(run, "a long, b long, ra long, rb long")
    # A few pairs are enough to join two groups; the orders of the trees rarely agree on a wrong one.
    low, high = F.least("ra", "rb"), F.greatest("ra", "rb")
    return (pairs.groupBy(low.alias("low"), high.alias("high"))
            .agg(F.min(F.struct("a", "b")).alias("first"), F.max(F.struct("a", "b")).alias("last"))
            .select(F.explode(F.array("first", "last")).alias("pair")).select("pair.*").distinct())


def _merged(table: DataFrame, roots: DataFrame) -> DataFrame:
    """``table`` with its column root replaced where ``roots`` (node, root) knows a smaller one."""
    return (table.join(roots.toDF("root", "_low"), "root", "left")
            .withColumn("root", F.coalesce("_low", "root")).select(*table.columns))


def _centre_pairs(placed: DataFrame) -> DataFrame:
    """Each document with the smallest one of its region, in every tree."""
    centres = (placed.groupBy("region").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
               .where(F.col("a") < F.col("last")).drop("last"))
    return (placed.join(centres, "region").where(F.col("doc_id") > F.col("a"))
            .select("a", F.col("doc_id").alias("b")).distinct())


def _meetings(members: DataFrame, group: str, block: int) -> DataFrame:
    """Rows (meeting, doc_id, root) in which any two members of a group with different roots meet.

    ``members`` has the group, doc_id and root.  A meeting has at most about two blocks of documents.
    Those of a group's largest root only meet the others.  Groups of one root are left out.
    """
    groups = (members.groupBy(group, "root").agg(F.count("*").alias("n"))
              .groupBy(group).agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"))
              .where(F.col("n") > F.col("main.n"))
              .select(group, F.col("main.root").alias("main"), F.ceil(F.col("main.n") / block).alias("wide"),
                      F.ceil((F.col("n") - F.col("main.n")) / block).alias("high")))
    in_main, high = F.col("root") == F.col("main"), F.col("high")
    own = F.pmod(F.xxhash64("doc_id"), F.when(in_main, F.col("wide")).otherwise(high))
    upto = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    cells = F.when(in_main, F.transform(upto(high), lambda j: F.col("own") * high + j)).otherwise(F.concat(
        F.transform(upto(F.col("wide")), lambda i: i * high + F.col("own")),
        F.transform(F.filter(upto(high), lambda j: j != F.col("own")),
                    lambda j: -1 - F.least(j, F.col("own")) * high - F.greatest(j, F.col("own")))))
    return (members.join(groups, group).withColumn("own", own).select(group, "doc_id", "root", F.explode(cells).alias("cell"))
            .select(F.xxhash64(group, "cell").alias("meeting"), "doc_id", "root"))


def _joined(roots: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links between roots that join all those with rows alike; rows that are joined already are not compared."""
    names, sizes = np.unique(roots, return_counts=True)
    links, waiting = [], np.ones(len(roots), bool)
    for first in names[np.argsort(-sizes, kind="stable")].tolist():
        queue = [first] if waiting[roots == first].any() else []
        waiting[roots == first] = False
        while queue:
            now = queue.pop()
            for row in np.flatnonzero(roots == now).tolist():
                others = np.flatnonzero(waiting)
                if not len(others):
                    return links
                for root in np.unique(roots[others[alike(row, others)]]).tolist():
                    links.append((now, root))
                    queue.append(root)
                    waiting[roots == root] = False
    return links


def _alike_sketches(sketches: pa.Array, least: float) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, TREES * DEPTH)
    return lambda row, others: (sketches[others] == sketches[row]).mean(1) >= least


def _alike_texts(texts: pa.Array, threshold: float, words: int) -> Callable[[int, np.ndarray], np.ndarray]:
    sets = list(shingle_sets(texts, words))
    sizes, percent = np.array([len(x) for x in sets]), round(100 * threshold)
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(names), bool)

    def alike(row: int, others: np.ndarray) -> np.ndarray:
        own = codes[ends[row] - sizes[row]:ends[row]]
        marked[own] = True
        sums = np.append(0, np.cumsum(marked[codes]))
        marked[own] = False
        shared = sums[ends[others]] - sums[ends[others] - sizes[others]]
        return (shared > 0) & (100 * shared >= percent * (sizes[row] + sizes[others] - shared))
    return alike


def _links(meetings: DataFrame, contents: DataFrame, alike: Callable, *given) -> DataFrame:
    """Links (a, b) between the roots of documents that meet and are alike by their ``contents`` (doc_id and one column)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _one_by_one(batches):
            links = _joined(table.column(1).to_numpy(), alike(table.column(2).combine_chunks(), *given))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    content = next(c for c in contents.columns if c != "doc_id")
    meetings = meetings.checkpoint()
    if meetings.count() <= SMALL_PAIRS:  # few enough to send to all contents, so that only those needed are shuffled
        contents = contents.join(F.broadcast(meetings.select("doc_id").distinct()), "doc_id", "left_semi")
    return (meetings.join(contents, "doc_id").select("meeting", "root", content)
            .repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long").distinct())


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each meeting, from batches in the order of meetings."""
    held, last = [], None
    for batch in batches:
        meeting = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1])[:len(meeting)])
        for a, b in zip(starts, np.append(starts[1:], len(meeting))):
            if held and meeting[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = meeting[a]
    if held:
        yield pa.Table.from_batches(held)


def _likely(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Pairs whose sketches (doc_id, sketch) agree often enough; ``least`` lies five standard errors below the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, TREES * DEPTH)
                           for i in (2, 3))
            alike = (left == right).mean(1) >= least
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    return (pairs.join(sketches.toDF("a", "sa"), "a").join(sketches.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")
            .mapInArrow(run, "a long, b long"))


def confirmed(pairs: DataFrame, documents: DataFrame, threshold: float, words: int = 5) -> DataFrame:
    """Pairs (a, b) whose full shingle sets have a Jaccard similarity of ``threshold`` or more."""
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIR_ROWS):
                part = batch.slice(start, _PAIR_ROWS)
                linked = []
                for one, two in zip(shingle_sets(part.column(2), words), shingle_sets(part.column(3), words)):
                    both = np.concatenate([one, two])
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    linked.append(shared > 0 and 100 * shared >= percent * (len(both) - shared))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    second, first = texts.toDF("b", "tb"), texts.toDF("a", "ta")
    if pairs.count() <= SMALL_PAIRS:  # few enough to send to all texts, so that only texts in pairs are shuffled
        first = first.join(F.broadcast(pairs.select("a").distinct()), "a", "left_semi")
        pairs = F.broadcast(pairs)
    return second.join(pairs, "b").join(first, "a").select("a", "b", "ta", "tb").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, threshold: float = 0.75, words: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    ``documents`` needs doc_id and text; other columns are ignored.  Documents are linked when the
    sets of their ``words``-word shingles have a Jaccard similarity of ``threshold`` or more, and
    component_id is the smallest doc_id that links reach; a document is kept if that is its own.
    A text of fewer words is one shingle.  Null texts and texts without words are linked with
    nothing, and null ids stay alone.  Rows that repeat a doc_id are each reported; they are one node.  An empty table
    gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    limit_batches(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    signed = signatures(documents, words).checkpoint()
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = (filled.groupBy("digest", "n_shingles").agg(F.min(F.struct("doc_id", "signature", "sketch")).alias("least"))
               .select("digest", "n_shingles", "least.*"))
    copies = (filled.select("digest", "n_shingles", F.col("doc_id").alias("copy"))
              .join(classes.select("digest", "n_shingles", "doc_id"), ["digest", "n_shingles"]).where("copy > doc_id"))
    classes = classes.select("doc_id", "signature", "sketch").checkpoint()
    sketches = classes.select("doc_id", "sketch")
    least = threshold - 5 * (threshold * (1 - threshold) / (TREES * DEPTH)) ** 0.5

    near = confirmed(_likely(_centre_pairs(regions(classes)), sketches, least).checkpoint(), documents, threshold, words)
    roots = connected(near)
    rooted = (classes.join(roots.toDF("doc_id", "root"), "doc_id", "left")
              .withColumn("root", F.coalesce("root", "doc_id")).select("doc_id", "signature", "root"))
    crowded, rooted = _crowded(rooted).checkpoint(), rooted.select("doc_id", "root").checkpoint()
    for _ in range(NEIGHBOUR_ROUNDS):
        linked = confirmed(_likely(_neighbour_pairs(crowded), sketches, least).checkpoint(), documents, threshold, words).checkpoint()
        if linked.isEmpty():
            break
        joined = connected(linked.join(rooted.toDF("a", "ra"), "a").join(rooted.toDF("b", "rb"), "b").select("ra", "rb"))
        rooted, crowded = _merged(rooted, joined).checkpoint(), _merged(crowded, joined).checkpoint()
    likely = _links(_meetings(crowded.select("region", "doc_id", "root"), "region", SKETCH_BLOCK), sketches, _alike_sketches, least)
    families = connected(likely).toDF("root", "family")
    families = families.union(families.select("family", "family").distinct())
    more = _links(_meetings(rooted.join(families, "root").select("family", "doc_id", "root"), "family", TEXT_BLOCK),
                  documents.select(F.col("doc_id").cast("long"), "text"), _alike_texts, threshold, words)
    links = rooted.where("root <> doc_id").select("root", "doc_id").union(more).union(copies.select("doc_id", "copy"))
    return (signed.select("doc_id", "n_shingles").join(connected(links).toDF("doc_id", "root"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def one_of_each(documents: DataFrame, threshold: float = 0.75, words: int = 5) -> DataFrame:
    """The documents with only the smallest doc_id of every group of near duplicates; all columns stay."""
    dropped = near_duplicates(documents, threshold, words).where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
