"""Cut passages that repeat an earlier document, byte for byte.

The suffixes of all documents are put in order by their leading digits only, one digit
pass after another, until groups of equal suffixes are told apart up to the threshold
length; what is still equal then is a repeated passage.  Suffixes that begin next to each
other share almost all of their text, so they travel together:

* first digit: among the short strings inside a suffix's first ``length`` bytes, the one
  with the smallest hash.  Neighbouring suffixes mostly have the same one and form a run.
* second digit: the whole text of a run.  Runs that are equal throughout are decided here.
* last digit: runs that share the first digit but not the second are taken apart into
  single suffixes, which are compared over the full threshold length.  Where very many runs
  share a first digit, a longer one of the same kind first deals them out more finely.

A pass is a shuffle of packed arrays by hash range.  What a task has already seen is summed
up before it is sent, so a passage in a third of all documents is one row per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.llm.texts import blocks, mix, slices
from pulseboard.session import checkpoint_root, limit_batches, shuffles_freed

SEED_BYTES = 20
BUCKET_BYTES = 16 << 20
HASHED_BYTES = 1 << 17  # hashing takes about a hundred times the room of the text, so few texts at a time
CROWDED = 1000
TASK_ROWS = 2000
SUFFIX_PARTS = 8  # single suffixes take more room than runs, so their groups are smaller
MOST_IN_RUN = 31
NO_ID = 2 ** 63 - 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.Generator(np.random.PCG64(3)).integers(1, 2 ** 63, 256, dtype=np.uint64)
RESOLVE, OPEN, CUT = 0, 1, 2
_PACKED = "bucket int, kind int, seeds array<int>, runs array<long>, docs array<long>, starts array<int>, marks array<smallint>"


def _chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = left * _FACTOR
    both += right
    both ^= both >> np.uint64(32)
    return both


def string_hashes(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, the hash of the string of that many bytes at every position, built by doubling."""
    found, part, size = {}, _BYTE[data], 1
    while True:
        for wanted in sizes:
            if size <= wanted < 2 * size:
                count = max(0, len(data) - wanted + 1)
                found[wanted] = part[:count] if size == wanted else _chain(part[:count], part[wanted - size:][:count])
        if 2 * size > max(sizes):
            return [found[wanted] for wanted in sizes]
        part, size = _chain(part[:-size], part[size:]), 2 * size


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, seed_size: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with the same first digit: digit, hash of the run's text, text number, start, count."""
    if len(data) < length:
        return tuple(np.zeros(0, np.uint64 if i < 2 else np.int64) for i in range(5))
    seeds, wholes = string_hashes(data, seed_size, length)
    width, low, reach = length - seed_size + 1, seeds, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    low = np.minimum(low[:len(wholes)], low[width - reach:][:len(wholes)])
    fits = np.ones(len(wholes) + length, np.int8)
    for end in offsets[1:-1].tolist():  # suffixes that would run into the next text
        fits[max(0, end - length + 1):end] = 0
    fits = fits[:len(wholes)].astype(bool)
    begins = fits.copy()
    begins[1:] &= (low[1:] != low[:-1]) | ~fits[:-1]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(fits & np.append(begins[1:] | ~fits[1:], True)) + 1
    width = min(width, MOST_IN_RUN)
    pieces = -(-(stops - starts) // width)  # periodic text can repeat a digit for long
    firsts = np.repeat(starts, pieces)
    firsts += width * (np.arange(len(firsts)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    counts = np.minimum(np.repeat(stops, pieces) - firsts, width)
    texts = np.searchsorted(offsets, firsts, "right") - 1
    content = mix(wholes[firsts] + counts.astype(np.uint64)) ^ wholes[firsts + counts - 1]
    return low[firsts], content, texts, firsts - offsets[texts], counts


def _place(start: np.ndarray, count: np.ndarray, tag: np.ndarray) -> np.ndarray:
    """Start and number of suffixes of a run, and which of the rows with its doc_id it lies in (see ``_parts``)."""
    return start << 15 | count << 10 | tag


def _parts(place):
    """Start, number of suffixes and row tag of a place."""
    return place >> 15, place >> 10 & 31, place & 1023


def _packed(bucket, kind, seeds, runs, docs, places) -> Iterator[tuple]:
    order = np.lexsort((docs, bucket))  # equal ids side by side take less room
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        rows = order[a:b]
        yield int(bucket[rows[0]]), kind, seeds[rows], runs[rows], docs[rows], \
            (places[rows] >> 15).astype(np.int32), (places[rows] & 0x7FFF).astype(np.int16)


def _sent_runs(batch: pa.RecordBatch, buckets: int, length: int) -> Iterator[tuple]:
    """The packed runs of some texts: copies are decided, and at most two runs of a digit are left to be compared."""
    ids, tags = batch.column(0).to_numpy(), batch.column(2).to_numpy()
    found = []
    for row, data, offsets in blocks(batch.column(1), HASHED_BYTES):
        seed, content, text, start, count = _runs(data, offsets, length, min(SEED_BYTES, length))
        found.append((seed, content.view(np.int64), ids[row + text], _place(start, count, tags[row + text])))
    if not found:
        return
    seed, content, doc, place = (np.concatenate(x) for x in zip(*found))
    del found
    order = np.lexsort((doc, content, seed))
    seed, content, doc, place = seed[order], content[order], doc[order], place[order]
    new_seed = np.append(True, seed[1:] != seed[:-1])[:len(seed)]
    new_run = new_seed | np.append(True, content[1:] != content[:-1])[:len(seed)]
    lowest = doc[np.flatnonzero(new_run)][np.cumsum(new_run) - 1] if len(doc) else doc
    group = np.cumsum(new_seed) - 1
    nth = np.cumsum(new_run) - 1
    nth = nth - nth[np.flatnonzero(new_seed)][group] if len(doc) else nth
    copy = doc > lowest
    sent = ~copy & (nth < 2)
    del order, new_seed, new_run, lowest, group, nth
    bucket = (seed >> np.uint64(32)).astype(np.int64) % buckets
    short = seed.astype(np.uint32).view(np.int32)
    for kind, chosen in ((RESOLVE, sent), (OPEN, ~copy & ~sent), (CUT, copy)):
        # Only runs to be compared must meet their like; the others are dealt out by document.
        to = bucket[chosen] if kind == RESOLVE else doc[chosen] % buckets
        extra = content[chosen] if kind != OPEN else bucket[chosen]
        yield from _packed(to, kind, short[chosen], extra, doc[chosen], place[chosen])


def _first_digit(buckets: int, length: int):
    """Split texts into runs and pack them by bucket, some texts at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, TASK_ROWS)):
            for row in _sent_runs(batch, buckets, length):  # its arrays are gone before the next texts are hashed
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[0]], pa.int32()), pa.array([row[1]], pa.int32()),
                     *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in row[2:]]],
                    names=["bucket", "kind", "seeds", "runs", "docs", "starts", "marks"])
    return run


def _second_digit(table: pa.Table) -> pa.Table:
    """One bucket: cut runs that equal one of an earlier document; runs with unequal partners stay open."""
    bucket = table.column("bucket")[0].as_py()
    parts = []
    for kind in (RESOLVE, OPEN, CUT):
        rows = table.filter(pa.array(table.column("kind").to_numpy() == kind))
        seed, content, doc, start, mark = (
            rows.column(c).combine_chunks().flatten().to_numpy() if len(rows) else np.zeros(0, np.int64)
            for c in ("seeds", "runs", "docs", "starts", "marks"))
        del rows
        order = np.arange(len(seed))
        if kind == RESOLVE and len(seed):
            order = np.lexsort((doc, content, seed))
            sorted_seed, sorted_content, sorted_doc = seed[order], content[order], doc[order]
            starts = np.flatnonzero(np.append(True, sorted_seed[1:] != sorted_seed[:-1]))
            sizes = np.diff(np.append(starts, len(seed)))
            mixed = np.repeat(np.maximum.reduceat(sorted_content, starts) != np.minimum.reduceat(sorted_content, starts), sizes)
            later = sorted_doc > np.repeat(np.minimum.reduceat(sorted_doc, starts), sizes)
            chosen = (order[mixed], True), (order[~mixed & later], False)
            del sorted_seed, sorted_content, sorted_doc, mixed, later
        else:
            chosen = (order, kind == OPEN),
        for at, is_open in chosen:
            high = content[at] if kind == OPEN else np.full(len(at), bucket)
            parts.append((seed[at].astype(np.int64) & 0xFFFFFFFF | high << 32, doc[at],
                          start[at].astype(np.int64) << 15 | mark[at], np.full(len(at), is_open)))
    return pa.table([pa.array(np.concatenate(x)) for x in zip(*parts)], names=["key", "doc", "place", "open"])


def _stretches(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single suffixes in the order of their runs, neighbours of one document put together again."""
    start, _, tag = _parts(place)
    new = np.append(True, (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]) | (start[1:] != start[:-1] + 1))[:len(doc)]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(doc)))
    pieces = -(-count // MOST_IN_RUN)  # runs that touch can be longer together than a place can say
    nth = MOST_IN_RUN * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    first, count = np.repeat(first, pieces), np.repeat(count, pieces)
    return doc[first], _place(start[first] + nth, np.minimum(count - nth, MOST_IN_RUN), tag[first])


def _last_digit(length: int):
    """One part of the open runs: compare single suffixes over the full length; return those to be cut."""
    def run(table: pa.Table) -> pa.Table:
        decided = table.column("content").is_null().to_numpy()
        table, done = table.filter(pa.array(~decided)), table.filter(pa.array(decided))
        text = table.column("content").to_pylist()
        sizes = np.fromiter(map(len, text), np.int64, len(text))
        whole, = string_hashes(np.frombuffer(b"".join(text), np.uint8), length)
        counts = sizes - length + 1
        row = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        whole = whole[(np.cumsum(sizes) - sizes)[row] + nth]
        doc = table.column("doc").to_numpy()[row]
        order = np.lexsort((doc, whole))
        starts = np.flatnonzero(np.append(True, whole[order][1:] != whole[order][:-1])[:len(order)])
        lowest = np.repeat(doc[order][starts], np.diff(np.append(starts, len(order))))
        cut = np.sort(order[doc[order] > lowest])
        start, _, tag = _parts(table.column("place").to_numpy()[row[cut]])
        found = _stretches(doc[cut], _place(start + nth[cut], np.int64(1), tag))
        return pa.table([pa.array(np.append(x, done.column(c).to_numpy())) for x, c in zip(found, ("doc", "place"))],
                        names=["doc", "place"])
    return run


def _contents(length: int, parts: int):
    """The text of each open run.  Runs of a crowded digit are first split by a longer digit.

    Of split runs that are equal throughout, a task sends the text of the earliest document only;
    the others are decided and go without.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            opened = batch.column("opened")
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(opened).to_numpy())
            key, place, crowded = (opened.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("key", "place", "crowded"))
            doc, data = batch.column("doc").to_numpy()[row], [(t or "").encode() for t in batch.column("text").to_pylist()]
            start, count, tag = _parts(place)
            texts = [data[r][a:b] for r, a, b in zip(row.tolist(), start.tolist(), (start + count + length - 1).tolist())]
            kept, split = np.flatnonzero(~crowded), np.flatnonzero(crowded)
            found = [(key[kept], doc[kept], place[kept], [texts[i] for i in kept])]
            if len(split):
                offsets = np.append(0, np.cumsum([len(texts[i]) for i in split]))
                digit, content, of, first, size = _runs(np.frombuffer(b"".join(texts[i] for i in split), np.uint8), offsets, length,
                                                        (min(SEED_BYTES, length) + length) // 2)
                of = split[of]
                order = np.lexsort((doc[of], content))
                new = np.append(True, content[order][1:] != content[order][:-1])[:len(order)]
                later = np.zeros(len(order), bool)
                later[order] = doc[of][order] > doc[of][order][np.flatnonzero(new)][np.cumsum(new) - 1]
                found.append((digit.view(np.int64), doc[of], _place(start[of] + first, size, tag[of]),
                              [None if known else texts[i][a:b] for known, i, a, b in
                               zip(later.tolist(), of.tolist(), first.tolist(), (first + size + length - 1).tolist())]))
            for key, doc, place, content in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array((key % parts).astype(np.int32)), pa.array(doc), pa.array(place), pa.array(content, pa.binary())],
                    names=["part", "doc", "place", "content"])
    return run


def _kept(length: int, text_at: int, spans_at: int, letters: bool):
    """Texts without their cut spans; with ``letters``, what a cut leaves of a letter goes too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            kept, cuts = [], []
            for text, places in zip(batch.column(text_at).to_pylist(), batch.column(spans_at).to_pylist()):
                data, spans = (text or "").encode(), []
                places = np.sort(np.array(places or [], np.int64))
                starts, counts, _ = _parts(places)
                for a, b in zip(starts.tolist(), (starts + counts + length - 1).tolist()):
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(b, spans[-1][1])
                    else:
                        spans.append([a, b])
                edges = [0, *[x for span in spans for x in span], len(data)]
                pieces = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
                if letters:  # piece by piece, as halves of two letters can make a third
                    pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
                kept.append(b"".join(pieces))
                cuts.append([{"start": a, "end": b} for a, b in spans])
            columns = [c for i, c in enumerate(batch.columns) if i != spans_at]
            names = [n for i, n in enumerate(batch.schema.names) if i != spans_at]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(kept, pa.binary()),
                 pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=[*names, "kept_bytes", "cut_spans"])
    return run


def cut_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """All rows of ``documents`` (doc_id, text and others) with ``kept_bytes`` and ``cut_spans``.

    A byte is cut if it lies in a string of ``length`` bytes that also begins in a document with a
    smaller doc_id; strings are judged on the texts as given, so the first document keeps its
    passages whole.  cut_spans are the maximal cut runs (start, end) in bytes.  Null texts count as
    empty.  Rows that repeat a doc_id do not cut each other.  A null doc_id counts as the largest.
    Columns named like the two new ones are replaced.
    """
    return _cut(documents, length, letters=False)


def _cut(documents: DataFrame, length: int, letters: bool) -> DataFrame:
    """``cut_repeats``; with ``letters``, kept_bytes hold whole letters only."""
    checkpoint_root(documents.sparkSession)
    limit_batches(documents.sparkSession)
    rows = documents.select(F.struct(*[c for c in documents.columns if c not in ("text", "kept_bytes", "cut_spans")]).alias("row"),
                            F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text",
                            F.coalesce(F.pmod(F.xxhash64("text"), F.lit(1024)), F.lit(0)).alias("tag"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(8, math.ceil(size / BUCKET_BYTES))
    with shuffles_freed(documents.sparkSession):  # the largest shuffle would else lie beside the next ones
        packed = rows.select("doc", "text", "tag").mapInArrow(_first_digit(buckets, length), _PACKED)
        decided = packed.groupBy("bucket").applyInArrow(_second_digit, "key long, doc long, place long, open boolean").checkpoint()

    opened = decided.where("open")
    crowded = opened.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowded"))
    tag = F.col("place").bitwiseAND(1023).alias("tag")
    opened = (opened.join(crowded, "key", "left").groupBy("doc", tag)
              .agg(F.collect_list(F.struct("key", "place", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("opened")))
    # Both joins read the same columns of the documents, so that their texts are shuffled once.
    contents = (rows.join(opened, ["doc", "tag"]).select("doc", "text", "opened", "row")
                .mapInArrow(_contents(length, SUFFIX_PARTS * buckets), "part int, doc long, place long, content binary"))
    single = contents.groupBy("part").applyInArrow(_last_digit(length), "doc long, place long")
    cuts = (decided.where("not open").select("doc", "place").union(single)
            .groupBy("doc", tag).agg(F.collect_set("place").alias("places")))

    joined = rows.join(cuts, ["doc", "tag"], "left").select("row", "text", "places")
    done = joined.mapInArrow(_kept(length, 1, 2, letters), T.StructType([
        *joined.schema.fields[:2], T.StructField("kept_bytes", T.BinaryType()),
        T.StructField("cut_spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))]))
    return done.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns
                         if c not in ("kept_bytes", "cut_spans")], "kept_bytes", "cut_spans")


def without_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """The documents with repeated passages cut out of their texts; letters cut in half go with them.

    Null texts stay null; all other columns stay as they are.
    """
    given = F.struct(*[c for c in documents.columns if c != "text"]).alias("given")  # texts travel once
    cut = _cut(documents.select(given, "doc_id", "text"), length, letters=True)
    text = F.when(F.size("cut_spans") > 0, F.col("kept_bytes").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).select(*[F.col("text") if c == "text" else F.col("given")[c].alias(c)
                                                 for c in documents.columns])
