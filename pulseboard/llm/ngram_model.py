"""Language-model score of whole texts: an interpolated modified Kneser-Ney model of word pairs.

Pairs are counted over all training texts.  Each task sums up its own pairs first; the sums meet in
buckets, with pairs of short, frequent words spread by the pair and all others by the second word.
The task of a bucket writes its pairs to the model at once and passes on only sums per word.
All pairs are kept, also those seen once, which are most of them.

The model is a set of sorted hash arrays in the shared checkpoint folder, with counts in the smallest
type that holds them.  Workers map these files
into memory and search them for a block of texts at a time, so the model takes no heap.
"""

from __future__ import annotations

import functools
import io
import math
import os
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.texts import blocks, mix, word_bounds, word_hashes
from pulseboard.session import fresh_dir, stored

END, BEGIN = np.uint64(1), np.uint64(2)
SHORT_BYTES = 5
BUCKET_BYTES = 16 << 20
PAIRS_PER_TASK = 2_500_000
WORD, TOTAL = 0, 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_COUNTS = "kind int, key long, a long, b long, c long, d long, e long, file string"


class Model(NamedTuple):
    words: tuple[str, ...]  # by range of hash: word with count, continuations, pairs it begins: seen once, twice, more often
    pairs: tuple[str, ...]  # by bucket: pair with count
    tokens: int
    distinct: int
    documents: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    discounted: float  # mass that the discounts of continuation counts set free
    continuations: int


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words and text ends in order: token, the token before it, whether it is short, and the offsets of texts."""
    starts, ends, first = word_bounds(data, offsets)
    upto = first + np.arange(len(first))
    token, short = np.full(upto[-1], END), np.ones(upto[-1], bool)
    at = np.arange(len(starts)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
    token[at], short[at] = word_hashes(data, starts, ends), ends - starts <= SHORT_BYTES
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[upto[:-1]] = BEGIN
    return token, before, short, upto


def _pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * _STEP + token)


def _bucket(pair: np.ndarray, token: np.ndarray, short: np.ndarray, buckets: int) -> np.ndarray:
    return ((np.where(short, pair, mix(token)) >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)


def _lists(*rows: np.ndarray) -> list[pa.Array]:
    return [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in rows]


def _count(buckets: int):
    """Distinct pairs with their counts, summed up over ``PAIRS_PER_TASK`` of them before they are sent."""
    def summed(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        pair, to, token, before, n = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((pair, token, to))
        starts = np.flatnonzero(np.append(True, pair[order][1:] != pair[order][:-1])[:len(order)])
        n, order = np.add.reduceat(n[order], starts, dtype=np.int32), order[starts]
        edges = np.flatnonzero(np.diff(to[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            rows = order[a:b]
            yield pa.RecordBatch.from_arrays([pa.array(to[rows[:1]]), *_lists(token[rows], before[rows], n[a:b])],
                                             names=["bucket", "tokens", "befores", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                token, before, short, _ = _tokens(data, offsets)
                pair, at, n = np.unique(_pair(before, token), return_index=True, return_counts=True)
                parts.append((pair, _bucket(pair, token[at], short[at], buckets), token[at].view(np.int64), before[at].view(np.int64), n.astype(np.int32)))
                held += len(pair)
                if held > PAIRS_PER_TASK:
                    yield from summed(parts)
                    parts, held = [], 0
        if held:
            yield from summed(parts)
    return run


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])[:len(order)])
    return keys[order][starts], *(np.add.reduceat(v[order].astype(np.int64), starts) if len(starts) else v[:0] for v in values)


def _total(folder: str):
    """One bucket of pairs: write them to the model; pass on sums by word and how many pairs were seen 1 to 4 times."""
    def run(table: pa.Table) -> pa.Table:
        token, before, n = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("tokens", "befores", "n"))
        pair = _pair(before.view(np.uint64), token.view(np.uint64))
        order = np.argsort(pair, kind="stable")
        starts = np.flatnonzero(np.append(True, pair[order][1:] != pair[order][:-1]))
        n, pair, token, before = np.add.reduceat(n[order].astype(np.int64), starts), pair[order][starts], token[order][starts], before[order][starts]
        bucket = table.column("bucket")[0].as_py()
        file = _save(folder, bucket, pair, n)
        word, count, seen = _sums(token, n, np.ones(len(n), np.int64))
        context, ones, twos, more = _sums(before, n == 1, n == 2, n > 2)
        none = lambda rows: np.zeros(len(rows), np.int64)
        parts = [(WORD, word, count, seen, none(word), none(word), none(word)),
                 (WORD, context, none(context), none(context), ones, twos, more),
                 (TOTAL, np.array([bucket]), *[np.array([(n == i).sum()]) for i in range(1, 5)], np.zeros(1, np.int64))]
        columns = [pa.array(np.concatenate([np.full(len(p[1]), p[0], np.int32) for p in parts])),
                   *[pa.array(np.concatenate([p[i] for p in parts]).astype(np.int64)) for i in range(1, 7)]]
        files = pa.concat_arrays([pa.nulls(len(word) + len(context), pa.string()), pa.array([file])])
        return pa.table([*columns, files], names=["kind", "key", "a", "b", "c", "d", "e", "file"])
    return run


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri.removeprefix("file:"))


def _save(folder: str, part: int, keys: np.ndarray, *values: np.ndarray) -> str:
    """Write sorted keys and their values as arrays; a repeated task writes other files and only one set is used."""
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    name = f"{part}-{os.urandom(8).hex()}"
    small = np.stack(values).astype(np.min_scalar_type(max(int(v.max(initial=0)) for v in values)))
    for kind, array in (("keys", keys), ("values", small)):
        content = io.BytesIO()
        np.save(content, np.ascontiguousarray(array))
        with system.open_output_stream(f"{path}/{name}.{kind}") as file:
            file.write(content.getbuffer())
    return f"{folder}/{name}"


def _store_words(folder: str):
    """One range of words: add up their sums, write them to the model, and return what the model needs to know of all."""
    def run(table: pa.Table) -> pa.Table:
        key, a, b, c, d, e = _sums(table.column("key").to_numpy().view(np.uint64), *(table.column(x).to_numpy() for x in "abcde"))
        part = table.column("range")[0].as_py()
        facts = [part, a.sum(), (a > 0).sum(), b.sum(), (b > 2).sum(), a[key == END].sum(), *[(b == i).sum() for i in range(1, 5)]]
        return pa.table({"facts": [[int(x) for x in facts]], "file": [_save(folder, part, key, a, b, c, d, e)]})
    return run


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of 1, 2, and 3 or more, from how often counts of 1 to 4 occur."""
    if not all(n):
        return 0.5, 0.75, 1.0
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(float(i), max(0.0, i - (i + 1) * y * n[i] / n[i - 1])) for i in (1, 2, 3))


def fit(texts: DataFrame) -> Model:
    """Count all of ``texts`` (column text; null counts as empty) and store the model in the checkpoint folder."""
    folder = fresh_dir(texts.sparkSession, "ngrams")
    texts = texts.select("text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(8, math.ceil(size / BUCKET_BYTES))
    counts = stored(texts.mapInArrow(_count(buckets), "bucket int, tokens array<long>, befores array<long>, n array<int>")
                    .groupBy("bucket").applyInArrow(_total(f"{folder}/pairs"), _COUNTS), "ngram-sums")
    pairs, pair_times = [""] * buckets, [0] * 4
    for r in counts.where(F.col("kind") == TOTAL).collect():
        pairs[r["key"]], pair_times = r["file"], [x + r[c] for x, c in zip(pair_times, "abcd")]
    bits = max(1, math.ceil(math.log2(buckets)))
    ranged = counts.where(F.col("kind") == WORD).select(F.shiftrightunsigned("key", 64 - bits).cast("int").alias("range"), "key", *"abcde")
    words, totals = [""] * (1 << bits), [0] * 9
    for facts, file in ranged.groupBy("range").applyInArrow(_store_words(f"{folder}/words"), "facts array<long>, file string").collect():
        words[facts[0]], totals = file, [x + y for x, y in zip(totals, facts[1:])]
    tokens, distinct, continuations, often, ends, *times = totals
    discounts = _discounts(times)
    freed = discounts[0] * times[0] + discounts[1] * times[1] + discounts[2] * often
    return Model(tuple(words), tuple(pairs), tokens, distinct, ends, _discounts(pair_times), discounts, freed, continuations)


@functools.lru_cache(maxsize=4096)
def _mapped(file: str) -> np.ndarray:
    """An array of the model, mapped into memory; one in remote storage is fetched first and lives until the worker ends."""
    system, path = _open(file)
    if isinstance(system, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with system.open_input_stream(path) as source, tempfile.NamedTemporaryFile(suffix=".npy") as copy:
        while chunk := source.read(1 << 22):
            copy.write(chunk)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def _find(files: tuple[str, ...], part: np.ndarray, keys: np.ndarray, columns: int) -> np.ndarray:
    """The stored values of sorted keys in their parts of the model, 0 where there are none."""
    found = np.zeros((columns, len(keys)), np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(len(files) + 1))
    for file, a, b in zip(files, edges[:-1], edges[1:]):
        if file and a < b:
            stored_keys, rows = _mapped(f"{file}.keys"), order[a:b]
            at = np.minimum(np.searchsorted(stored_keys, keys[rows]), len(stored_keys) - 1)
            same = stored_keys[at] == keys[rows]
            found[:, rows[same]] = _mapped(f"{file}.values")[:, at[same]]
    return found


def score(documents: DataFrame, model: Model, id_column: str = "doc_id") -> DataFrame:
    """Per row: the id column, n_tokens, n_known (tokens seen in training), base_score and score.

    Scores are log10 probabilities of the whole text with its end: base_score from word counts
    alone with 0.5 added to each, score from the model.  A null or empty text is just its end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2]
            for _, data, offsets in blocks(batch.column(1)):
                token, before, short, upto = _tokens(data, offsets)
                words, place = np.unique(np.concatenate([token, before]), return_inverse=True)
                ranges = (words >> np.uint64(65 - len(model.words).bit_length())).astype(np.int64)
                count, continued, ones, twos, more = _find(model.words, ranges, words, 5)
                followed = np.where(words == BEGIN, model.documents, count)
                pairs, at, pair_place = np.unique(_pair(before, token), return_index=True, return_inverse=True)
                times = _find(model.pairs, _bucket(pairs, token[at], short[at], len(model.pairs)), pairs, 1)[0]
                taken = np.array([0.0, *model.word_discounts])[np.minimum(continued, 3)]
                lower = (continued - taken + model.discounted / (model.distinct + 1)) / max(1, model.continuations)
                if not model.continuations:
                    lower = np.ones(len(words))
                one, two, three = model.pair_discounts
                left = np.divide(one * ones + two * twos + three * more, followed, out=np.ones(len(words)), where=followed > 0)
                upper = times - np.array([0.0, one, two, three])[np.minimum(times, 3)]
                now, then = place[:len(token)], place[len(token):]
                chance = np.divide(upper[pair_place], followed[then], out=np.zeros(len(token)), where=followed[then] > 0) + left[then] * lower[now]
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))[now]
                results.append([np.diff(upto), *(np.add.reduceat(x, upto[:-1]) for x in (
                    (count[now] > 0).astype(np.int64), base, np.log10(np.maximum(chance, 1e-300))))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(np.concatenate(x)) for x in zip(*results)]],
                                             names=[id_column, "n_tokens", "n_known", "base_score", "score"])

    schema = documents.select(id_column).schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    return documents.select(id_column, "text").mapInArrow(run, schema)
