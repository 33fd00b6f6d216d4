"""Pack token runs into training sequences of one size with little padding.

Texts longer than a sequence are cut.  Then only the number of pieces of each length matters: the
histogram is packed longest first, always into the shortest sequences that there are, and a pattern
(which lengths stand together) is counted, not repeated.  Pieces of one length are interchangeable, so each
takes the place that its rank among them has in the patterns.  Ranks come from counts per task and
length: no length is ever gathered or sorted in one place.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.llm.texts import blocks
from pulseboard.llm.word_tokens import WordTokens
from pulseboard.session import fresh_dir

SIZE = 2048
TEXT_BYTES = 8 << 20


def token_pieces(documents: DataFrame, tokenizer: str, size: int = SIZE, end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """The token ids of each text (doc_id, text) with ``end_id`` after them, cut into pieces of at most ``size``.

    Columns: doc_id, start (tokens of the text before the piece), length, doc_tokens (of the whole
    text), ids_crc32 (checksum of the ids as little-endian 32-bit numbers) and token_ids, unless
    ``keep_ids`` is off.  ``tokenizer`` is the path of a lower-case word tokenizer in JSON form, read
    where the job is started.  A null or empty text is one piece that holds only ``end_id``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(spec.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for row, _, offsets in blocks(texts, TEXT_BYTES):
                ids, upto = tokens.encode(texts.slice(row, len(offsets) - 1))
                ids, upto = np.insert(ids, upto[1:], end_id), upto + np.arange(len(upto))
                sizes = np.diff(upto)
                per_text = -(-sizes // size)
                text = np.repeat(np.arange(len(sizes)), per_text)
                start = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * size
                first = upto[text] + start
                length = np.minimum(size, sizes[text] - start)
                data = ids.astype("<u4").view(np.uint8).data
                checks = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
                columns = [batch.column(0).slice(row, len(sizes)).take(pa.array(text)), pa.array(start), pa.array(length),
                           pa.array(sizes[text]), pa.array(checks, pa.int64())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), pa.array(ids, pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = [documents.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "ids_crc32"))]
    fields += [T.StructField("token_ids", T.ArrayType(T.IntegerType()))] * keep_ids
    names = [f.name for f in fields]
    return documents.select("doc_id", "text").mapInArrow(run, T.StructType(fields))


def pack_lengths(histogram: dict[int, int], size: int = SIZE) -> np.ndarray:
    """Places for all pieces of a histogram (length: count), one column per run of places.

    Rows: length, first rank among pieces of that length, copies side by side in a sequence, first
    sequence, and offset in it.  Each length adds at most three patterns, and no pattern has more
    than about 60 different lengths, so the table stays small whatever the counts are.
    """
    packs: list[tuple[int, int, int, tuple]] = []  # total length, tie-breaker, number of such packs, (length, copies) in them
    full, made = [], 0

    def put(total: int, count: int, held: tuple) -> None:
        nonlocal made
        made += 1
        if count and total < size:
            heapq.heappush(packs, (total, made, count, held))
        elif count:
            full.append((count, held))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and packs and packs[0][0] + length <= size:
            total, _, count, held = heapq.heappop(packs)
            copies = max(1, min((size - total) // length, left // count))
            filled = min(count, left // copies)
            put(total, count - filled, held)
            put(total + copies * length, filled, (*held, (length, copies)))
            left -= filled * copies
        most = size // length
        put(most * length, left // most, ((length, most),))
        if left % most:
            put(left % most * length, 1, ((length, left % most),))
    used, places, sequence = dict.fromkeys(histogram, 0), [], 0
    for count, held in [*full, *((p[2], p[3]) for p in sorted(packs))]:
        offset = 0
        for length, copies in held:
            places.append((length, used[length], copies, sequence, offset))
            used[length] += count * copies
            offset += copies * length
        sequence += count
    return np.array(sorted(places), np.int64).reshape(-1, 5).T


def _number(length: int):
    """Add the task and the rank of each row among those of the same length in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        part = TaskContext.get().partitionId()
        for batch in batches:
            ranks = []
            for size in batch.column(length).to_pylist():
                ranks.append(seen.get(size, 0))
                seen[size] = ranks[-1] + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * len(batch), pa.int32()), pa.array(ranks, pa.int64())],
                                             names=[*batch.schema.names, "pack_task", "pack_rank"])
    return run


def _place(places: np.ndarray, length: int, columns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = (places[0] << 48) + places[1]
        for batch in batches:
            size, rank = batch.column(length).to_numpy(), batch.column(columns).to_numpy()
            _, first, copies, sequence, offset = places[:, np.searchsorted(starts, (size << 48) + rank, "right") - 1]
            nth, side = np.divmod(rank - first, copies)
            yield pa.RecordBatch.from_arrays([*batch.columns[:columns], pa.array(sequence + nth), pa.array(offset + side * size)],
                                             names=[*batch.schema.names[:columns], "sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Add sequence_id (from 0) and offset to pieces with a ``length`` (long) from 1 to ``size``.

    Pieces of a sequence follow each other without a gap from offset 0.  All columns and rows stay,
    also repeated ones; columns named sequence_id or offset are replaced.  An empty table stays empty.
    """
    spark, folder = pieces.sparkSession, fresh_dir(pieces.sparkSession, "pieces")
    pieces = pieces.drop("sequence_id", "offset", "pack_task", "pack_rank")
    length, kept = pieces.columns.index("length"), pieces.schema.fields
    added = [T.StructField("pack_task", T.IntegerType()), T.StructField("pack_rank", T.LongType())]
    pieces.mapInArrow(_number(length), T.StructType([*kept, *added])).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    counts = numbered.groupBy("length", "pack_task").agg(F.count("*").alias("n")).checkpoint()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if not histogram:
        return numbered.select(*pieces.columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("pack_task")) - F.col("n")
    ranked = (numbered.join(counts.select("length", "pack_task", before.alias("before")), ["length", "pack_task"])
              .select(*pieces.columns, (F.col("before") + F.col("pack_rank")).alias("rank")))
    placed = T.StructType([*kept, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(_place(pack_lengths(histogram, size), length, len(kept)), placed)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and token_ids, the pieces in the order of their offsets."""
    held = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(held["token_ids"]).alias("token_ids"))
