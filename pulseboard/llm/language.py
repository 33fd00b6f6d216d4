"""Language of whole texts: multinomial naive Bayes over hashed runs of letters.

Texts are read as UTF-8 bytes with A-Z in lower case.  Every run of two, three and four bytes is
hashed to one of ``FEATURES`` columns.  Counts per language are summed in Spark over all training
texts; the log probabilities, languages times ``FEATURES``, are sent to every worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.texts import blocks

FEATURES = 1 << 15
MOST_LANGUAGES = 400
UNKNOWN = "und"
_RUNS = (2, 3, 4)
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A"):ord("Z") + 1] += 32


def _features(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each run length, the feature of the run that begins at every byte."""
    folded, code = _FOLD[data], np.zeros(len(data), np.uint32)
    shift = np.uint32(32 - FEATURES.bit_length() + 1)
    for size in range(1, max(_RUNS) + 1):
        code = (code[:max(0, len(data) - size + 1)] << np.uint32(8)) | folded[size - 1:]
        if size in _RUNS:
            yield size, ((code + np.uint32(size)) * np.uint32(0x9E3779B1) >> shift).astype(np.int32)


def learn(labelled: DataFrame, smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of each feature in each of them.

    ``labelled`` has text and lang; rows with a null in either are left out.  There may be at most
    ``MOST_LANGUAGES`` languages, which bounds what is collected and broadcast.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(1)).to_pylist():
                total = counts.setdefault(lang, np.zeros(FEATURES, np.int64))
                for _, data, _ in blocks(batch.column(0).filter(pc.equal(batch.column(1), lang))):
                    for _, features in _features(data):
                        total += np.bincount(features, minlength=FEATURES)
        for lang, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])],
                                             names=["lang", "feature", "n"])

    texts = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = texts.mapInArrow(run, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    found = counts.groupBy("lang").agg(F.collect_list(F.struct("feature", "n")).alias("all")).orderBy("lang").limit(
        MOST_LANGUAGES + 1).select("lang", "all.feature", "all.n").toArrow()
    if len(found) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    table = np.full((FEATURES, len(found)), smoothing, np.float64)
    for i in range(len(found)):
        table[found.column("feature")[i].values.to_numpy(), i] += found.column("n")[i].values.to_numpy()
    return found.column("lang").to_pylist(), np.log(table / table.sum(0)).astype(np.float32)


def predict_language(documents: DataFrame, model: tuple[list[str], np.ndarray], id_column: str = "doc_id") -> DataFrame:
    """Per row: the id column, ``lang_pred`` and ``score``, the share of probability it gets (0 to 1).

    Only the text is looked at.  A text that is null or has no letter is ``und`` with score 0, as is
    every text if nothing was learned.  Scores are per byte of evidence, so long texts don't all
    come out at 1.
    """
    languages = model[0]
    sent = documents.sparkSession.sparkContext.broadcast(model[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for row, data, offsets in blocks(batch.column(1)):
                sums = np.zeros((len(offsets) - 1, len(languages)))
                for size, features in _features(data):
                    for i in range(len(languages)):
                        upto = np.zeros(len(data) + 1)
                        np.cumsum(table[features, i], out=upto[1:len(features) + 1], dtype=np.float64)
                        ends = np.maximum(offsets[1:] - size + 1, offsets[:-1])  # runs that cross into the next text don't count
                        sums[:, i] += upto[np.minimum(ends, len(features))] - upto[np.minimum(offsets[:-1], len(features))]
                if len(languages):
                    sums -= sums.max(1, keepdims=True)
                    share = np.exp(sums / np.sqrt(np.maximum(1, np.diff(offsets)))[:, None])
                    best[row:row + len(sums)] = sums.argmax(1)
                    score[row:row + len(sums)] = share.max(1) / share.sum(1)
            known = batch.column(2).to_numpy(zero_copy_only=False) & bool(languages)
            names = pa.array([languages[i] if k else UNKNOWN for i, k in zip(best.tolist(), known.tolist())], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(np.where(known, score, 0.0))],
                                             names=[id_column, "lang_pred", "score"])

    rows = documents.select(id_column, "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(run, documents.select(id_column).schema.add("lang_pred", "string").add("score", "double"))
