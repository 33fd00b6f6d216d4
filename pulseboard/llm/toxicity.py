"""Toxicity of whole texts from a weighted word list, and learning that list from labelled documents.

Texts are folded first: lower case, letters of other alphabets that look like Latin ones,
and digits or signs that stand for letters (``1d10t``).  An Aho-Corasick automaton then
finds every entry at once.  An entry matches at the start of a word and stands for all words
that begin with it; of several entries at one place the longest counts.  Exception phrases
are harmless uses of listed words, and entries inside them don't count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.texts import WORD_PATTERN, slices
from pulseboard.session import checkpoint_root, limit_batches

# Cyrillic and Greek letters beside the Latin letters they look like, then digits and signs used as letters.
LOOKALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ѕ": "s", "к": "k", "м": "m",
              "т": "t", "н": "h", "в": "b", "α": "a", "ο": "o", "ε": "e", "ι": "i", "ν": "v", "ρ": "p", "τ": "t", "κ": "k",
              "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Phrases in which a word that insults people names a thing.
HARMLESS = ("trash can", "trash bin", "trash bag", "class clown", "clown fish", "clownfish", "sore loser", "pond scum")
ENTRY_LETTERS = range(3, 13)
SAMPLE_DOCUMENTS = 20_000


def fold(text: Column) -> Column:
    """The text as the word list is matched: lower case, look-alike letters and digits replaced."""
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), "".join(LOOKALIKES), "".join(LOOKALIKES.values()))


def learn_entries(labelled: DataFrame, least_weight: float = 4.0, chance: float = 1e-6) -> dict[str, float]:
    """Word beginnings that mark toxic documents, with their weights.

    ``labelled`` has text and toxic (0 or 1).  A weight is the log of how much more often toxic
    documents hold the entry than clean ones.  An entry is left out if documents that hold it would be
    toxic so often by chance with a probability above ``chance`` (Chernoff's bound), so more labels
    teach rarer words, and one is left out if a shorter one says as much.  Rows that repeat a text all
    count.  ``labelled`` is a bounded sample, which bounds the entries too.
    """
    words = F.array_distinct(F.regexp_extract_all(fold(F.col("text")), F.lit(r"\p{L}{3,}"), F.lit(0)))
    starts = F.array_distinct(F.flatten(F.transform(words, lambda word: F.transform(
        F.sequence(F.lit(ENTRY_LETTERS[0]), F.least(F.length(word), F.lit(ENTRY_LETTERS[-1]))), lambda n: F.substring(word, 1, n)))))
    by_label = [F.count_if(F.col("toxic") == label) for label in (1, 0)]
    totals = labelled.agg(*by_label).first()
    counts = labelled.select("toxic", F.explode(starts).alias("entry")).groupBy("entry").agg(by_label[0].alias("t"), by_label[1].alias("c"))
    weight = F.log((F.col("t") + 0.5) / (totals[0] + 1)) - F.log((F.col("c") + 0.5) / (totals[1] + 1))
    share = (totals[0] + 1) / (totals[0] + totals[1] + 2)
    surprise = sum(F.col(n) * F.log(F.greatest(F.col(n), F.lit(1)) / (F.col("t") + F.col("c")) / usual)
                   for n, usual in (("t", share), ("c", 1 - share)))
    found = (counts.withColumn("weight", weight).where((F.col("weight") >= least_weight) & (surprise >= -math.log(chance)))
             .select("entry", "weight").collect())
    entries: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (len(r["entry"]), r["entry"])):
        shorter = max((entries.get(row["entry"][:n], 0.0) for n in range(3, len(row["entry"]))), default=0.0)
        if row["weight"] > shorter + 1.0:
            entries[row["entry"]] = row["weight"]
    return entries


def _automaton(entries: dict[str, float], harmless: Sequence[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry, weight in entries.items():
        automaton.add_word(entry, (len(entry), weight))
    for phrase in harmless:
        automaton.add_word(phrase, (len(phrase), 0.0))
    if entries or harmless:
        automaton.make_automaton()
    return automaton


def _evidence(automaton: ahocorasick.Automaton, text: str) -> float:
    """Sum of the weights of all entries in a folded text."""
    if not len(automaton):
        return 0.0
    longest: dict[int, tuple[int, float]] = {}
    spared: list[tuple[int, int]] = []
    for last, (size, weight) in automaton.iter(text):
        start = last + 1 - size
        if start and text[start - 1].isalnum():
            continue
        if weight == 0.0:
            spared.append((start, last))
        longest[start] = max(longest.get(start, (0, 0.0)), (size, weight))
    return sum(weight for start, (_, weight) in longest.items() if not any(a <= start <= b for a, b in spared))


def match_entries(documents: DataFrame, entries: dict[str, float], harmless: Sequence[str] = HARMLESS) -> DataFrame:
    """All columns of ``documents`` in a struct ``row``, with the weight found in the text and its number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(entries, harmless)
        for batch in (part for whole in batches for part in slices(whole)):
            found = [_evidence(automaton, text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.float64())],
                                             names=["row", "words", "weight"])

    limit_batches(documents.sparkSession)
    rows = documents.select(F.struct("*").alias("row"), fold(F.col("text")).alias("folded"), F.coalesce(
        F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).alias("words"))
    return rows.mapInArrow(run, rows.select("row", "words").schema.add("weight", "double"))


def _strength() -> Column:
    """Weight found, normalised by length: a long text needs more of it, though not in proportion."""
    return F.col("weight") / F.log(F.col("words") + F.lit(math.e))


def draw_labels(labels: DataFrame, rows: int = SAMPLE_DOCUMENTS, seed: int = 5) -> DataFrame:
    """At most ``rows`` labels (doc_id, toxic) to learn from, drawn by a hash of the id.

    Labels other than 0 and 1 are left out; a document labelled twice is toxic if one label says so.
    """
    return (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows))


def learn(labelled: DataFrame, harmless: Sequence[str] = HARMLESS) -> tuple[dict[str, float], float, float]:
    """Entries, and the slope and offset that turn a text's strength into a probability.

    ``labelled`` has text and toxic, for a bounded number of documents (see ``draw_labels``).  With one
    label only, or none, every text gets much the same score.
    """
    checkpoint_root(labelled.sparkSession)
    labelled = labelled.select("text", "toxic").checkpoint()
    entries = learn_entries(labelled)
    points = match_entries(labelled, entries, harmless).select(_strength().alias("x"), F.col("row.toxic").alias("y"))
    x, y = np.array([(p["x"], p["y"]) for p in points.collect()] or [(0.0, 0)], float).T
    slope, offset = 0.0, 0.0
    for _ in range(50):  # Newton steps of a logistic regression with a weak prior
        p = 1 / (1 + np.exp(-(slope * x + offset)))
        gradient = np.array([((y - p) * x).sum() - 0.01 * slope, (y - p).sum() - 0.01 * offset])
        w = p * (1 - p)
        curve = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        step = np.linalg.solve(curve, gradient)
        slope, offset = slope + np.clip(step[0], -3, 3), offset + np.clip(step[1], -3, 3)
    return entries, float(slope), float(offset)


def score_toxicity(documents: DataFrame, model: tuple[dict[str, float], float, float],
                   harmless: Sequence[str] = HARMLESS) -> DataFrame:
    """All rows and columns of ``documents`` with ``toxicity``, the probability from 0 to 1 that the text is toxic.

    Only the text is looked at.  Null and empty texts get the score of a text without entries.
    A column named toxicity is replaced.
    """
    entries, slope, offset = model
    scored = match_entries(documents, entries, harmless)
    return scored.select(*[F.col("row")[c].alias(c) for c in documents.columns if c != "toxicity"],
                         (1 / (1 + F.exp(-(F.lit(slope) * _strength() + F.lit(offset))))).alias("toxicity"))
