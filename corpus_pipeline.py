"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run`` writes to the shared
checkpoint folder and reads again for the next one, so a lost executor never repeats an earlier
stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import bpe, mixing, near_duplicates, queries, repeated_passages, toxicity
from pulseboard.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half, learned from all labels of the folder."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, docs, folder))
    return scored.where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id."""
    return near_duplicates.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that an earlier document has; emptied ones go."""
    cut = repeated_passages.without_repeats(docs)
    length = F.length(F.trim("text"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).where(F.coalesce(length, F.lit(0)) > 0)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the numbers that bring every source to its target share of words."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, beside its id and source."""
    return bpe.encode_texts(docs.select("doc_id", "source", "text"), queries.tokenizer_path()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
