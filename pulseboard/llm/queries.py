"""The operators over the tables of a data folder, with production parameters.

Each function takes the session and the folder that holds ``documents``,
``embeddings``, ``pages`` and ``labels`` as Parquet, and reads its tables whole.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import (
    bpe,
    centroids,
    language,
    mixing,
    near_duplicates,
    neighbours,
    ngram_model,
    packing,
    repeated_passages,
    top_products,
    toxicity,
    url_rules,
)

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# (action, host, path): which parts of the crawl a corpus may use.
CRAWL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(modulus: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, to compare tokenizers and corpora."""
    texts = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(texts, tokenizer_path()).select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))
    return bpe.decode_ids(encoded, tokenizer_path()).select(
        "doc_id", "n_tokens", F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), url_rules.rules_table(spark, CRAWL_RULES))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of every document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document, and which one of each group stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat an earlier one for 50 bytes or more, and a digest of the rest."""
    cut = repeated_passages.cut_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("cut_spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      removed.alias("n_removed"), F.size("cut_spans").cast("long").alias("n_spans"),
                      F.sha2("kept_bytes", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, documents, folder, held_out=True))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str, held_out: bool = False) -> tuple:
    """A toxicity model from the folder's labels, with or without the fold that is held out.

    The labels are drawn first, so that only a bounded number meets the documents.  Copies of a text
    count once: a text that a crawl repeats would otherwise teach all of its words.
    """
    labels = _table(spark, folder, "labels")
    drawn = toxicity.draw_labels(labels.where(_fold(5) != 0) if held_out else labels)
    labelled = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return toxicity.learn(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two folds in three."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.learn(documents.where(_fold(3) != 1))
    return language.predict_language(documents, model).withColumn("held_out", _fold(3) == 1).select(
        "doc_id", "held_out", "lang_pred", "score")


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest integer inner products of every 50th vector with all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", top_products.scaled(F.col("embedding")).alias("embedding"))
    return top_products.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from four folds in five."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = ngram_model.fit(documents.where(_fold(5) != 1))
    return ngram_model.score(documents, model).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of 64 components, its squared distance, and how tight the clusters are."""
    rows, found = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    distances = rows.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()
    total = sum(r["distance"] for r in distances)
    clusters = spark.createDataFrame(
        [(r["cluster"], r["distance"], total, hashlib.sha256(",".join(map(str, found[r["cluster"]])).encode()).hexdigest()) for r in distances],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), keep_ids=False)
    return packing.pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
