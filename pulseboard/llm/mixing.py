"""Mix sources to target weights: how many words of each document a training mix takes.

Every document gets a random key from a hash, and each source is read in the order
of its keys: whole passes first, then up to the key at which the rest of its budget
is used up.  That cut is found without sorting a source in one place.  Word counts
are summed per key range and source, the running sums of those few rows name the
range that holds the cut, and only the documents of that range are put in order.
Every key range of a source then gets the source's cut, and documents meet it by source
and range, so a source with most of the documents is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.texts import WORD_PATTERN

ROWS_PER_RANGE = 10_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _name(source: Column) -> Column:
    """A source's name that also tells null from every text, to join on."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Each source's target of words: shares by weight, none above ``max_epochs`` times its size.

    ``sizes`` has one row per source (source, source_size).  What a source cannot take goes to the
    others by weight.  With sources ordered by the share at which they are full, the final share per
    unit of weight is the largest of the shares that remain after the sources before are filled.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    share = ((F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (sizes.withColumn("weight", F.get(table, F.pmod(place, F.lit(len(weights)))))
            .withColumn("limit", full).withColumn("share", share)
            .withColumn("target", F.least("limit", F.max("share").over(every) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 11) -> DataFrame:
    """All rows and columns of ``documents`` with ``mix_size``, ``mix_source_size``, ``mix_target``, ``mix_taken``.

    ``weights`` repeat over the sources in code-point order, null last (it is a source of its own).
    A source's taken words add up to its target, but for rounding; a document is taken whole in each
    full pass, and the one at the cut gives only the words still needed.  No document is taken more
    than ``max_epochs`` times.  Null or empty texts have size 0 and give nothing.  Equal rows share
    one key and are taken alike.  The result depends on the seed and the rows, not on partitioning.
    Other columns are kept, but for ones with the four names, which are replaced.
    """
    ranges = max(6, math.ceil(math.log2(max(1, documents.count() / ROWS_PER_RANGE))))
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
                            word_count(F.col("text")).alias("size"), _name(F.col("source")).alias("name"))
    rows = rows.withColumn("part", F.shiftright("key", 64 - ranges))
    keyed = rows.select(F.col("row.source").alias("source"), "name", "key", "size", "part")
    parts = keyed.groupBy("name", "source", "part").agg(F.sum("size").alias("words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    targets = (targets.withColumn("name", _name(F.col("source"))).drop("source")
               .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(F.lit(0)).cast("long"))
               .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))

    in_order = Window.partitionBy("name").orderBy("part")
    upto = parts.withColumn("before", F.sum("words").over(in_order) - F.col("words")).drop("source")
    holding = (upto.join(targets.select("name", "rest"), "name")
               .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
               .select("name", "part", "before", "rest"))
    near = (keyed.join(holding, ["name", "part"])
            .groupBy("name", "before", "rest", "key").agg(F.sum("size").alias("words")))
    reached = F.col("before") + F.sum("words").over(Window.partitionBy("name").orderBy("key"))
    cuts = (near.withColumn("after", reached)
            .where((F.col("after") >= F.col("rest")) & (F.col("after") - F.col("words") < F.col("rest")))
            .select("name", F.col("key").alias("cut"),
                    ((F.col("rest") - F.col("after") + F.col("words")) / F.col("words")).alias("part_taken")))
    plan = parts.select("name", "part").join(targets.join(cuts, "name", "left"), "name")

    last_pass = (F.when(F.col("key") < F.col("cut"), F.col("size"))
                 .when(F.col("key") == F.col("cut"), F.round(F.col("size") * F.col("part_taken")))
                 .otherwise(F.lit(0)).cast("long"))
    added = {"mix_size": F.col("size"), "mix_source_size": F.col("source_size"), "mix_target": F.col("target"),
             "mix_taken": F.col("passes") * F.col("size") + last_pass}
    return rows.join(plan, ["name", "part"]).select(*[F.col("row")[c].alias(c) for c in documents.columns if c not in added],
                                          *[c.alias(n) for n, c in added.items()])


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, rounded to whole copies."""
    mixed = mix_sources(documents.select(F.struct("*").alias("row"), "doc_id", "text", "source"), **options)
    copies = F.when(F.col("mix_size") > 0, F.round(F.col("mix_taken") / F.col("mix_size"))).otherwise(0).cast("int")
    return (mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .select(*[F.col("row")[c].alias(c) for c in documents.columns]))
