"""Exact-size random samples without replacement, and the A/A splitter check built on them.

A sample of k units is the k smallest seeded hashes of the unit keys, which
makes every k-subset equally likely and the draw reproducible from the seed.
Ranking a whole group would put it in one task, so only units whose hash
falls below ``(k + 6 sqrt(k) + 10) / n`` of the range are kept and ranked; a
group left with fewer than ``min(k, n)`` candidates (a six-sigma event) is
ranked in full instead, so the sample is always exact.

The A/A check needs thousands of samples of the same arms, where hashing every
unit once per replicate would cost ``units x replicates``.  It numbers the
units of each arm instead and draws sample positions per replicate, so its cost
grows with ``replicates x k`` and one pass over the units.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.hashing import uniform01
from pulseboard.functions.numeric import round_half_even
from pulseboard.functions.stats import welch_columns
from pulseboard.session import checkpoint_root, stored


def _threshold(k: int) -> float:
    return k + 6 * math.sqrt(k) + 10


def _draw(units: DataFrame, groups: Sequence[str], key: Sequence[str], k: int, seed: int,
          u_keys: Sequence) -> DataFrame:
    """Rows of ``units`` ranked within ``groups`` by a hash of ``u_keys``, keeping the first k."""
    groups = list(groups)
    sizes = units.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    with_u = units.withColumn("_u", uniform01(seed, *u_keys))
    # One row per group: broadcast, so the group key never funnels a group's units into one task.
    sized = with_u.join(F.broadcast(sizes), groups)
    cand = sized.where(F.col("_u") < F.lit(_threshold(k)) / F.col("_n"))
    got = cand.groupBy(*groups).agg(F.count(F.lit(1)).alias("_got"))
    short = (sizes.join(got, groups, "left")
             .where(F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.lit(k), F.col("_n"))).select(*groups))
    pool = (cand.join(F.broadcast(short), groups, "left_anti")
            .unionByName(sized.join(F.broadcast(short), groups, "left_semi")))
    order = Window.partitionBy(*groups).orderBy("_u", *key)
    return pool.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)


def exact_sample(units: DataFrame, k: int, seed: int, by: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Exactly ``min(k, rows)`` distinct rows per group, all columns unchanged."""
    cols = units.columns
    return _draw(units, by, key, k, seed, list(key)).select(*cols)


# Hash blocks used to number units within a group; the offset table holds groups x blocks rows.
INDEX_BLOCKS = 1024


def dense_index(units: DataFrame, groups: Sequence[str], key: Sequence[str],
                blocks: int = INDEX_BLOCKS) -> DataFrame:
    """Add ``_idx``, a position 0..n-1 of each row within its group, ordered by block and key.

    Rows are split into hash blocks of the key; rows are numbered inside their
    block and shifted by the sizes of the group's earlier blocks, so no group is
    numbered in one task.  The key must be unique within a group.
    """
    groups = list(groups)
    df = units.withColumn("_blk", F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(int(blocks))))
    counts = df.groupBy(*groups, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_blk", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    inside = F.row_number().over(Window.partitionBy(*groups, "_blk").orderBy(*key)) - 1
    # groups x blocks rows: a broadcast with a fixed size bound.
    return (df.withColumn("_in", inside).join(F.broadcast(offsets), [*groups, "_blk"])
            .withColumn("_idx", (F.col("_off") + F.col("_in")).cast("long")).drop("_blk", "_in", "_off"))


def _draws_needed(n: Column, k: Column) -> Column:
    """Uniform draws from n positions that give k distinct ones, with six standard deviations of margin.

    The number of draws until k distinct positions is a sum of geometric
    variables: mean n ln(n / (n - k)), variance n (1/(1-a) - 1 + ln(1-a)) with a = k / n.
    """
    a = k / n
    mean = n * F.log(n / (n - k))
    var = n * (F.lit(1.0) / (F.lit(1.0) - a) - F.lit(1.0) + F.log(F.lit(1.0) - a))
    return F.ceil(mean + F.lit(6.0) * F.sqrt(F.greatest(var, F.lit(0.0))) + F.lit(10.0)).cast("int")


def replicate_samples(units: DataFrame, arm: str, value: str, arms: Sequence, key: Sequence[str], k: int = 500,
                      reps: int = 10000, seed: int = 0) -> DataFrame:
    """``reps`` independent samples of ``min(k, n)`` units without replacement from each of two arms.

    Returns ``arm, replicate, *key, _x`` (the value as a double), one row per sampled unit.
    Units are numbered 0..n-1 within their arm.  Each (arm, replicate) draws
    hashed positions until, with six-sigma margin, k of them are distinct; the
    first k distinct positions in draw order are a uniform k-subset.  The work
    is about ``reps x k`` draws plus one pass over the units, whatever the arm
    size.  Each (arm, replicate) is one row holding its draws as an array, so
    de-duplication needs no shuffle or sort; only the sampled positions are
    joined back to the units.  A replicate left short (a six-sigma event) or an
    arm with at most k units is ranked in full, so every sample has exactly
    ``min(k, n)`` units.
    """
    a, b = arms
    spark = units.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = (units.where(F.col(arm).isin(a, b) & F.col(value).isNotNull())
            .select(arm, *key, F.col(value).cast("double").alias("_x")))
    # The numbered units feed the sizes, the samples and the full ranking.  Stored once, their size is
    # known to Spark, which sends them to the drawn positions if they are small and shuffles them if not.
    indexed = stored(dense_index(base, [arm], key), "numbered-units")
    checkpoint_root(spark)
    # One row per arm.
    sizes = indexed.groupBy(arm).agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.least(F.lit(k), F.col("_n")))
    n, kk = F.col("_n").cast("double"), F.col("_k").cast("double")
    plan = sizes.withColumn("_m", F.when(F.col("_k") < F.col("_n"), _draws_needed(n, kk)).otherwise(F.lit(0)))
    pairs = plan.select(arm, "_n", "_k", "_m", F.explode(F.sequence(F.lit(1), F.lit(int(reps)))).alias("replicate"))
    # Draw positions per (arm, replicate) as one array; array_distinct keeps first occurrences in order.
    h = lambda i: F.pmod(F.xxhash64(F.lit(int(seed)), F.col(arm), F.col("replicate"), i), F.col("_n"))
    distinct = F.array_distinct(F.transform(F.sequence(F.lit(1), F.col("_m")), h))
    # At most reps x k positions per arm, whatever the data size: stored once, read by both paths below.
    arrays = (pairs.where(F.col("_m") > 0).repartition(parts, arm, "replicate")
              .select(arm, "replicate", F.slice(distinct, 1, F.col("_k")).alias("_d"),
                      (F.size(distinct) < F.col("_k")).alias("_short"))
              .checkpoint(eager=True))
    picked = arrays.where(~F.col("_short")).select(arm, "replicate", F.explode("_d").alias("_idx"))
    short = (arrays.where(F.col("_short")).select(arm, "replicate")
             .unionByName(pairs.where(F.col("_m") == 0).select(arm, "replicate")))
    drawn = picked.join(indexed, [arm, "_idx"]).select(arm, "replicate", *key, "_x")
    # Short replicates: rank all of the arm's units by a hash of (replicate, key); at most arms x reps pairs.
    full = (indexed.drop("_idx").join(F.broadcast(short), arm)
            .withColumn("_u", uniform01(seed, F.col("replicate"), *key))
            .withColumn("_rank", F.row_number().over(Window.partitionBy(arm, "replicate").orderBy("_u", *key)))
            .where(F.col("_rank") <= F.lit(int(k))).select(arm, "replicate", *key, "_x"))
    return drawn.unionByName(full)


def aa_test(units: DataFrame, arm: str, value: str, arms: Sequence, key: Sequence[str], k: int = 500,
            reps: int = 10000, seed: int = 0) -> DataFrame:
    """Welch p-value of each of ``reps`` independent k-unit subsamples per arm (see :func:`replicate_samples`)."""
    a, b = arms
    sample = replicate_samples(units, arm, value, arms, key, k, reps, seed)
    stats = sample.groupBy("replicate").agg(
        F.count(F.when(F.col(arm) == F.lit(a), F.col("_x"))).alias("_na"),
        F.count(F.when(F.col(arm) == F.lit(b), F.col("_x"))).alias("_nb"),
        F.avg(F.when(F.col(arm) == F.lit(a), F.col("_x"))).alias("_ma"),
        F.avg(F.when(F.col(arm) == F.lit(b), F.col("_x"))).alias("_mb"),
        F.var_samp(F.when(F.col(arm) == F.lit(a), F.col("_x"))).alias("_va"),
        F.var_samp(F.when(F.col(arm) == F.lit(b), F.col("_x"))).alias("_vb"))
    w = welch_columns("_na", "_ma", "_va", "_nb", "_mb", "_vb")
    return stats.select(F.col("replicate").cast("int"), F.col("_na").cast("long").alias(f"n_{a}"),
                        F.col("_nb").cast("long").alias(f"n_{b}"), w["p_value"].alias("p_value"))


def aa_false_positive_rate(p_values: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Replicates, those with ``p < alpha`` and their percentage; the splitter is ok at or below alpha."""
    s = p_values.agg(F.count(F.lit(1)).alias("reps"), F.count_if(F.col("p_value") < alpha).alias("false_positives"))
    fpr = round_half_even(F.lit(100.0) * F.try_divide(F.col("false_positives").cast("double"),
                                                      F.col("reps").cast("double")), 4)
    return s.select(F.col("reps").cast("long"), F.col("false_positives").cast("long"), fpr.alias("fpr_pct")
                    ).withColumn("splitter_ok", F.col("fpr_pct") <= F.lit(100.0 * alpha))
