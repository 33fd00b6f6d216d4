"""Poisson bootstrap, quantile bins and bootstrap summaries.

In a Poisson bootstrap each unit gets an independent Poisson(1) weight per replicate.  Units of one
arm with equal values are interchangeable, and the weights of n of them add up to a Poisson(n)
variable.  So units are counted per distinct value first, and each value makes one draw per replicate:
the work grows with distinct values, not with units.  Draws are hashes of (seed, replicate, arm, value),
so they do not depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.hashing import with_poisson_sum
from pulseboard.functions.numeric import round_half_even
from pulseboard.functions.quantiles import exact_quantiles
from pulseboard.operators.experiments import normality_test
from pulseboard.session import checkpoint_root


def _replicated(units: DataFrame, groups: Sequence[str], values: Sequence[str], reps: int, seed: int) -> DataFrame:
    """One row per group, distinct values and replicate, with the summed weight ``_w`` of the units that have them."""
    keys = [*groups, *values]
    counts = units.groupBy(*keys).agg(F.count(F.lit(1)).alias("_units"))
    # A number of its own keeps few counts, which are about to be multiplied, from being merged into one task.
    parts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rep = F.explode(F.sequence(F.lit(1), F.lit(int(reps)))).alias("replicate")
    exploded = counts.repartition(parts, *keys).select("*", rep)
    return with_poisson_sum(exploded, "_w", seed, "_units", ["replicate", *keys])


_INTEGRAL = ("tinyint", "smallint", "int", "bigint", "boolean")


def _exact_type(df: DataFrame, col: str) -> str:
    """Type in which weighted sums are exact, so replicates do not depend on summation order."""
    return "bigint" if dict(df.dtypes).get(col) in _INTEGRAL else "decimal(38,12)"


def _weighted_sum(col: str, kind: str):
    return F.sum(F.col("_w").cast(kind) * F.col(col).cast(kind)).cast("double")


def bootstrap_mean(units: DataFrame, arm: str, value: str, reps: int = 2000, seed: int = 0,
                   by: Sequence[str] = (), normalize: str = "units") -> DataFrame:
    """Replicates of an arm's mean: ``sum(w * x) / n`` (or ``/ sum(w)`` with ``normalize='weights'``).

    Weighted sums are taken in exact integer or decimal arithmetic and divided
    once, so the same seed gives bit-identical replicates however the units
    are partitioned.  Units without a value are left out.
    """
    kind = _exact_type(units, value)
    x = F.col(value).cast("int") if dict(units.dtypes).get(value) == "boolean" else F.col(value)
    units = units.where(x.isNotNull()).select(*by, arm, x.alias("_x"))
    groups = [*by, arm]
    sizes = units.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    # The (group, replicate) grid restores replicates that no unit reached; it holds groups x reps rows.
    grid = sizes.select(*groups, "_n", F.explode(F.sequence(F.lit(1), F.lit(int(reps)))).alias("replicate"))
    # Units with value 0 add nothing to sum(w * x), so they are drawn only if weights are summed, too.
    drawn = units.where(F.col("_x") != 0) if normalize == "units" else units
    sums = _replicated(drawn, groups, ["_x"], reps, seed).groupBy(*groups, "replicate").agg(
        _weighted_sum("_x", kind).alias("_s"), F.sum("_w").cast("double").alias("_sw"))
    if normalize == "units":
        estimate = F.try_divide(F.coalesce(F.col("_s"), F.lit(0.0)), F.col("_n").cast("double"))
    else:
        estimate = F.try_divide(F.col("_s"), F.col("_sw"))
    return (grid.join(sums, [*groups, "replicate"], "left")
            .select(*groups, F.col("replicate").cast("int"), estimate.alias("estimate")))


def bootstrap_ratio(units: DataFrame, arm: str, num: str, den: str, reps: int = 2000, seed: int = 0,
                    by: Sequence[str] = ()) -> DataFrame:
    """Replicates of an arm's ratio of sums, one weight per unit shared by both sums."""
    kn, kd = _exact_type(units, num), _exact_type(units, den)
    units = units.select(*by, arm, F.col(num).alias("_n"), F.col(den).alias("_d"))
    rep = _replicated(units, [*by, arm], ["_n", "_d"], reps, seed)
    return (rep.groupBy(*by, arm, "replicate")
            .agg(F.try_divide(_weighted_sum("_n", kn), _weighted_sum("_d", kd)).alias("estimate"))
            .select(*by, arm, F.col("replicate").cast("int"), "estimate"))


def replicate_differences(replicates: DataFrame, arm: str, control, treatment,
                          by: Sequence[str] = ()) -> DataFrame:
    """Treatment minus control estimate per replicate (and group)."""
    return replicates.groupBy(*by, "replicate").agg(
        (F.max(F.when(F.col(arm) == F.lit(treatment), F.col("estimate")))
         - F.max(F.when(F.col(arm) == F.lit(control), F.col("estimate")))).alias("diff"))


def bootstrap_difference(replicates: DataFrame, arm: str, control, treatment, level: float = 0.95,
                         by: Sequence[str] = ()) -> DataFrame:
    """Mean, population variance and percentile interval of treatment minus control.

    The replicate count is a parameter, so holding one group's differences in
    a ``percentile`` buffer is bounded.
    """
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    d = replicate_differences(replicates, arm, control, treatment, by)
    s = d.groupBy(*by).agg(
        F.count("diff").alias("reps"), F.avg("diff").alias("mean_diff"), F.var_pop("diff").alias("var_diff"),
        F.percentile("diff", F.array(F.lit(lo), F.lit(hi))).alias("_ci"))
    return s.select(*by, F.col("reps").cast("long"), "mean_diff", "var_diff",
                    F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high")
                    ).withColumn("significant", (F.col("ci_low") > 0) | (F.col("ci_high") < 0))


def bootstrap_overlap(replicates: DataFrame, arm: str, control, treatment, q: float = 0.05) -> DataFrame:
    """Control replicates' ``q`` quantile and the share of treatment replicates above it."""
    c05 = replicates.where(F.col(arm) == F.lit(control)).agg(F.percentile("estimate", q).alias("c05"))
    t = replicates.where(F.col(arm) == F.lit(treatment))
    return (t.crossJoin(F.broadcast(c05)).groupBy("c05")
            .agg(F.avg((F.col("estimate") > F.col("c05")).cast("double")).alias("overlap_share"))
            .select("c05", "overlap_share"))


def replicate_normality(replicates: DataFrame, arm: str, control, treatment) -> DataFrame:
    """Normality test of each arm's replicates and of their difference, to judge whether a t-test is allowed."""
    checkpoint_root(replicates.sparkSession)
    replicates = replicates.checkpoint(eager=True)  # arms x replicates rows, read twice
    difference = replicate_differences(replicates, arm, control, treatment)
    series = replicates.select(F.col(arm).alias("series"), "estimate").unionByName(
        difference.select(F.lit("difference").alias("series"), F.col("diff").alias("estimate")))
    return normality_test(series, "estimate", "series").withColumnRenamed("arm", "series")


def quantile_edges(units: DataFrame, arm: str, value: str, q: int = 10) -> DataFrame:
    """Interpolated quantile edges ``e0..eq`` per arm, as an array column ``edges``."""
    names = [f"e{i}" for i in range(q + 1)]
    e = exact_quantiles(units, value, [i / q for i in range(q + 1)], by=[arm], names=names)
    # One row per arm, read by every branch that bins units: computed once, stored in the shared folder.
    checkpoint_root(units.sparkSession)
    return e.select(arm, F.array(*names).alias("edges")).checkpoint(eager=True)


def assign_bins(units: DataFrame, edges: DataFrame, arm: str, value: str) -> DataFrame:
    """Add ``bin = 1 + count(inner edges < value)``: closed on the right, ties share a bin."""
    x = F.col(value).cast("double")
    inner = F.slice("edges", 2, F.size("edges") - 2)
    # One row of edges per arm: broadcast, so the arm key never funnels an arm's units into one task.
    return (units.where(x.isNotNull()).join(F.broadcast(edges), arm)
            .withColumn("bin", (F.lit(1) + F.size(F.filter(inner, lambda e: e < x))).cast("int")))


def quantile_bins(units: DataFrame, arm: str, value: str, q: int = 10) -> DataFrame:
    """Per (arm, bin 1..q): edges, units in the bin and midpoint over the arm mean (2 decimals)."""
    edges = quantile_edges(units, arm, value, q)
    binned = assign_bins(units, edges, arm, value)
    counts = binned.groupBy(arm, "bin").agg(F.count(F.lit(1)).alias("units"))
    means = units.groupBy(arm).agg(F.avg(F.col(value).cast("double")).alias("_mean"))
    grid = edges.select(arm, "edges", F.explode(F.sequence(F.lit(1), F.lit(q))).alias("bin"))
    out = grid.join(counts, [arm, "bin"], "left").join(means, arm)
    lo, hi = F.col("edges")[F.col("bin") - 1], F.col("edges")[F.col("bin")]
    return out.select(F.col(arm).alias("arm"), "bin", lo.alias("lo"), hi.alias("hi"),
                      F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
                      round_half_even(F.try_divide((lo + hi) / 2, F.col("_mean")), 2).alias("mid_ratio"))


def decile_bootstrap(units: DataFrame, arm: str, value: str, control, treatment,
                     q: int = 10, reps: int = 2000, seed: int = 0) -> DataFrame:
    """Per quantile bin (bins from each arm's own edges): bootstrap interval of treatment minus control.

    ``var_control`` and ``var_treatment`` are the population variances of each
    arm's replicate means, rounded to 3 decimals.
    """
    edges = quantile_edges(units, arm, value, q)
    binned = assign_bins(units, edges, arm, value)
    reps_df = bootstrap_mean(binned, arm, value, reps, seed, by=["bin"])
    # bins x arms x reps rows feed both summaries: computed once, stored in the shared folder.
    checkpoint_root(units.sparkSession)
    reps_df = reps_df.checkpoint(eager=True)
    diff = bootstrap_difference(reps_df, arm, control, treatment, by=["bin"])
    var = reps_df.groupBy("bin").agg(
        F.var_pop(F.when(F.col(arm) == F.lit(control), F.col("estimate"))).alias("_vc"),
        F.var_pop(F.when(F.col(arm) == F.lit(treatment), F.col("estimate"))).alias("_vt"))
    return (diff.where(F.col("ci_low").isNotNull()).join(var, "bin")
            .select("bin", "ci_low", "ci_high", round_half_even("_vc", 3).alias("var_control"),
                    round_half_even("_vt", 3).alias("var_treatment")))


# Reference SQL (DuckDB) for the decile table of the game experiment.
QUANTILE_BINS_SQL = """
WITH e AS (
  SELECT version, quantile_cont(sum_gamerounds, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS edges,
         avg(sum_gamerounds) AS mean
  FROM game_players GROUP BY version),
b AS (
  SELECT g.version, 1 + len(list_filter(e.edges[2:10], lambda x: x < g.sum_gamerounds)) AS bin
  FROM game_players g JOIN e USING (version)),
c AS (SELECT version, bin, count(*) AS units FROM b GROUP BY 1, 2),
grid AS (SELECT version, edges, mean, unnest(range(1, 11)) AS bin FROM e)
SELECT grid.version AS arm, CAST(grid.bin AS INTEGER) AS bin, edges[grid.bin] AS lo, edges[grid.bin + 1] AS hi,
       CAST(coalesce(units, 0) AS BIGINT) AS units,
       round_even(((edges[grid.bin] + edges[grid.bin + 1]) / 2 / mean) * 100, 0) / 100 AS mid_ratio
FROM grid LEFT JOIN c ON c.version = grid.version AND c.bin = grid.bin
"""
