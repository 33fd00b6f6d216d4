"""Distribution profiles: exact descriptive statistics, histograms, densities and tails.

Quantiles are exact and interpolated (NumPy's default) but never gather a
group's values into one task: they are read off cumulative per-value counts
(``functions.quantiles``).  Densities are computed from per-value counts joined
to a small evaluation grid, so cost grows with distinct values, not rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.groups import join_groups
from pulseboard.functions.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def describe_exact(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                   range_only: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per (group, column).

    Columns in ``range_only`` (e.g. timestamps) get count, min and max only,
    as epoch seconds.  NULL group keys form their own group.
    """
    by = list(by)
    parts = []
    if cols:
        # One (group, column, value) row per value: a single aggregate and a single quantile pass
        # serve every column instead of one scan of the table per column.
        long = (df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
                .unpivot(ids=by, values=list(cols), variableColumnName="column", valueColumnName="_v")
                .where(F.col("_v").isNotNull()))
        keys = [*by, "column"]
        x = F.col("_v")
        basic = long.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"), F.max(x).alias("max"))
        q = exact_quantiles(long, "_v", QUARTILES, keys, ["q25", "median", "q75"])
        joined = basic.join(q, [basic[k].eqNullSafe(q[k]) for k in keys], "left")
        parts.append(joined.select(*[basic[k] for k in keys], F.col("count").cast("long"), "mean", "stddev",
                                   "min", "q25", "median", "q75", "max"))
    for c in range_only:
        x = F.unix_micros(F.col(c)).cast("double") / 1e6
        r = df.where(F.col(c).isNotNull()).groupBy(*by).agg(
            F.count(F.lit(1)).alias("count"), F.min(x).alias("min"), F.max(x).alias("max"))
        nul = F.lit(None).cast("double")
        parts.append(r.select(*by, F.lit(c).alias("column"), F.col("count").cast("long"),
                              nul.alias("mean"), nul.alias("stddev"), "min", nul.alias("q25"),
                              nul.alias("median"), nul.alias("q75"), "max"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def histogram(df: DataFrame, value: str, by: Sequence[str] = (), bins: int | None = 20,
              width: float | None = None) -> DataFrame:
    """Counts per equal-width bin of ``value`` per group; every bin is listed, empty ones with 0.

    Give ``bins`` for a fixed count, ``width`` for a fixed width, or
    ``bins=None, width=None`` for the automatic width (the smaller of the
    Sturges and Freedman-Diaconis widths, Sturges when the IQR is 0).  The
    maximum falls in the last bin; if min = max one bin holds every value.
    """
    by = list(by)
    x = F.col(value).cast("double")
    vals = df.where(x.isNotNull()).select(*by, x.alias("_x"))
    stats = vals.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"),
                                  F.count(F.lit(1)).alias("_n"))
    span = F.col("_hi") - F.col("_lo")
    if width is not None:
        k = F.greatest(F.lit(1), F.ceil(span / F.lit(float(width)))).cast("int")
        w = F.lit(float(width))
    elif bins is not None:
        k = F.lit(int(bins))
        w = span / F.lit(float(bins))
    else:
        q = exact_quantiles(vals, "_x", [0.25, 0.75], by, ["_q1", "_q3"])
        stats = join_groups(stats, q, by, "left")
        sturges = span / (F.log2(F.col("_n").cast("double")) + 1)
        fd = 2 * (F.col("_q3") - F.col("_q1")) * F.pow(F.col("_n").cast("double"), F.lit(-1.0 / 3.0))
        w = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
        k = F.greatest(F.lit(1), F.ceil(span / w)).cast("int")
    stats = stats.select(*by, "_lo", "_hi", F.when(span > 0, k).otherwise(F.lit(1)).alias("_k"),
                         F.when(span > 0, w).otherwise(F.lit(0.0)).alias("_w"))
    binned = join_groups(vals, stats, by)
    b = F.when(F.col("_w") > 0, F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")) + 1, F.col("_k"))
               ).otherwise(F.lit(1)).cast("int")
    counts = binned.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("bin"))
    # Empty bins come from the grid; adding up the two keeps null groups, which a join would lose.
    out = (grid.withColumn("count", F.lit(0).cast("long")).unionByName(counts, allowMissingColumns=True)
           .groupBy(*by, "bin").agg(F.max("_lo").alias("_lo"), F.max("_w").alias("_w"), F.sum("count").alias("count")))
    return out.select(*by, "bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
                      (F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def density(df: DataFrame, value: str, by: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density per group on ``grid`` even points from min to max (Scott's bandwidth)."""
    x = F.col(value).cast("double")
    vals = df.where(x.isNotNull()).select(F.col(by).alias("arm"), x.alias("_x"))
    stats = (vals.groupBy("arm").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_sd"),
                                     F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
             .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
             .where((F.col("_n") >= 2) & (F.col("_h") > 0)))
    points = stats.select("arm", "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"),
                          "_lo", "_hi")
    points = points.withColumn("x", F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(grid - 1))
    counts = vals.groupBy("arm", "_x").agg(F.count(F.lit(1)).alias("_c"))
    # The join key is the group alone, so a shuffle join would put a group's values in one task;
    # the grid holds groups x ``grid`` rows and is broadcast.
    pairs = counts.join(F.broadcast(points.select("arm", "point", "x", "_h")), "arm")
    z = (F.col("x") - F.col("_x")) / F.col("_h")
    sums = pairs.groupBy("arm", "point").agg(F.sum(F.col("_c") * F.exp(-z * z / 2)).alias("_s"))
    return (sums.join(points.select("arm", "point", "x", "_n", "_h"), ["arm", "point"])
            .select("arm", F.col("point").cast("int"), "x",
                    (F.col("_s") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density")))


def top_values(df: DataFrame, value: str, by: str, k: int = 5) -> DataFrame:
    """The k most frequent values per group; ties go to the smaller value, NULL last.

    The rank filter lets Spark keep a per-partition top-k before the shuffle.
    """
    counts = df.groupBy(F.col(by).alias("arm"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("arm").orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("arm", F.col("rank").cast("int"), F.col("value").cast("double"), F.col("rows").cast("long")))


def tail_split(df: DataFrame, value: str, by: str, cutoff: float) -> DataFrame:
    """Rows at or below and above a cutoff per group, with the share above in percent."""
    x = F.col(value)
    return (df.groupBy(by).agg(F.count_if(x <= cutoff).alias("at_or_below"), F.count_if(x > cutoff).alias("above"))
            .select(by, F.col("at_or_below").cast("long"), F.col("above").cast("long"),
                    (F.lit(100.0) * F.try_divide(F.col("above").cast("double"),
                                                 (F.col("at_or_below") + F.col("above")).cast("double")))
                    .alias("share_above_pct")))


def impute_capped(df: DataFrame, value: str, cap: float = 100) -> DataFrame:
    """Replace values at or above ``cap`` by the median of all values below it (order independent)."""
    med = exact_quantiles(df.where(F.col(value) < cap), value, [0.5], names=["_median"])
    return (df.crossJoin(F.broadcast(med))
            .withColumn(f"{value}_imputed", F.when(F.col(value) >= cap, F.col("_median"))
                        .otherwise(F.col(value).cast("double")))
            .withColumn("capped", F.col(value) >= cap).drop("_median"))


def outcome_summary(trials: DataFrame, outcome: str = "outcome", duration: str = "rounds") -> DataFrame:
    """Trials, mean and median duration per outcome and a total row (outcome NULL)."""
    per = trials.groupBy(outcome).agg(F.count(F.lit(1)).alias("trials"), F.avg(duration).alias("mean_rounds"))
    tot = trials.agg(F.count(F.lit(1)).alias("trials"), F.avg(duration).alias("mean_rounds")) \
        .select(F.lit(None).cast(trials.schema[outcome].dataType).alias(outcome), "*")
    med = exact_quantiles(trials, duration, [0.5], [outcome], ["median_rounds"])
    med_all = exact_quantiles(trials, duration, [0.5], names=["median_rounds"]) \
        .select(F.lit(None).cast(trials.schema[outcome].dataType).alias(outcome), "median_rounds")
    a = per.join(med, outcome, "left")
    b = tot.crossJoin(med_all.drop(outcome))
    return (a.unionByName(b)
            .select(outcome, F.col("trials").cast("long"), F.col("mean_rounds").cast("double"), "median_rounds"))


# Reference SQL (DuckDB).
DESCRIBE_EXACT_SQL = """
WITH l AS (
  SELECT country, 'quantity' AS "column", CAST(quantity AS DOUBLE) AS x FROM retail_lines
  UNION ALL SELECT country, 'price', CAST(price AS DOUBLE) FROM retail_lines)
SELECT country, "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l WHERE x IS NOT NULL GROUP BY country, "column"
UNION ALL
SELECT country, 'invoice_date', CAST(count(invoice_date) AS BIGINT), NULL, NULL,
       min(epoch_us(invoice_date)) / 1e6, NULL, NULL, NULL, max(epoch_us(invoice_date)) / 1e6
FROM retail_lines WHERE invoice_date IS NOT NULL GROUP BY country
"""

HISTOGRAM_SQL = """
WITH s AS (SELECT outcome, min(rounds)::DOUBLE AS lo, max(rounds)::DOUBLE AS hi FROM card_trials
           WHERE rounds IS NOT NULL GROUP BY outcome),
g AS (SELECT outcome, lo, CASE WHEN hi > lo THEN (hi - lo) / {bins} ELSE 0 END AS w,
             CASE WHEN hi > lo THEN {bins} ELSE 1 END AS k FROM s),
b AS (SELECT t.outcome,
             CASE WHEN g.w > 0 THEN least(floor((t.rounds - g.lo) / g.w) + 1, g.k) ELSE 1 END AS bin
      FROM card_trials t JOIN g USING (outcome) WHERE t.rounds IS NOT NULL),
c AS (SELECT outcome, bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT outcome, lo, w, unnest(range(1, k + 1)) AS bin FROM g)
SELECT grid.outcome, CAST(grid.bin AS INTEGER) AS bin, lo + (grid.bin - 1) * w AS lo, lo + grid.bin * w AS hi,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM grid LEFT JOIN c ON c.outcome = grid.outcome AND c.bin = grid.bin
"""

TOP_VALUES_SQL = """
WITH c AS (SELECT VARIANT_NAME AS arm, REVENUE AS value, count(*) AS rows FROM revenue_rows GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY arm ORDER BY rows DESC, value ASC NULLS LAST) AS rank FROM c)
SELECT arm, CAST(rank AS INTEGER) AS rank, value, CAST(rows AS BIGINT) AS rows FROM r WHERE rank <= {k}
"""

TAIL_SPLIT_SQL = """
SELECT outcome, CAST(count(*) FILTER (WHERE rounds <= {cutoff}) AS BIGINT) AS at_or_below,
       CAST(count(*) FILTER (WHERE rounds > {cutoff}) AS BIGINT) AS above,
       100.0 * count(*) FILTER (WHERE rounds > {cutoff}) / nullif(count(rounds), 0) AS share_above_pct
FROM card_trials GROUP BY outcome
"""

IMPUTE_CAPPED_SQL = """
WITH m AS (SELECT quantile_cont(rounds, 0.5) AS med FROM card_trials WHERE rounds < {cap})
SELECT trial_id, outcome, rounds,
       CASE WHEN rounds >= {cap} THEN m.med ELSE CAST(rounds AS DOUBLE) END AS rounds_imputed,
       rounds >= {cap} AS capped
FROM card_trials, m
"""

OUTCOME_SUMMARY_SQL = """
SELECT outcome, CAST(count(*) AS BIGINT) AS trials, avg(rounds) AS mean_rounds,
       quantile_cont(rounds, 0.5) AS median_rounds
FROM card_trials GROUP BY ROLLUP (outcome)
"""
