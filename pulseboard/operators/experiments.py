"""Experiment analysis: unit tables, arm summaries and two-sample tests.

Every test reduces units to per-arm sufficient statistics in one grouped
aggregation (optionally per ``by`` group, e.g. per experiment and metric), so
the units are never collected.  The rank test works on per-value counts with
cumulative sums split into ordered blocks (see ``functions.quantiles``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.numeric import safe_div
from pulseboard.functions.quantiles import cumulative_before
from pulseboard.functions.stats import (normal_quantile, normal_two_sided_p, normal_upper_p,
                                        welch_columns)
from pulseboard.functions.hashing import stable_bucket
from pulseboard.operators.common import action_kind, as_date, day_range

Z95 = 1.959964  # two-sided 95% standard normal quantile, as the interval formulas use it


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def unit_metrics(feed: DataFrame, start=None, end=None, arms: Sequence[int] = (0, 1, 2, 3),
                 arm: str = "exp_group") -> DataFrame:
    """Likes, views and CTR per (arm, user) over the inclusive UTC dates ``[start, end]``.

    Without ``start`` and ``end`` the whole log is used.
    """
    kind = action_kind()
    rows = feed.where(F.col(arm).isin(*arms) & F.col("user_id").isNotNull())
    if start is not None and end is not None:
        rows = rows.where(day_range("time", as_date(start), as_date(end)))
    return (rows.groupBy(arm, "user_id")
            .agg(F.count_if(kind == "like").alias("likes"), F.count_if(kind == "view").alias("views"))
            .select(arm, "user_id", F.col("likes").cast("long"), F.col("views").cast("long"),
                    safe_div("likes", "views").alias("ctr")))


def arm_stats(units: DataFrame, arm: str, value, control, treatment, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean and sample variance of ``value`` per arm, as one row per ``by`` group."""
    v = _c(value).cast("double")
    is_c, is_t = F.col(arm) == F.lit(control), F.col(arm) == F.lit(treatment)
    return units.where(F.col(arm).isin(control, treatment) & v.isNotNull()).groupBy(*by).agg(
        F.count(F.when(is_c, v)).alias("n_control"), F.count(F.when(is_t, v)).alias("n_treatment"),
        F.avg(F.when(is_c, v)).alias("mean_control"), F.avg(F.when(is_t, v)).alias("mean_treatment"),
        F.var_samp(F.when(is_c, v)).alias("var_control"), F.var_samp(F.when(is_t, v)).alias("var_treatment"))


def welch_from_stats(stats: DataFrame, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Welch test columns from :func:`arm_stats` output."""
    w = welch_columns("n_control", "mean_control", "var_control", "n_treatment", "mean_treatment",
                      "var_treatment")
    return stats.select(*by, F.col("n_control").cast("long"), F.col("n_treatment").cast("long"),
                        "mean_control", "mean_treatment", "var_control", "var_treatment",
                        w["t"].alias("t"), w["df"].alias("df"), w["p_value"].alias("p_value")
                        ).withColumn("significant", F.col("p_value") < alpha)


def welch_t_test(units: DataFrame, arm: str, value, control, treatment, by: Sequence[str] = (),
                 alpha: float = 0.05) -> DataFrame:
    """Two-sided Welch test, control minus treatment; one row per ``by`` group."""
    out = welch_from_stats(arm_stats(units, arm, value, control, treatment, by), by, alpha)
    return out.select(*by, "n_control", "n_treatment", "mean_control", "mean_treatment", "t", "df",
                      "p_value", "significant")


def rank_counts(units: DataFrame, arm: str, value, control, treatment, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct value: control and treatment counts and the counts of smaller values."""
    v = _c(value)
    rows = units.where(F.col(arm).isin(control, treatment) & v.isNotNull())
    counts = rows.groupBy(*by, v.alias("_v")).agg(
        F.count_if(F.col(arm) == F.lit(control)).alias("_c"),
        F.count_if(F.col(arm) == F.lit(treatment)).alias("_t"))
    return cumulative_before(counts, by, "_v", ["_c", "_t"])


def mann_whitney(units: DataFrame, arm: str, value, control, treatment, by: Sequence[str] = (),
                 alpha: float = 0.05) -> DataFrame:
    """Two-sided Mann-Whitney U test with tie and continuity corrections (normal approximation).

    ``u`` counts (control, treatment) pairs with the control value greater,
    plus half the ties; ``p_superiority`` is the strict share of such pairs.
    """
    cum = rank_counts(units, arm, value, control, treatment, by)
    c, t, tb = F.col("_c").cast("double"), F.col("_t").cast("double"), F.col("_t_before").cast("double")
    k = c + t
    agg = cum.groupBy(*by).agg(
        F.sum("_c").alias("n_control"), F.sum("_t").alias("n_treatment"),
        F.sum(c * (tb + t / 2.0)).alias("u"), F.sum(k * k * k - k).alias("_ties"),
        F.sum(c * tb).alias("_greater"))
    nc, nt = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    n = nc + nt
    sigma = F.sqrt(nc * nt / 12.0 * (n + 1.0 - F.col("_ties") / (n * (n - 1.0))))
    valid = (nc > 0) & (nt > 0) & (sigma > 0)
    z = F.when(valid, (F.abs(F.col("u") - nc * nt / 2.0) - 0.5) / sigma)
    return agg.select(
        *by, F.coalesce(F.col("n_control"), F.lit(0)).cast("long").alias("n_control"),
        F.coalesce(F.col("n_treatment"), F.lit(0)).cast("long").alias("n_treatment"),
        F.col("u").cast("double").alias("u"), z.alias("z"), normal_upper_p(z).alias("p_value"),
        F.when((nc > 0) & (nt > 0), F.col("_greater") / (nc * nt)).alias("p_superiority")
    ).withColumn("significant", F.col("p_value") < alpha)


def probability_of_superiority(units: DataFrame, arm: str, value, control, treatment,
                               by: Sequence[str] = ()) -> DataFrame:
    """Exact share of all (control, treatment) pairs where the control value is greater."""
    mw = mann_whitney(units, arm, value, control, treatment, by)
    return mw.select(*by, "n_control", "n_treatment", "p_superiority")


def proportion_test(units: DataFrame, arm: str, flags: Sequence[str], control, treatment) -> DataFrame:
    """Pooled two-sided z-test per Boolean flag, with shifted and two-sample 95% intervals."""
    parts = []
    for flag in flags:
        f = F.col(flag).cast("int")
        is_c, is_t = F.col(arm) == F.lit(control), F.col(arm) == F.lit(treatment)
        s = units.where(F.col(arm).isin(control, treatment) & F.col(flag).isNotNull()).agg(
            F.count(F.when(is_c, f)).alias("n_control"), F.count(F.when(is_t, f)).alias("n_treatment"),
            F.sum(F.when(is_c, f)).alias("_x_c"), F.sum(F.when(is_t, f)).alias("_x_t"))
        parts.append(s.select(F.lit(flag).alias("flag"), "*"))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    nc, nt = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    rc, rt = F.try_divide(F.col("_x_c").cast("double"), nc), F.try_divide(F.col("_x_t").cast("double"), nt)
    df = df.select("flag", F.col("n_control").cast("long"), F.col("n_treatment").cast("long"),
                   rc.alias("rate_control"), rt.alias("rate_treatment"),
                   F.try_divide((F.col("_x_c") + F.col("_x_t")).cast("double"), nc + nt).alias("_r"), nc.alias("_nc"),
                   nt.alias("_nt"))
    r, rc, rt = F.col("_r"), F.col("rate_control"), F.col("rate_treatment")
    se = F.sqrt(r * (1 - r) * (1 / F.col("_nc") + 1 / F.col("_nt")))
    z = F.when(se > 0, (rc - rt) / se)
    half_t = F.lit(Z95) * F.sqrt(rt * (1 - rt) / F.col("_nt"))
    half_d = F.lit(Z95) * F.sqrt(rt * (1 - rt) / F.col("_nt") + rc * (1 - rc) / F.col("_nc"))
    return df.select(
        "flag", "n_control", "n_treatment", "rate_control", "rate_treatment", z.alias("z"),
        normal_two_sided_p(z).alias("p_value"),
        (100 * (rt - half_t - rc)).alias("shifted_ci_low"), (100 * (rt + half_t - rc)).alias("shifted_ci_high"),
        (100 * ((rt - rc) - half_d)).alias("diff_ci_low"), (100 * ((rt - rc) + half_d)).alias("diff_ci_high"))


def arm_summary(units: DataFrame, arm: str, control, treatment, metrics: Sequence[str],
                user: str) -> DataFrame:
    """Rows, distinct users, total, mean and sample variance per (metric, arm), plus a difference row."""
    long = (units.where(F.col(arm).isin(control, treatment))
            .select(F.col(arm).cast("string").alias("arm"), user,
                    *[F.col(m).cast("int").cast("double").alias(m) if dict(units.dtypes)[m] == "boolean"
                      else F.col(m).cast("double").alias(m) for m in metrics])
            .unpivot(ids=["arm", user], values=list(metrics), variableColumnName="metric",
                     valueColumnName="value")
            .where(F.col("value").isNotNull()))
    per = long.groupBy("metric", "arm").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(user).alias("users"),
        F.sum("value").alias("total"), F.avg("value").alias("mean"), F.var_samp("value").alias("var_samp"))
    per = per.select("metric", "arm", F.col("rows").cast("long"), F.col("users").cast("long"), "total",
                     "mean", "var_samp", F.lit(None).cast("double").alias("ratio"))
    diff = per.groupBy("metric").agg(
        F.max(F.when(F.col("arm") == str(treatment), F.col("mean"))).alias("_mt"),
        F.max(F.when(F.col("arm") == str(control), F.col("mean"))).alias("_mc"))
    diff = diff.select("metric", F.lit("difference").alias("arm"), F.lit(None).cast("long").alias("rows"),
                       F.lit(None).cast("long").alias("users"), F.lit(None).cast("double").alias("total"),
                       (F.col("_mt") - F.col("_mc")).alias("mean"), F.lit(None).cast("double").alias("var_samp"),
                       F.try_divide(F.col("_mt"), F.col("_mc")).alias("ratio"))
    return per.unionByName(diff)


def conversion_summary(rows: DataFrame, arm: str, revenue: str) -> DataFrame:
    """Per arm: rows, payers (revenue != 0), conversion, mean revenue over rows and over payers."""
    r = F.col(revenue)
    payer = r != 0
    return (rows.where(r.isNotNull()).groupBy(F.col(arm).alias("arm"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(payer).alias("payers"),
                 F.avg(r).alias("arpu"), F.avg(F.when(payer, r)).alias("arppu"), F.sum(r).alias("revenue"))
            .select("arm", F.col("rows").cast("long"), F.col("payers").cast("long"),
                    safe_div("payers", "rows").alias("conversion"), "arpu", "arppu", "revenue"))


def smoothed_ratio(units: DataFrame, num: str = "likes", den: str = "views", alpha: float = 5.0,
                   arm: str = "exp_group") -> DataFrame:
    """``(num + alpha * G) / (den + alpha)`` with G the ratio of sums of the unit's own arm."""
    g = units.groupBy(arm).agg(F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double")).alias("group_ctr"))
    # One row per arm: broadcast, so the arm key never funnels an arm's units into one task.
    return (units.join(F.broadcast(g), arm, "left")
            .select(arm, "user_id", num, den, "group_ctr",
                    ((F.col(num) + F.lit(alpha) * F.col("group_ctr")) / (F.col(den) + F.lit(alpha)))
                    .alias("smoothed_ctr")))


def linearized_ratio(units: DataFrame, control, treatment, num: str = "likes", den: str = "views",
                     arm: str = "exp_group") -> DataFrame:
    """``num - G * den`` with G the control arm's ratio of sums, and the Welch test over it."""
    g = (units.where(F.col(arm) == F.lit(control))
         .agg(F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double")).alias("_g")))
    lin = (units.where(F.col(arm).isin(control, treatment)).crossJoin(F.broadcast(g))
           .select(arm, "user_id", (F.col(num) - F.col("_g") * F.col(den)).alias("linearized")))
    test = welch_t_test(lin, arm, "linearized", control, treatment).select("t", "p_value")
    return lin.crossJoin(F.broadcast(test)).select(arm, "user_id", "linearized", "t", "p_value")


def bucketed_ratio(units: DataFrame, buckets: int = 50, num: str = "likes", den: str = "views",
                   arm: str = "exp_group", user: str = "user_id") -> DataFrame:
    """Ratio of sums per stable user bucket and arm; bucket sums add up to the arm totals."""
    return (units.groupBy(arm, stable_bucket(user, buckets).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("users"), F.sum(num).alias(num), F.sum(den).alias(den))
            .select(arm, "bucket", F.col("users").cast("long"), F.col(num).cast("long"),
                    F.col(den).cast("long"), safe_div(num, den).alias("bucket_ctr")))


def log_metric_test(units: DataFrame, arm: str, value: str, control, treatment) -> DataFrame:
    """Summary and Welch test of ``ln(1 + value)`` per arm; effect is treatment minus control."""
    x = F.log1p(F.col(value).cast("double"))
    stats = arm_stats(units, arm, x, control, treatment)
    w = welch_columns("n_control", "mean_control", "var_control", "n_treatment", "mean_treatment",
                      "var_treatment")
    stats = stats.select("*", w["t"].alias("t"), w["p_value"].alias("p_value"),
                         (F.col("mean_treatment") - F.col("mean_control")).alias("effect"))
    rows = [stats.select(F.lit(str(control)).alias("arm"), F.col("n_control").cast("long").alias("n"),
                         F.col("mean_control").alias("mean"), F.col("var_control").alias("var_samp"),
                         "effect", "t", "p_value"),
            stats.select(F.lit(str(treatment)).alias("arm"), F.col("n_treatment").cast("long").alias("n"),
                         F.col("mean_treatment").alias("mean"), F.col("var_treatment").alias("var_samp"),
                         "effect", "t", "p_value")]
    return rows[0].unionByName(rows[1])


def mde_columns(n_c, n_t, var_c=None, var_t=None, alpha: float = 0.05, power: float = 0.8) -> dict:
    """Minimum detectable standardized effect for the arm sizes, and in metric units."""
    factor = normal_quantile(1 - alpha / 2) + normal_quantile(power)
    nc, nt = _c(n_c).cast("double"), _c(n_t).cast("double")
    d = F.when((nc > 0) & (nt > 0), F.lit(factor) * F.sqrt(1 / nc + 1 / nt))
    out = {"effect_size_d": d}
    if var_c is not None:
        pooled = F.sqrt(F.try_divide((nc - 1) * _c(var_c) + (nt - 1) * _c(var_t), nc + nt - 2))
        out["pooled_sd"] = pooled
        out["mde"] = d * pooled
    return out


def minimum_detectable_effect(units: DataFrame, arm: str, value: str, control, treatment,
                              alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Smallest standardized effect detectable with the observed arm sizes (large-sample form)."""
    v = F.col(value).cast("double")
    is_c, is_t = F.col(arm) == F.lit(control), F.col(arm) == F.lit(treatment)
    s = units.where(F.col(arm).isin(control, treatment)).agg(
        F.count_if(is_c).alias("n_control"), F.count_if(is_t).alias("n_treatment"),
        F.var_samp(F.when(is_c, v)).alias("_vc"), F.var_samp(F.when(is_t, v)).alias("_vt"))
    m = mde_columns("n_control", "n_treatment", "_vc", "_vt", alpha, power)
    return s.select(F.col("n_control").cast("long"), F.col("n_treatment").cast("long"),
                    m["effect_size_d"].alias("effect_size_d"), m["pooled_sd"].alias("pooled_sd"),
                    m["mde"].alias("mde"))


def split_check(rows: DataFrame, user: str, arm: str, control, treatment, alpha: float = 0.05) -> DataFrame:
    """Users seen in both arms, and whether the users of one arm only are split equally; one row.

    Null users and rows of other arms are ignored, and repeated rows change nothing.  Shares and the
    p-value are null where there are no users to divide by.
    """
    is_c, is_t = F.col(arm) == F.lit(control), F.col(arm) == F.lit(treatment)
    users = rows.where((is_c | is_t) & F.col(user).isNotNull()).groupBy(user).agg(
        F.bool_or(is_c).alias("_c"), F.bool_or(is_t).alias("_t"))
    counts = users.agg(F.count_if("_c").alias("control_users"), F.count_if("_t").alias("treatment_users"),
                       F.count_if(F.col("_c") & F.col("_t")).alias("both_users"), F.count(F.lit(1)).alias("_users"))
    one_arm = F.col("_users") - F.col("both_users")
    z = F.try_divide((F.col("control_users") - F.col("treatment_users")).cast("double"), F.sqrt(one_arm.cast("double")))
    return counts.select(
        *[F.col(c).cast("long").alias(c) for c in ("control_users", "treatment_users", "both_users")],
        F.try_divide(F.lit(100.0) * F.col("both_users"), F.col("_users").cast("double")).alias("both_pct"),
        F.when(z.isNotNull(), normal_two_sided_p(z)).alias("split_p")).withColumn("balanced", F.col("split_p") >= alpha)


def normality_test(df: DataFrame, value: str, by: str, alpha: float = 0.05) -> DataFrame:
    """D'Agostino-Pearson K^2 test per group from population skewness and kurtosis."""
    x = F.col(value).cast("double")
    s = df.where(x.isNotNull()).groupBy(F.col(by).alias("arm")).agg(
        F.count(F.lit(1)).alias("n"), F.skewness(x).alias("_g"), F.kurtosis(x).alias("_k"),
        F.var_pop(x).alias("_var"))
    n = F.col("n").cast("double")
    g, b = F.col("_g"), F.col("_k") + 3.0
    y = g * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (beta2 - 1)) - 1
    z1 = F.asinh(y * F.sqrt((w2 - 1) / 2)) / F.sqrt(F.log(w2) / 2)
    mean_b = 3 * (n - 1) / (n + 1)
    var_b = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    xk = (b - mean_b) / F.sqrt(var_b)
    sb = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + (8 / sb) * (2 / sb + F.sqrt(1 + 4 / (sb * sb)))
    denom = 1 + xk * F.sqrt(2 / (a - 4))
    ratio = (1 - 2 / a) / F.abs(denom)
    cube = F.signum(denom) * F.pow(ratio, F.lit(1.0 / 3.0))
    z2 = (1 - 2 / (9 * a) - cube) / F.sqrt(2 / (9 * a))
    valid = (n >= 8) & (F.col("_var") > 0)
    k2 = F.when(valid, z1 * z1 + z2 * z2)
    return s.select("arm", F.col("n").cast("long"), F.when(valid, g).alias("skewness"),
                    F.when(valid, b).alias("kurtosis"), k2.alias("k2"),
                    F.exp(-k2 / 2).alias("p_value")).withColumn("normal", F.col("p_value") >= alpha)



# Reference SQL (DuckDB); {lo} and {hi} are ISO dates.
UNIT_METRICS_SQL = """
SELECT exp_group, user_id,
       CAST(count(*) FILTER (WHERE lower(trim(action)) = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE lower(trim(action)) = 'view') AS BIGINT) AS views,
       count(*) FILTER (WHERE lower(trim(action)) = 'like')
         / nullif(count(*) FILTER (WHERE lower(trim(action)) = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}' AND exp_group IN ({arms}) AND user_id IS NOT NULL
GROUP BY exp_group, user_id
"""

SMOOTHED_RATIO_SQL = f"""
WITH u AS ({UNIT_METRICS_SQL}),
g AS (SELECT exp_group, sum(likes) / nullif(sum(views), 0) AS group_ctr FROM u GROUP BY exp_group)
SELECT exp_group, user_id, likes, views, group_ctr, (likes + 5 * group_ctr) / (views + 5) AS smoothed_ctr
FROM u JOIN g USING (exp_group)
"""

CONVERSION_SUMMARY_SQL = """
SELECT VARIANT_NAME AS arm, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE REVENUE <> 0) AS BIGINT) AS payers,
       count(*) FILTER (WHERE REVENUE <> 0) / count(*) AS conversion,
       avg(REVENUE) AS arpu, avg(REVENUE) FILTER (WHERE REVENUE <> 0) AS arppu, sum(REVENUE) AS revenue
FROM revenue_rows WHERE REVENUE IS NOT NULL GROUP BY VARIANT_NAME
"""

ARM_SUMMARY_SQL = """
WITH l AS (
  SELECT version AS arm, userid, 'sum_gamerounds' AS metric, CAST(sum_gamerounds AS DOUBLE) AS value FROM game_players
  UNION ALL SELECT version, userid, 'retention_1', CAST(CAST(retention_1 AS INTEGER) AS DOUBLE) FROM game_players
  UNION ALL SELECT version, userid, 'retention_7', CAST(CAST(retention_7 AS INTEGER) AS DOUBLE) FROM game_players),
p AS (
  SELECT metric, arm, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT userid) AS BIGINT) AS users,
         sum(value) AS total, avg(value) AS mean, var_samp(value) AS var_samp, CAST(NULL AS DOUBLE) AS ratio
  FROM l WHERE arm IN ('gate_30', 'gate_40') AND value IS NOT NULL GROUP BY metric, arm)
SELECT * FROM p
UNION ALL
SELECT metric, 'difference', NULL, NULL, NULL,
       max(mean) FILTER (WHERE arm = 'gate_40') - max(mean) FILTER (WHERE arm = 'gate_30'), NULL,
       max(mean) FILTER (WHERE arm = 'gate_40') / nullif(max(mean) FILTER (WHERE arm = 'gate_30'), 0)
FROM p GROUP BY metric
"""
