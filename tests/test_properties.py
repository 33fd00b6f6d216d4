"""Properties that must hold on the real tables (and the odd copy with nulls and repeats)."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pulseboard.operators import bootstrap, experiments, sampling
from pulseboard.plans import standard


def test_mart_dimensions_share_totals(spark, odd):
    mart = standard.dimension_mart(spark, odd)
    sums = (mart.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in (
        "views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")]).collect())
    assert len(sums) == 3
    assert len({tuple(r[1:]) for r in sums}) == 1


def test_messages_sent_equal_received(spark, odd):
    prof = standard.message_user_activity(spark, odd)
    r = prof.agg(F.sum("messages_sent").alias("s"), F.sum("messages_received").alias("r")).first()
    nulls = (standard._messages(spark, odd).where(F.col("receiver_id").isNull()
                                                  & (F.to_date("time") == F.lit(standard.DAY))).count())
    assert r.s == r.r + nulls


def test_weekly_cohort_identity(spark, sf001):
    c4 = standard.weekly_cohort_audience(spark, sf001)
    sizes = c4.where(F.col("week_start") == F.col("cohort_week")).select("cohort_week", F.col("new_users").alias("size"))
    bad = (c4.join(sizes, "cohort_week")
           .where(F.col("week_start") > F.col("cohort_week"))
           .where(F.col("retained_users") + F.col("churn_users") != F.col("size")))
    assert bad.count() == 0


def test_weekly_flow_counts_each_user_once(spark, sf001):
    flow = standard.weekly_audience_flow(spark, sf001).orderBy("week_start").collect()
    assert flow[0].churned_users == 0
    weeks = [r.week_start for r in flow]
    assert all((b - a).days == 7 for a, b in zip(weeks, weeks[1:]))


def test_rank_statistic_sums_to_all_pairs(spark, sf001):
    game = standard._game(spark, sf001)
    a = experiments.mann_whitney(game, "version", "sum_gamerounds", "gate_30", "gate_40").first()
    b = experiments.mann_whitney(game, "version", "sum_gamerounds", "gate_40", "gate_30").first()
    assert a.u + b.u == pytest.approx(a.n_control * a.n_treatment)


def test_rank_test_against_brute_force(spark):
    rng = np.random.default_rng(7)
    c, t = rng.integers(0, 20, 300), rng.integers(0, 25, 200)
    rows = [("c", float(v)) for v in c] + [("t", float(v)) for v in t]
    df = spark.createDataFrame(rows, "arm string, x double")
    r = experiments.mann_whitney(df, "arm", "x", "c", "t").first()
    u = sum((ci > tj) + 0.5 * (ci == tj) for ci in c for tj in t)
    greater = sum(ci > tj for ci in c for tj in t)
    assert r.u == pytest.approx(u)
    assert r.p_superiority == pytest.approx(greater / (len(c) * len(t)))


def test_linearized_control_sums_to_zero(spark, sf001):
    lin = standard.linearized_ratio(spark, sf001)
    s = lin.where(F.col("exp_group") == 1).agg(F.sum("linearized").alias("s")).first().s
    assert abs(s) < 1e-6


def test_bucket_sums_equal_arm_totals(spark, odd):
    b = standard.bucketed_ratio(spark, odd).groupBy("exp_group").agg(F.sum("likes").alias("l"), F.sum("views").alias("v"))
    u = standard.unit_metrics(spark, odd).groupBy("exp_group").agg(F.sum("likes").alias("l"), F.sum("views").alias("v"))
    assert sorted(b.collect()) == sorted(u.collect())


def test_bootstrap_is_reproducible_and_partition_independent(spark, sf001):
    rows = standard._revenue(spark, sf001).withColumnRenamed("VARIANT_NAME", "arm")
    a = bootstrap.bootstrap_mean(rows, "arm", "REVENUE", 50, 11)
    b = bootstrap.bootstrap_mean(rows.repartition(5), "arm", "REVENUE", 50, 11)
    assert sorted(a.collect()) == sorted(b.collect())


def test_bootstrap_agrees_with_one_draw_per_unit(spark):
    # 6,000 units with 4 distinct values: the draws of equal units are summed, and nothing else changes.
    draw = np.random.default_rng(2)
    x, d = draw.choice([0.0, 1.0, 2.5, 40.0], 6000, p=[0.5, 0.3, 0.19, 0.01]), draw.integers(1, 4, 6000)
    units = spark.createDataFrame([("a", float(v), int(w)) for v, w in zip(x, d)], "arm string, x double, d int")
    weights = draw.poisson(1, (3000, 6000))
    for found, plain in ((bootstrap.bootstrap_mean(units, "arm", "x", 3000, 5), weights @ x / 6000),
                         (bootstrap.bootstrap_mean(units, "arm", "x", 3000, 5, normalize="weights"), weights @ x / weights.sum(1)),
                         (bootstrap.bootstrap_ratio(units, "arm", "x", "d", 3000, 5), weights @ x / (weights @ d))):
        got = np.array([r.estimate for r in found.collect()])
        assert len(got) == 3000
        spread = plain.std()
        assert np.abs(np.quantile(got, (0.025, 0.5, 0.975)) - np.quantile(plain, (0.025, 0.5, 0.975))).max() < 0.2 * spread
        assert abs(got.std() / spread - 1) < 0.08


def test_bootstrap_rows_grow_with_distinct_values(spark):
    units = spark.range(100_000).select(F.lit("a").alias("arm"), (F.col("id") % 3).alias("x"))
    rows = bootstrap._replicated(units, ["arm"], ["x"], 20, 1)
    assert rows.count() == 3 * 20


def test_bootstrap_mean_is_centred(spark, sf001):
    reps = standard.bootstrap_mean(spark, sf001, reps=400)
    stats = reps.groupBy("arm").agg(F.avg("estimate").alias("m"), F.var_pop("estimate").alias("v"))
    rev = standard._revenue(spark, sf001).groupBy(F.col("VARIANT_NAME").alias("arm")).agg(
        F.avg("REVENUE").alias("mu"), F.var_pop("REVENUE").alias("var"), F.count(F.lit(1)).alias("n"))
    for r in stats.join(rev, "arm").collect():
        se = (r.var / r.n) ** 0.5
        assert abs(r.m - r.mu) <= 3 * se / (400 ** 0.5) + 1e-9
        assert abs(r.v - r.var / r.n) <= 0.25 * r.var / r.n


def test_exact_sample_sizes_and_uniqueness(spark, odd):
    s = standard.exact_sample(spark, odd, k=500)
    per = {r.version: r["count"] for r in s.groupBy("version").count().collect()}
    sizes = {r.version: r["count"] for r in standard._game(spark, odd).groupBy("version").count().collect()}
    assert per == {v: min(500, n) for v, n in sizes.items()}
    assert s.select("userid").distinct().count() == s.count()
    again = standard.exact_sample(spark, odd, k=500)
    assert sorted(r.userid for r in s.collect()) == sorted(r.userid for r in again.collect())


def test_exact_sample_small_group_takes_all(spark):
    df = spark.createDataFrame([(i, "a" if i < 3 else "b") for i in range(40)], "id bigint, g string")
    got = {r.g: r["count"] for r in sampling.exact_sample(df, 10, 1, ["g"], ["id"]).groupBy("g").count().collect()}
    assert got == {"a": 3, "b": 10}


def test_aa_splitter_is_calibrated(spark):
    # Arms of ~5,400 users: 500-user subsamples are close to independent.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    units = standard.unit_metrics(spark, folder, arms=(0, 3))
    p = sampling.aa_test(units, "exp_group", "ctr", (0, 3), ["user_id"], k=500, reps=2000, seed=5)
    rows = p.collect()
    assert len(rows) == 2000 and all(r.n_0 == 500 and r.n_3 == 500 for r in rows)
    vals = np.array([r.p_value for r in rows])
    assert abs((vals < 0.05).mean() - 0.05) < 0.02
    hist = np.histogram(vals, bins=10, range=(0, 1))[0] / len(vals)
    assert np.all(np.abs(hist - 0.1) < 0.03)


def test_aa_samples_have_exact_sizes(spark):
    # Arm 0 has fewer units than k (every replicate takes all of them); arm 1 has 30 units, k = 6.
    rows = [(0, i, float(i)) for i in range(4)] + [(1, 100 + i, float(i % 7)) for i in range(30)]
    units = spark.createDataFrame(rows, "g int, id bigint, x double")
    p = sampling.aa_test(units, "g", "x", (0, 1), ["id"], k=6, reps=3000, seed=11).collect()
    assert len(p) == 3000 and {(r.n_0, r.n_1) for r in p} == {(4, 6)}
    # Units are numbered 0..n-1 within their arm.
    idx = sampling.dense_index(units.where("g = 1"), ["g"], ["id"])
    assert sorted(r._idx for r in idx.collect()) == list(range(30))


def test_aa_unit_inclusion_is_uniform(spark):
    units = spark.createDataFrame([(1, i, float(i)) for i in range(40)] + [(2, i, 0.0) for i in range(25)],
                                  "g int, id bigint, x double")
    sample = sampling.replicate_samples(units, "g", "x", (1, 2), ["id"], k=10, reps=4000, seed=3)
    per_rep = {(r.g, r.replicate): r.n for r in sample.groupBy("g", "replicate").agg(
        F.countDistinct("id").alias("n")).collect()}
    assert len(per_rep) == 8000 and set(per_rep.values()) == {10}
    # Every unit enters a replicate with probability 10 / n: 0.25 in arm 1, 0.4 in arm 2.
    freq = {(r.g, r.id): r["count"] / 4000 for r in sample.groupBy("g", "id").count().collect()}
    assert len(freq) == 65
    assert all(abs(f - (0.25 if g == 1 else 0.4)) < 0.03 for (g, _), f in freq.items())
    again = sampling.replicate_samples(units, "g", "x", (1, 2), ["id"], k=10, reps=4000, seed=3)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))


def test_histogram_counts_sum_to_non_null_rows(spark, odd):
    h = standard.histogram(spark, odd).groupBy("outcome").agg(F.sum("count").alias("n"))
    t = standard._trials(spark, odd).where(F.col("rounds").isNotNull()).groupBy("outcome").count()
    assert sorted((r.outcome, r.n) for r in h.collect()) == sorted((r.outcome, r["count"]) for r in t.collect())


def test_density_integrates_to_about_one(spark, sf001):
    d = standard.density(spark, sf001).toPandas()
    for arm, g in d.groupby("arm"):
        g = g.sort_values("point")
        area = np.trapezoid(g.density, g.x)
        assert 0.5 < area <= 1.01


def test_decile_intervals_cover_observed_differences(spark, sf001):
    from pulseboard.operators.bootstrap import assign_bins, quantile_edges
    game = standard._game(spark, sf001)
    dec = standard.decile_bootstrap(spark, sf001, reps=500).collect()
    assert all(r.ci_low <= r.ci_high for r in dec)
    binned = assign_bins(game, quantile_edges(game, "version", "sum_gamerounds"), "version", "sum_gamerounds")
    obs = {r.bin: r.d for r in binned.groupBy("bin").agg(
        (F.avg(F.when(F.col("version") == "gate_40", F.col("sum_gamerounds")))
         - F.avg(F.when(F.col("version") == "gate_30", F.col("sum_gamerounds")))).alias("d")).collect()}
    covered = sum(r.ci_low - 1e-9 <= obs[r.bin] <= r.ci_high + 1e-9 for r in dec)
    assert covered >= 0.9 * len(dec)


def test_scorecard_matches_single_tests(spark, sf001):
    card = {(r.experiment, r.metric): r for r in standard.experiment_scorecard(spark, sf001).collect()}
    w = standard.welch_t_test(spark, sf001).first()
    m = standard.mann_whitney(spark, sf001).first()
    r = card[("game", "sum_gamerounds")]
    assert r.welch_p == pytest.approx(w.p_value) and r.mw_p == pytest.approx(m.p_value)
    mde = standard.minimum_detectable_effect(spark, sf001).first()
    assert r.mde_d == pytest.approx(mde.effect_size_d)


def test_engagement_reports_add_up(spark, sf001):
    feed = standard._feed(spark, sf001).where(F.col("user_id").isNotNull())
    kind = F.lower(F.trim("action"))
    views = feed.where(kind == "view").count()
    posts = (standard.post_popularity(spark, sf001)
             .agg(F.sum("views").alias("v"), F.sum("views_share_pct").alias("s")).first())
    # Each share is rounded to 4 decimals, so their sum drifts by at most 0.00005 per post.
    assert posts.v == views and abs(posts.s - 100) < 1.0
    tiers = standard.user_segments_by_activity(spark, sf001).groupBy("week").agg(
        F.sum("users").alias("u"), F.sum("users_pct").alias("p"))
    weekly = feed.groupBy(F.trunc(F.to_date("time"), "week").alias("week")).agg(
        F.countDistinct("user_id").alias("u"))
    got = {r.week: (r.u, r.p) for r in tiers.collect()}
    for r in weekly.collect():
        assert got[r.week][0] == r.u and abs(got[r.week][1] - 100) < 0.05
    hours = standard.hourly_activity_profile(spark, sf001).agg(F.sum("hours_observed")).first()[0]
    span = feed.agg(F.min(F.date_trunc("hour", "time")).alias("lo"), F.max(F.date_trunc("hour", "time")).alias("hi"))
    lo, hi = span.first()
    assert hours == int((hi - lo).total_seconds() // 3600) + 1
    surv = standard.source_survival_curve(spark, sf001).collect()
    assert surv and all(0 <= r.retained_users <= r.cohort_users for r in surv)


def test_aa_samples_do_not_depend_on_partitioning(spark):
    units = spark.createDataFrame([(g, i, float(i % 11)) for g in (1, 2) for i in range(300)],
                                  "g int, id bigint, x double")
    a = sampling.replicate_samples(units, "g", "x", (1, 2), ["id"], k=40, reps=200, seed=9)
    b = sampling.replicate_samples(units.repartition(7, "x"), "g", "x", (1, 2), ["id"], k=40, reps=200, seed=9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
