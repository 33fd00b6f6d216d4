"""Queries without reference SQL, checked against direct pandas / NumPy computations on the same tables."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from pulseboard.plans import standard


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _arms(folder):
    g = pd.read_parquet(f"{folder}/game_players.parquet")
    return (g[g.version == "gate_30"].sum_gamerounds.to_numpy(float),
            g[g.version == "gate_40"].sum_gamerounds.to_numpy(float))


def test_mann_whitney_equals_pairwise_counts(spark, folder):
    c, t = _arms(folder)
    order = np.sort(t)
    below = np.searchsorted(order, c, side="left")
    ties = np.searchsorted(order, c, side="right") - below
    u = below.sum() + 0.5 * ties.sum()
    allv = np.concatenate([c, t])
    n = len(allv)
    _, k = np.unique(allv, return_counts=True)
    sigma = math.sqrt(len(c) * len(t) / 12 * (n + 1 - (k ** 3 - k).sum() / (n * (n - 1))))
    z = (abs(u - len(c) * len(t) / 2) - 0.5) / sigma
    r = standard.mann_whitney(spark, folder).first()
    assert r.u == pytest.approx(u)
    assert r.z == pytest.approx(z, rel=1e-9)
    assert r.p_value == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2))), rel=1e-9)


def test_probability_of_superiority_over_all_payer_pairs(spark, folder):
    rv = pd.read_parquet(f"{folder}/revenue_rows.parquet")
    rv = rv[rv.REVENUE != 0]
    c = rv[rv.VARIANT_NAME == "control"].REVENUE.to_numpy()
    t = rv[rv.VARIANT_NAME == "variant"].REVENUE.to_numpy()
    want = (c[:, None] > t[None, :]).mean()
    r = standard.probability_of_superiority(spark, folder).first()
    assert (r.n_control, r.n_treatment) == (len(c), len(t))
    assert r.p_superiority == pytest.approx(want, rel=1e-12)


def _dagostino_pearson(x):
    n = len(x)
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    g1, b2 = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n ** 2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta, alpha = 1 / math.sqrt(0.5 * math.log(w2)), math.sqrt(2.0 / (w2 - 1))
    z1 = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    mean_b2 = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xs = (b2 - mean_b2) / math.sqrt(var_b2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    den = 1 + xs * math.sqrt(2 / (a - 4.0))
    z2 = ((1 - 2 / (9.0 * a)) - np.sign(den) * abs((1 - 2.0 / a) / den) ** (1 / 3.0)) / math.sqrt(2 / (9.0 * a))
    return g1, b2, z1 ** 2 + z2 ** 2


def test_normality_statistics(spark, folder):
    rv = pd.read_parquet(f"{folder}/revenue_rows.parquet")
    for r in standard.normality_test(spark, folder).collect():
        x = rv[rv.VARIANT_NAME == r.arm].REVENUE.to_numpy(float)
        g1, b2, k2 = _dagostino_pearson(x)
        assert r.n == len(x)
        assert r.skewness == pytest.approx(g1, rel=1e-9)
        assert r.kurtosis == pytest.approx(b2, rel=1e-9)
        assert r.k2 == pytest.approx(k2, rel=1e-9)


def _same(got, want):
    if want is None:
        return got is None or (isinstance(got, float) and math.isnan(got))
    return got is not None and abs(got - want) < 1e-9


def test_day1_retention_and_week_over_week_from_the_kpis(spark, folder):
    fk = standard.feed_daily_kpis(spark, folder).toPandas().set_index("day")
    mk = standard.message_daily_kpis(spark, folder).toPandas().set_index("day")
    ov = standard.service_overlap(spark, folder).toPandas().set_index("day")
    ret = {(r.service, r.day): r.ret_1day_pct for r in standard.day1_retention(spark, folder).collect()}
    for svc, k, new in (("feed", fk, "new_users"), ("messages", mk, "new_senders")):
        for day, row in k.iterrows():
            prev = day - dt.timedelta(days=1)
            want = None
            if prev in k.index and k.loc[prev, new] != 0:
                want = float(np.rint(100 * row.ret_1day / k.loc[prev, new] * 100) / 100)
            assert _same(ret[(svc, day)], want)
    day = standard.AS_OF - dt.timedelta(days=1)
    wow = {(r.service, r.metric): r.change_pct for r in standard.week_over_week(spark, folder).collect()}
    for svc, k in (("feed", fk), ("messages", mk), ("overlap", ov)):
        for m in [c for c in k.columns if pd.api.types.is_numeric_dtype(k[c])]:
            v, w = k[m].get(day), k[m].get(day - dt.timedelta(days=7))
            want = None if v is None or w is None or pd.isna(v) or pd.isna(w) or w == 0 else 100 * (v - w) / w
            assert _same(wow[(svc, m)], want)


def test_period_overlay_and_retention_matrix(spark, folder):
    fk = standard.feed_daily_kpis(spark, folder).toPandas().set_index("day")
    day = standard.AS_OF - dt.timedelta(days=1)
    po = {(r.service, r.metric, r.day): r for r in standard.period_overlay(spark, folder).collect()}
    for m in [c for c in fk.columns if pd.api.types.is_numeric_dtype(fk[c])]:
        for i in range(7):
            d = day - dt.timedelta(days=6 - i)
            r = po[("feed", m, d)]
            assert r.label == d.strftime("%b %d")
            assert _same(r.current, fk[m].get(d)) and _same(r.previous, fk[m].get(d - dt.timedelta(days=7)))
    cells = standard.cohort_retention(spark, folder).collect()
    matrix = {(r.cohort, r.source): r for r in standard.retention_matrix(spark, folder).collect()}
    for c in cells:
        for src in ("ads", "organic"):
            mx = c[f"max_{src}"]
            assert _same(matrix[(c.cohort, src)][f"d{c.days_distance}"], None if mx == 0 else c[f"users_{src}"] / mx)


def test_density_equals_direct_kernel_sum(spark, folder):
    rv = pd.read_parquet(f"{folder}/revenue_rows.parquet")
    got = standard.density(spark, folder).toPandas()
    for arm, g in got.groupby("arm"):
        x = rv[rv.VARIANT_NAME == arm].REVENUE.to_numpy(float)
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = x.min() + np.arange(200) * (x.max() - x.min()) / 199
        want = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
        g = g.sort_values("point")
        assert np.allclose(g.x.to_numpy(), grid, rtol=1e-12)
        assert np.allclose(g.density.to_numpy(), want, rtol=1e-9, atol=0)
