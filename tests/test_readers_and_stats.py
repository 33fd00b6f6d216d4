"""Delimited readers, histogram modes, density and normality against direct NumPy computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.operators import experiments, profiles
from pulseboard.plans import standard
from pulseboard.sources.tables import GAME_SCHEMA
from pulseboard.sources.text import read_csv, read_tsv


def test_tsv_and_csv_round_trip(spark, sf001, scratch):
    game = standard._game(spark, sf001)
    game.write.option("header", True).option("sep", "\t").csv(f"{scratch}/tsv")
    game.write.option("header", True).csv(f"{scratch}/csv")
    for back in (read_tsv(spark, f"{scratch}/tsv", GAME_SCHEMA), read_csv(spark, f"{scratch}/csv", GAME_SCHEMA)):
        assert back.schema == game.schema
        assert back.exceptAll(game).count() == 0 and game.exceptAll(back).count() == 0


def test_histogram_fixed_width(spark):
    df = spark.createDataFrame([(0, float(v)) for v in (1, 2, 3, 9, 10)], "g int, x double")
    h = profiles.histogram(df, "x", ["g"], bins=None, width=3.0).orderBy("bin").collect()
    assert [(r.lo, r.hi) for r in h] == [(1.0, 4.0), (4.0, 7.0), (7.0, 10.0)]
    assert [r["count"] for r in h] == [3, 0, 2]


def test_histogram_automatic_width(spark, sf001):
    trials = standard._trials(spark, sf001)
    h = profiles.histogram(trials, "rounds", ["outcome"], bins=None).toPandas()
    pdf = trials.toPandas()
    for outcome, g in pdf.groupby("outcome"):
        x = g.rounds.to_numpy(dtype=float)
        n, span = len(x), x.max() - x.min()
        q1, q3 = np.quantile(x, [0.25, 0.75])
        sturges = span / (math.log2(n) + 1)
        fd = 2 * (q3 - q1) * n ** (-1 / 3)
        width = min(sturges, fd) if fd > 0 else sturges
        bins = h[h.outcome == outcome]
        assert len(bins) == max(1, math.ceil(span / width))
        assert bins["count"].sum() == n


def test_density_matches_direct_sum(spark, sf001):
    rev = standard._revenue(spark, sf001).toPandas()
    got = standard.density(spark, sf001).toPandas()
    for arm, g in rev.groupby("VARIANT_NAME"):
        x = g.REVENUE.to_numpy()
        h = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min(), x.max(), 200)
        want = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
        mine = got[got.arm == arm].sort_values("point")
        assert np.allclose(mine.x, grid) and np.allclose(mine.density, want, rtol=1e-9, atol=1e-12)


def _k2(x):
    n = len(x)
    m = x.mean()
    m2, m3, m4 = ((x - m) ** 2).mean(), ((x - m) ** 3).mean(), ((x - m) ** 4).mean()
    g, b = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = g * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    z1 = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    varb = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xk = (b - e) / math.sqrt(varb)
    sb = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb * (2.0 / sb + math.sqrt(1 + 4.0 / sb ** 2))
    denom = 1 + xk * math.sqrt(2 / (a - 4.0))
    t2 = math.copysign(abs((1 - 2.0 / a) / denom) ** (1 / 3), denom)
    z2 = (1 - 2 / (9.0 * a) - t2) / math.sqrt(2 / (9.0 * a))
    return z1 * z1 + z2 * z2


def test_normality_matches_direct_formula(spark, sf001):
    rev = standard._revenue(spark, sf001).toPandas()
    got = {r.arm: r for r in standard.normality_test(spark, sf001).collect()}
    for arm, g in rev.groupby("VARIANT_NAME"):
        k2 = _k2(g.REVENUE.to_numpy())
        assert got[arm].k2 == pytest.approx(k2, rel=1e-9)
        assert got[arm].p_value == pytest.approx(math.exp(-k2 / 2), rel=1e-9, abs=1e-300)


def test_normality_rejects_about_five_percent_of_normal_samples(spark):
    rng = np.random.default_rng(11)
    rows = [(i, float(v)) for i in range(400) for v in rng.normal(size=200)]
    df = spark.createDataFrame(rows, "g int, x double")
    p = np.array([r.p_value for r in experiments.normality_test(df, "x", "g").collect()])
    assert 0.02 < (p < 0.05).mean() < 0.09


def test_welch_p_against_numerical_integration(spark):
    rng = np.random.default_rng(5)
    c, t = rng.normal(0, 1, 40), rng.normal(0.3, 2, 25)
    rows = [("c", float(v)) for v in c] + [("t", float(v)) for v in t]
    r = experiments.welch_t_test(spark.createDataFrame(rows, "arm string, x double"), "arm", "x", "c", "t").first()
    df, tt = r.df, abs(r.t)
    # two-sided tail of Student-t by the trapezoid rule on a fine grid
    xs = np.linspace(tt, 200, 2_000_001)
    dens = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2)) * (1 + xs ** 2 / df) ** (-(df + 1) / 2)
    assert r.p_value == pytest.approx(2 * np.trapezoid(dens, xs), rel=1e-6)
