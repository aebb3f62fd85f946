"""Approximate and resampled statistics against exact brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease import runners, tables
from crease.plans import notebook
from crease.plans.models import chase_examples
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_bootstrap_interval_close_to_exact_bootstrap(spark, scale):
    root = data_dir(scale)
    got = {(r.team, r.city): r for r in runners.team_city_mean_ci(spark, root).collect()}
    rows = notebook.team_match_city_stats(tables.batting(spark, root), 2023).na.drop("any").toPandas()
    rng = np.random.default_rng(7)
    assert len(got) == rows.groupby(["current_innings", "city"]).ngroups
    for (team, city), g in rows.groupby(["current_innings", "city"]):
        x = g.total_runs.to_numpy(dtype=float)
        r = got[(team, city)]
        n = len(x)
        assert r.n == n and math.isclose(r.mean_runs, x.mean())
        assert x.min() <= r.lower <= r.mean_runs <= r.upper <= x.max()
        if n == 1:
            assert r.lower == r.upper == r.mean_runs
            continue
        lo, hi = exact_quantiles(x, rng)
        tol = 0.3 * x.std() / math.sqrt(n) + 0.5
        assert abs(r.lower - lo) <= tol and abs(r.upper - hi) <= tol, (team, city, n, r, lo, hi)


def exact_quantiles(x, rng):
    """The exact bootstrap 2.5% and 97.5% quantiles: full enumeration for tiny n, else 20,000 draws."""
    n = len(x)
    if n <= 7:
        import itertools

        idx = np.array(list(itertools.product(range(n), repeat=n)), dtype=np.int32)
        means = x[idx].mean(axis=1)
        means.sort()
        k = len(means)
        return means[math.ceil(0.025 * k) - 1], means[math.ceil(0.975 * k) - 1]
    means = x[rng.integers(0, n, size=(20000, n))].mean(axis=1)
    return tuple(np.percentile(means, [2.5, 97.5]))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_batters(spark, scale):
    root = data_dir(scale)
    got = {r.city: r.batters for r in runners.approx_distinct_batters_per_city(spark, root).collect()}
    exact = {
        r.city: r.n
        for r in tables.batting(spark, root).where(F.col("fullName").isNotNull()).groupBy("city").agg(F.count_distinct("fullName").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for city, n in exact.items():
        if n < 100:
            assert got[city] == n
        else:
            assert abs(got[city] - n) <= max(1, 0.05 * n)


def test_strike_rate_quantiles_rank(spark):
    root = data_dir("sf0.1")
    got = {r.season: r for r in runners.strike_rate_quantiles(spark, root).collect()}
    pdf = tables.batting(spark, root).select("season", "strikeRate").toPandas()
    pdf = pdf[np.isfinite(pdf.strikeRate) & pdf.season.notna()]
    pdf["s"] = np.trunc(pdf.season).astype(int)
    for s, g in pdf.groupby("s"):
        v = np.sort(g.strikeRate.to_numpy())
        n = len(v)
        r = got[s]
        assert r.n == n
        for q, val in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = np.searchsorted(v, val, side="left") + 1
            hi = np.searchsorted(v, val, side="right")
            assert lo <= hi, "value must occur"
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_chase_model_beats_constant_rate(spark, scale):
    root = data_dir(scale)
    out = runners.chase_win_model(spark, root).toPandas()
    ex = chase_examples(tables.batting(spark, root))
    assert len(out) == ex.where("season = 2023").count()
    rate = ex.where("season < 2023").agg(F.avg("label")).first()[0]
    y, p = out.label.to_numpy(), np.clip(out.p_chase.to_numpy(), 1e-12, 1 - 1e-12)
    assert ((p >= 0) & (p <= 1)).all()
    ll = -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()
    base = -(y * np.log(rate) + (1 - y) * np.log(1 - rate)).mean()
    assert ll <= 0.97 * base


def test_bootstrap_serves_groups_of_every_size(spark):
    from crease.operators.resampling import bootstrap_mean_interval

    rng = np.random.default_rng(3)
    groups = {n: rng.integers(80, 240, n).astype(float) for n in (1, 2, 3, 4, 5, 50, 5000)}
    rows = spark.createDataFrame([(n, float(x)) for n, values in groups.items() for x in values], "g int, x double")
    got = {r.g: r for r in bootstrap_mean_interval(rows, ["g"], "x").collect()}
    for n, x in groups.items():
        assert got[n].n == n and math.isclose(got[n].mean, x.mean())
        lo, hi = exact_quantiles(x[:, None].ravel(), rng) if n < 5000 else x.mean() + np.array([-1.96, 1.96]) * x.std() / math.sqrt(n)
        tol = 0.3 * x.std() / math.sqrt(n) + 0.5
        assert abs(got[n].lower - lo) <= tol and abs(got[n].upper - hi) <= tol, n
