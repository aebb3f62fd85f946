"""Properties of the analyses: totals add up, one leader per match, rules match brute force."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease import runners, tables
from crease.plans import notebook
from crease.schemas import BATTING_SCHEMA
from tests.conftest import card_frame, data_dir


def test_innings_add_up_to_match_totals(spark):
    df = runners.innings_and_match_runs(spark, data_dir("odd"))
    per_match = df.groupBy("match_id").agg(
        F.sum("innings_runs").alias("s"), F.min("total_runs_per_match").alias("lo"), F.max("total_runs_per_match").alias("hi")
    )
    for r in per_match.collect():
        assert r.lo == r.hi
        assert (r.s is None and r.lo is None) or math.isclose(r.s, r.lo)


def test_one_leader_per_match(spark):
    root = data_dir("odd")
    for name in ("top_batter_per_match", "top_bowler_per_match"):
        df = getattr(runners, name)(spark, root)
        assert df.count() == df.select("match_id").distinct().count()


def test_record_holders_hold_the_city_maximum(spark):
    root = data_dir("odd")
    best = {r.city: r.max_strike_rate for r in runners.city_max_strike_rate(spark, root).collect()}
    holders = {r.city: r.strike_rate for r in runners.city_record_holder(spark, root).collect()}
    assert set(best) == set(holders)
    for city, rate in best.items():
        h = holders[city]
        assert (rate is None and h is None) or (rate != rate and h != h) or rate == h


def test_results_do_not_depend_on_partitioning(spark):
    bat = tables.batting(spark, data_dir("odd"))
    a = sorted(map(repr, notebook.team_match_city_stats(bat, 2023).collect()))
    b = sorted(map(repr, notebook.team_match_city_stats(bat.repartition(13, "fullName"), 2023).collect()))
    assert a == b


def _top_batter_brute_force(rows):
    def key(r):
        sr = r["strikeRate"]
        rank = 2 if sr is None else (0 if sr != sr else 1)
        return (rank, 0.0 if rank != 1 else -sr, int(r["season"]), *[(v is not None, v or "") for v in (r["fullName"], r["current_innings"], r["match_name"], r["city"])])

    best = {}
    for r in rows:
        if r["season"] is None or r["season"] != r["season"]:
            continue
        k = r["match_id"]
        if k not in best or key(r) < key(best[k]):
            best[k] = r
    return {k: (v["fullName"], v["current_innings"]) for k, v in best.items()}


ROW = st.fixed_dictionaries(
    {
        "season": st.sampled_from([2022.0, 2023.0, 2023.9, None, float("nan")]),
        "match_id": st.sampled_from([1, 2, 3, None]),
        "fullName": st.sampled_from(["Ann", "ann", "Äda", "Bo ", None]),
        "current_innings": st.sampled_from(["AA", "BB", None]),
        "match_name": st.sampled_from(["AA v BB", None]),
        "city": st.sampled_from(["Alder", "alder", None]),
        "strikeRate": st.sampled_from([None, float("nan"), 0.0, 99.5, 150.0, 150.0]),
    }
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_top_batter_matches_brute_force(spark, rows):
    # made-up odd rows: NaN and NULL rates, fractional and NaN seasons, accents and case
    bat = card_frame(spark, BATTING_SCHEMA, rows)
    got = {r.match_id: (r.fullName, r.current_innings) for r in notebook.top_batter_per_match(bat).collect()}
    assert got == _top_batter_brute_force(rows)


RATE = st.one_of(st.none(), st.just(float("nan")), st.integers(0, 60000).map(lambda c: c / 100))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RATE, min_size=1, max_size=12))
def test_half_up_rate_mean_matches_decimal_arithmetic(spark, rates):
    from decimal import ROUND_HALF_UP, Decimal

    from crease.functions.columns import half_up_rate_mean, mean_of_rounded_rates

    df = spark.createDataFrame([(r,) for r in rates], "r double")
    got = df.agg(half_up_rate_mean("r").alias("m"), mean_of_rounded_rates("r").alias("u")).first()
    cents = [int(Decimal(repr(r * 100)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for r in rates if r is not None and r == r]
    if not cents:
        assert got.m is None and got.u is None
        return
    s, n = sum(cents), len(cents)
    assert got.m == Decimal((2 * s + n) // (2 * n)) / 100
    assert math.isclose(got.u, s / (100 * n))


FIGURE = st.tuples(st.integers(0, 3000), st.integers(0, 320), st.integers(0, 5))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(FIGURE, FIGURE), min_size=1, max_size=8))
def test_net_run_rate_rounds_the_exact_fraction(spark, teams):
    from fractions import Fraction

    from crease.plans.standings import standings_net_run_rate
    from crease.schemas import STANDINGS_SCHEMA

    rows = [
        dict(season=2020, short_name=f"T{i}", name=f"T{i}", matcheswon=0, matcheslost=0, noresult=0,
             **{"for": f"{rf}/{of}.{bf}", "against": f"{ra}/{oa}.{ba}"})
        for i, ((rf, of, bf), (ra, oa, ba)) in enumerate(teams)
    ]
    got = {r.short_name: r.nrr for r in standings_net_run_rate(card_frame(spark, STANDINGS_SCHEMA, rows)).collect()}
    for i, ((rf, of, bf), (ra, oa, ba)) in enumerate(teams):
        balls_for, balls_against = 6 * of + bf, 6 * oa + ba
        if balls_for == 0 or balls_against == 0:
            assert got[f"T{i}"] is None
            continue
        x = Fraction(6 * rf, balls_for) - Fraction(6 * ra, balls_against)
        mag = (abs(x) * 1000 * 2 + 1) // 2
        want = float((mag if x >= 0 else -mag) / 1000)
        assert got[f"T{i}"] == want
