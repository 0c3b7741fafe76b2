"""Score-based analyses against brute force on rows built here and on the score feed."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from houselift.operators import matching, scores, trips
from houselift.plans import lift as lift_jobs
from houselift.plans import scorefeed

from .conftest import data_root


def brute_nearest(exposed, controls, caliper):
    out = []
    for hid, x in exposed:
        best = None
        for cid, c in controls:
            key = (abs(x - c), cid, c)
            if best is None or key < best:
                best = key
        if best is not None and best[0] <= caliper:
            out.append((hid, x, best[1], best[2]))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nearest_controls_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    grid = [round(rnd.random(), 3) for _ in range(40)]
    exposed = [(f"e{i:03d}", rnd.choice(grid)) for i in range(150)]
    controls = [(f"c{rnd.randint(0, 60):03d}", rnd.choice(grid)) for _ in range(120)]
    controls = sorted(set(controls))
    e = spark.createDataFrame(exposed, "household_id string, p1 double")
    c = spark.createDataFrame(controls, "household_id string, p1 double")
    got = scores.nearest_controls(e, c, "p1", 0.01, buckets=5).select(
        "household_id", "p1", "control_id", "control_score").collect()
    assert sorted(tuple(r) for r in got) == brute_nearest(exposed, controls, 0.01)


def test_matching_on_score_feed_equals_brute_force(spark):
    d = os.path.join(data_root(), "sf0.01")
    pairs = scorefeed.propensity_matching(spark, d).collect()
    kept = scores.kept_rows(scorefeed._scanned(spark, d)).select("household_id", "p1", "exposurestatus").collect()
    ex = [(r[0], r[1]) for r in kept if r[2] == 1]
    co = sorted({(r[0], r[1]) for r in kept if r[2] == 0})
    want = brute_nearest(ex, co, 0.01)
    got = sorted((r["exposed_household_id"], r["exposed_p1"], r["control_household_id"], r["control_p1"])
                 for r in pairs)
    assert got == want


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_with_ties(spark):
    rnd = random.Random(5)
    data = [(round(rnd.random(), 1), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(data, "s double, y int")
    pos, neg, auc = scores.exact_auc(df, "s", "y")
    assert pos + neg == 300
    assert auc == pytest.approx(brute_auc(data), abs=1e-12)


def test_roc_auc_scores_matches_rank_formula(spark):
    d = os.path.join(data_root(), "sf0.01")
    kept = scores.kept_rows(scorefeed._scanned(spark, d)).select("p1", "exposurestatus").collect()
    row = scorefeed.roc_auc_scores(spark, d).first()
    assert row["auc"] == pytest.approx(brute_auc([(r[0], r[1]) for r in kept]), abs=1e-9)


def test_lift_quantiles_approx_rank_law(spark):
    d = os.path.join(data_root(), "sf0.01")
    approx = {r["run"]: r for r in lift_jobs.lift_quantiles_approx(spark, d).collect()}
    usable = lift_jobs.lift_feed_scan(spark, d).groupBy("run").agg(F.collect_list("lift").alias("v")).collect()
    eps = 0.001
    for r in usable:
        vals = sorted(r["v"])
        n = len(vals)
        est = approx[r["run"]]
        for name, p in [("q1", 0.25), ("q2", 0.5), ("q3", 0.75), ("lo95", 0.025), ("hi95", 0.975)]:
            v = est[name]
            assert v in vals
            assert sum(x <= v for x in vals) >= p * n - eps * n - 1
            assert sum(x < v for x in vals) <= p * n + eps * n


def test_audience_counts_approx_within_five_percent(spark):
    from houselift.plans import audience
    d = os.path.join(data_root(), "sf0.01")
    exact = {r["feed"]: r["households"] for r in audience.audience_counts(spark, d).collect()}
    est = {r["feed"]: r["households_estimate"] for r in audience.audience_counts_approx(spark, d).collect()}
    assert set(exact) == set(est)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_visit_duration_quantiles_rank_law(spark):
    from houselift.operators.response import qualifies
    from houselift.plans import inputs, visits
    d = os.path.join(data_root(), "sf0.01")
    est = {r["market"]: r for r in visits.visit_duration_quantiles_approx(spark, d).collect()}
    vals = (inputs.visits(spark, d).distinct().where(qualifies()).groupBy("market")
            .agg(F.collect_list("visit_duration_minutes").alias("v")).collect())
    eps = 0.01
    assert set(est) == {r["market"] for r in vals}
    for r in vals:
        xs = sorted(r["v"])
        n = len(xs)
        assert est[r["market"]]["visits"] == n
        for name, p in [("median_estimate", 0.5), ("p90_estimate", 0.9)]:
            v = est[r["market"]][name]
            assert v in xs
            assert sum(x <= v for x in xs) >= p * n - eps * n - 1
            assert sum(x < v for x in xs) <= p * n + eps * n


def test_market_reach_approx_within_five_percent(spark):
    from houselift.plans import audience, inputs
    d = os.path.join(data_root(), "sf0.01")
    scanned = inputs.exposure_scan(spark, d).where(F.col("household_id").isNotNull())
    exact = {r["market"]: r["n"] for r in scanned.groupBy("market").agg(
        F.count_distinct("household_id").alias("n")).collect()}
    for r in audience.market_reach_approx(spark, d).collect():
        assert abs(r["households_estimate"] - exact[r["market_code"]]) <= 0.05 * exact[r["market_code"]]


def brute_greedy(rows, blocks):
    """Each exposed row in turn looks at every control that is left in its block."""
    out, left = [], {}
    for hid, s, treated in rows:
        if not treated:
            left.setdefault(min(int(s * blocks), blocks - 1), []).append((hid, s))
    for hid, s, _ in sorted((r for r in rows if r[2]), key=lambda r: (-r[1], r[0])):
        free = left.get(min(int(s * blocks), blocks - 1))
        if free:
            cid, c = min(free, key=lambda x: (abs(s - x[1]), x[0], x[1]))
            free.remove((cid, c))
            out.append((hid, s, cid, c))
    return sorted(out)


@pytest.mark.parametrize("seed, share", [(1, 0.5), (2, 0.2), (3, 0.8), (4, 0.5)])
def test_matching_without_reuse_equals_brute_force(spark, seed, share):
    """Scores are multiples of 1/64, so that equal scores and equal distances are frequent."""
    rnd = random.Random(seed)
    rows = [(f"h{rnd.randint(0, 300):03d}", rnd.randint(0, 64) / 64, int(rnd.random() < share)) for _ in range(600)]
    df = spark.createDataFrame(rows, "household_id string, score double, treated int").repartition(7)
    got = matching.match_within_blocks(df, "score", "treated", blocks=4)
    pairs = sorted(tuple(r)[1:5] for r in got.collect())
    assert pairs == brute_greedy(rows, 4)
    assert matching.match_within_blocks(df.limit(0), "score", "treated").count() == 0


def test_blocked_matching_of_the_score_feed(spark):
    d = os.path.join(data_root(), "sf0.01")
    kept = scores.kept_rows(scorefeed._scanned(spark, d)).select("household_id", "p1", "exposurestatus").collect()
    got = scorefeed.greedy_matching_blocked(spark, d)
    assert got.columns == ["block", "exposed_household_id", "exposed_p1", "control_household_id", "control_p1", "distance"]
    assert sorted(tuple(r)[1:5] for r in got.collect()) == brute_greedy([tuple(r) for r in kept], 128)


def test_matched_lift_interval(spark):
    """The exact scheme: each draw takes as many groups of pairs with one control as there are."""
    d = os.path.join(data_root(), "sf0.01")
    got = scorefeed.matched_lift_interval(spark, d).first()
    assert got["lift"] == scorefeed.matched_lift(spark, d).first()["lift"]
    sets = scorefeed._matched_sets(spark, d, scorefeed._kept(spark, d), 0.01).toPandas()
    assert (got["controls"], got["pairs"]) == (len(sets), sets.pairs.sum())
    rng = np.random.default_rng(1)
    times = rng.multinomial(len(sets), np.full(len(sets), 1 / len(sets)), 5000)
    exposed, control = times @ sets.exposed_responders.to_numpy(), times @ (sets.pairs * sets.control_response).to_numpy()
    lifts = np.sort((exposed / control - 1)[control > 0])
    for name, p in (("lo95", 2.5), ("lo90", 5), ("hi90", 95), ("hi95", 97.5)):
        assert abs(100 * np.searchsorted(lifts, got[name]) / len(lifts) - p) < 1.5
    assert abs(got["average"] - lifts.mean()) < 0.08 * lifts.std()


def test_trips_across_midnight(spark):
    """Made-up sightings: a chain over two nights, a touching pair, and a day without any contact to the next."""
    def at(day, hour, minute=0):
        return dt.datetime(2026, 3, day, hour, minute)
    seen = [(at(1, 21), 240.0), (at(2, 0, 59), 10.0), (at(2, 1, 9), 240.0), (at(2, 5, 10), 1.0), (at(3, 23, 59), 1.0), (at(4, 0), 0.0), (at(5, 23), 59.0), (at(6, 0), 5.0)]
    rows = [("A", s, m, "M", i, "app" if i % 2 else "pos", s) for i, (s, m) in enumerate(seen)]
    df = spark.createDataFrame(rows + rows[:1], "household_id string, visit_start timestamp, visit_duration_minutes double, market string, site_id int, source string, received_at timestamp")
    got = [(r["trip_start"], r["minutes"], r["sightings"], r["sources"], r["qualifies"]) for r in trips.store_trips(df).orderBy("trip_start").collect()]
    assert got == [(at(1, 21), 489.0, 3, 2, 0), (at(2, 5, 10), 1.0, 1, 1, 0), (at(3, 23, 59), 1.0, 2, 2, 0), (at(5, 23), 59.0, 1, 1, 1), (at(6, 0), 5.0, 1, 1, 0)]
