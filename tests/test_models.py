"""Laws of the propensity model, the surrogate forest and the bootstrap."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from houselift import ATTRIBUTES
from houselift.operators import features, freetext, propensity
from houselift.plans import campaign, models, visits

from .conftest import data_root


def test_single_level_fit_is_the_level_rate(spark):
    # Labels 1, 1, 0 on one level: the fitted probability of class 1 is 2/3.
    rows = spark.createDataFrame([("a", "x", 1), ("b", "x", 1), ("c", "x", 0), ("d", "y", 0), ("e", "y", 1)],
                                 "household_id string, level string, label int")
    fit = propensity.fit_propensity(rows, "label", ["level"])
    got = {r["household_id"]: r["probability_1"] for r in propensity.score(fit, rows, attributes=["level"]).collect()}
    assert got["a"] == pytest.approx(2 / 3, abs=1e-6)
    assert got["d"] == pytest.approx(1 / 2, abs=1e-6)


def test_level_index_orders_ties_as_text(spark):
    rows = spark.createDataFrame([(2,), (10,), (7,), (7,)], "v int")
    got = {r["level"]: r["level_index"] for r in features.level_index(rows, ["v"]).collect()}
    assert got == {"7": 0, "10": 1, "2": 2}


def test_feature_layout_positions(spark):
    d = os.path.join(data_root(), "sf0.01")
    layout = models.feature_layout(spark, d).collect()
    width = layout[0]["width"]
    assert sorted(r["position"] for r in layout) == list(range(width))


def test_propensity_scores_laws(spark):
    d = os.path.join(data_root(), "sf0.01")
    run = models.propensity_run(spark, d, "web_only")
    pdf = run.rows.toPandas()
    assert ((pdf.probability_1 > 0) & (pdf.probability_1 < 1)).all()
    assert pdf.groupby(ATTRIBUTES).probability_1.nunique().max() == 1
    train = pdf[pdf.in_training == 1]
    for a in ATTRIBUTES:
        g = train.groupby(a).agg(s=("probability_1", "sum"), y=("web_only", "sum"), n=("web_only", "size"),
                                 lo=("web_only", "min"), hi=("web_only", "max"))
        g = g[g.lo != g.hi]
        assert ((g.s - g.y).abs() <= 0.001 * g.n).all()
    share = len(train) / len(pdf)
    assert 0.75 < share < 0.85


def test_propensity_mle_full_laws(spark):
    d = os.path.join(data_root(), "sf0.01")
    rows = features.model_rows(models.inputs.flagged(spark, d), "web_only")
    mle = propensity.maximum_likelihood(rows, "web_only").toPandas()
    assert mle.probability_1.notna().all()
    for a in ATTRIBUTES:
        g = mle.groupby(a).agg(s=("probability_1", "sum"), y=("web_only", "sum"),
                               lo=("web_only", "min"), hi=("web_only", "max"))
        assert ((g.s - g.y).abs() <= 1e-3).all()
        sep = mle[mle[a].isin(g[g.lo == g.hi].index)]
        assert ((sep.probability_1 - sep.web_only).abs() <= 1e-4).all()


def test_new_households_are_scored(spark):
    d = os.path.join(data_root(), "sf0.001")
    got = models.score_new_households(spark, d, num_trees=5).toPandas()
    a, b = (set(spark.read.parquet(f"{d}/universe_{x}.parquet").toPandas().household_id) for x in "ab")
    assert len(got) and set(got.household_id) <= b - a
    assert got.ps.between(0, 1).all() and got.groupby(ATTRIBUTES).ps.nunique().max() == 1


def test_class_balance(spark):
    rows = spark.createDataFrame([(1,), (0,), (0,), (0,)], "response int")
    from houselift.operators.models import class_weights
    got = {r["label"]: (r["rows"], r["weight"], r["weighted_rows"]) for r in class_weights(rows, "response").collect()}
    assert got == {0: (3, 1.0, 3.0), 1: (1, 3.0, 3.0)}


def test_propensity_any_exposure_laws(spark):
    d = os.path.join(data_root(), "sf0.01")
    run = models.propensity_run(spark, d, "exposed")
    pdf = run.rows.toPandas()
    assert ((pdf.probability_1 > 0) & (pdf.probability_1 < 1)).all()
    train = pdf[pdf.in_training == 1]
    for a in ATTRIBUTES:
        g = train.groupby(a).agg(s=("probability_1", "sum"), y=("exposed", "sum"), n=("exposed", "size"),
                                 lo=("exposed", "min"), hi=("exposed", "max"))
        g = g[g.lo != g.hi]
        assert ((g.s - g.y).abs() <= 0.001 * g.n).all()


def test_score_feed_surrogate_laws(spark):
    d = os.path.join(data_root(), "sf0.01")
    pdf = models.score_feed_surrogate(spark, d).toPandas()
    train = pdf[pdf.split == "train"]
    assert pdf.ps.between(train.p1.min(), train.p1.max()).all()
    attrs = ["estimated_hh_income", "household_size", "number_adults", "number_children"]
    assert pdf.groupby(attrs).ps.nunique().max() == 1
    test = pdf[pdf.split == "test"]
    rmse = math.sqrt(((test.ps - test.p1) ** 2).mean())
    assert rmse < test.p1.std(ddof=0)
    shares = pdf.split.value_counts(normalize=True)
    assert 0.5 < shares["train"] < 0.7


def test_balanced_fit_weights_classes_equally(spark):
    # Built rows: one level, 3 positives and 1 negative. Balanced, both classes weigh 3,
    # so the fitted probability is 1/2; unbalanced it is the rate 3/4.
    rows = spark.createDataFrame([(f"h{i}", "x", y) for i, y in enumerate([1, 1, 1, 0])],
                                 "household_id string, level string, label int")
    plain = propensity.score(propensity.fit_propensity(rows, "label", ["level"]), rows, attributes=["level"])
    balanced = propensity.score(propensity.fit_propensity(rows, "label", ["level"], balance_classes=True),
                                rows, attributes=["level"])
    assert plain.first()["probability_1"] == pytest.approx(0.75, abs=1e-6)
    assert balanced.first()["probability_1"] == pytest.approx(0.5, abs=1e-6)


def test_propensity_auc_equals_pair_count(spark):
    d = os.path.join(data_root(), "sf0.001")
    run = models.propensity_run(spark, d, "web_only")
    report = {r["row_set"]: r for r in models._auc_rows(spark, run).collect()}
    pdf = run.rows.toPandas()
    for name, flag in [("training", 1), ("held_out", 0)]:
        part = pdf[pdf.in_training == flag]
        pos = part[part.web_only == 1].probability_1.tolist()
        neg = part[part.web_only == 0].probability_1.tolist()
        assert report[name]["rows"] == len(part)
        if pos and neg:
            wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
            assert report[name]["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-9)
        else:
            assert report[name]["auc"] is None


def test_out_of_bag_error_is_near_the_test_error(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = {r["part"]: r for r in models.forest_out_of_bag_error(spark, d, num_trees=50).collect()}
    inside, test = got["out_of_bag"], got["test"]
    assert inside["rows"] > 2 * test["rows"] > 0
    assert inside["mae"] < 2 * test["mae"] and test["mae"] < 2 * inside["mae"]


def test_reports_come_from_the_stored_run(spark, tmp_path):
    """The job runs once for the same inputs, and anew when a file of theirs has changed."""
    for name in ("universe_a", "universe_b", "exposure_lines"):
        spark.range(3).write.parquet(f"{tmp_path}/{name}.parquet")
    runs = []

    def counting_job(spark, data_dir):
        runs.append(data_dir)
        models.sinks.write_table(spark.range(len(runs)), "counting_report")
        models._store_run(spark, data_dir, "counting_job")

    for _ in range(2):
        assert models._report(spark, str(tmp_path), counting_job, "counting_report").count() == 1
    spark.range(9).write.mode("append").parquet(f"{tmp_path}/universe_b.parquet")
    assert models._report(spark, str(tmp_path), counting_job, "counting_report").count() == 2 and len(runs) == 2


def test_free_text_propensity_laws(spark):
    """The fitted probabilities of every frequent level and word add up to its responders."""
    d = os.path.join(data_root(), "sf0.01")
    pdf = models.free_text_propensity(spark, d).toPandas()
    keys = ["household_id", *ATTRIBUTES]
    label = features.model_rows(models.inputs.flagged(spark, d), "web_only").toPandas()
    train = pdf[pdf.in_training == 1].merge(label, on=keys)
    assert len(pdf) == len(label) and pdf.probability_1.between(0, 1).all() and 0.75 < pdf.in_training.mean() < 0.85
    train["word"] = [sorted({w for w in re.findall(r"[^\W_]+", t.lower())}) for t in train.home_property_type]
    for frame, c in [(train, a) for a in ATTRIBUTES if a != "home_property_type"] + [(train.explode("word"), "word")]:
        g = frame.groupby(c).agg(p=("probability_1", "sum"), y=("web_only", "sum"), n=("web_only", "size"))
        g = g[g.n >= 100]
        assert len(g) and ((g.p - g.y).abs() <= 0.01 * g.n).all()


def test_free_text_with_as_many_words_as_rows(spark):
    """Every row has words of its own; one word in ten rows tells the label."""
    told = F.col("id") % 10 == 0
    rows = spark.range(60_000).select(F.lit("x").alias("level"), (told | (F.xxhash64("id") % 4 == 0)).cast("int").alias("y"),
                                      F.concat(F.lit("Own"), "id", F.when(told, "-TOLD, ").otherwise(" "), F.lit("other"), F.col("id") + 1).alias("text"))
    fitted = freetext.fit(rows, "y", ["level"], "text")
    assert len(fitted.frequent) < 200 and fitted.model.stages[-1].numFeatures < 200
    new = spark.createDataFrame([("x", "told unseen"), ("x", "unseen. TOLD told"), ("x", "unseen"), ("new", ""), ("x", None)], "level string, text string")
    p = [r["probability_1"] for r in freetext.score(fitted, new).collect()]
    assert p[0] == p[1] > 0.99 and p[2] < 0.5 and all(0 <= x <= 1 for x in p)


def test_household_uplift_laws(spark):
    d = os.path.join(data_root(), "sf0.01")
    pdf = campaign.household_uplift(spark, d).toPandas()
    assert len(pdf) == visits.inputs.labelled(spark, d).dropna(subset=ATTRIBUTES).drop("split").distinct().count()
    assert (pdf.uplift == pdf.response_if_exposed - pdf.response_if_unexposed).all()
    for exposed, name in ((1, "response_if_exposed"), (0, "response_if_unexposed")):
        assert pdf[name].between(0, 1).all() and pdf.groupby(ATTRIBUTES)[name].nunique().max() == 1
        train = pdf[(pdf.split == "train") & (pdf.exposed == exposed)]
        for a in ATTRIBUTES:
            g = train.groupby(a).agg(p=(name, "sum"), y=("response", "sum"), n=("response", "size"), lo=("response", "min"), hi=("response", "max"))
            g = g[g.lo != g.hi]
            assert ((g.p - g.y).abs() <= 0.001 * g.n).all()
    report = spark.table("household_uplift_auc").collect()
    assert sum(r["rows"] for r in report) == (pdf.split == "test").sum() and all(0 <= r["auc"] <= 1 for r in report)
