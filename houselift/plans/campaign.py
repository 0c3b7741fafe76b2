"""The whole measurement in one job, from the sources to a lift with its interval.

Stages: household universe -> exposure flags -> response labels -> propensity
of exposure on any channel (categorical logistic regression) -> nearest-score
matching of exposed to unexposed households within a caliper -> matched lift
and a bootstrap percentile interval that draws controls with all their pairs. Intermediate tables are stored, so each
stage can be inspected and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ATTRIBUTES, KEY
from ..functions.hashing import assign_split
from ..operators import features, propensity, scores, tracking
from ..operators.lift import resampled_lift
from ..operators.response import SPLIT_NAMES, SPLIT_WEIGHTS, naive_lift, responders
from ..session import materialize
from ..sources import sinks
from . import inputs

CALIPER = 0.01
ITERATIONS = 2000


def campaign_measurement(spark: SparkSession, data_dir: str, caliper: float = CALIPER,
                         iterations: int = ITERATIONS, seed: int = 42) -> DataFrame:
    """One row: universe and exposure counts, naive and matched lift, 95% interval."""
    labelled = sinks.write_table(inputs.labelled(spark, data_dir, seed), "campaign_labelled")
    rows = materialize(features.model_rows(labelled, "exposed")
                       .join(labelled.select(KEY, "response").distinct()
                             .groupBy(KEY).agg(F.max("response").alias("response")), KEY, "left"))
    fit = propensity.fit_propensity(rows, "exposed")
    scored = sinks.write_table(propensity.score(fit, rows), "campaign_scores")
    exposed = scored.where(F.col("exposed") == 1).select(KEY, *ATTRIBUTES, "probability_1", "response")
    controls = scored.where(F.col("exposed") == 0).select(KEY, "probability_1")
    pairs = scores.nearest_controls(exposed, controls, "probability_1", caliper)
    matched = sinks.write_table(pairs.select(KEY, "probability_1", "control_id", "control_score", "distance",
                                             "response"), "campaign_pairs")
    sets = materialize(scores.matched_sets(matched, responders(inputs.visits(spark, data_dir)), "control_id"))
    its = resampled_lift(sets, iterations, seed)
    interval = its.agg(F.percentile("lift", [0.025, 0.975]).alias("_ci"))
    naive = naive_lift(labelled).select(F.col("lift").alias("naive_lift"), "exposed_rows",
                                        "unexposed_rows")
    exposed_rate, control_rate = F.col("exposed_rate"), F.col("control_rate")
    m = scores.matched_rates(sets).select(
        "pairs", exposed_rate.alias("matched_exposed_rate"), control_rate.alias("matched_control_rate"),
        F.when(control_rate != 0, (exposed_rate - control_rate) / control_rate).alias("matched_lift"))
    counts = labelled.agg(F.count(F.lit(1)).alias("universe_rows"),
                          F.sum("response").cast("bigint").alias("responding_rows"))
    ci = interval.select("_ci").scalar()
    return counts.select(
        "universe_rows", naive.select("exposed_rows").scalar().alias("exposed_rows"),
        naive.select("unexposed_rows").scalar().alias("unexposed_rows"), "responding_rows",
        naive.select("naive_lift").scalar().alias("naive_lift"),
        m.select("pairs").scalar().alias("pairs"),
        m.select("matched_exposed_rate").scalar().alias("matched_exposed_rate"),
        m.select("matched_control_rate").scalar().alias("matched_control_rate"),
        m.select("matched_lift").scalar().alias("matched_lift"),
        ci[0].alias("lift_lo95"), ci[1].alias("lift_hi95"))


def campaign_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed households, responses and lift as known at the end of each week."""
    arrived = tracking.arrivals(inputs.exposure_lines(spark, data_dir), inputs.visits(spark, data_dir))
    return tracking.weekly_state(inputs.universe(spark, data_dir), arrived)


def household_uplift(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each household's chance of a store visit with and without exposure, and the difference.

    One model is fitted on exposed training rows and one on unexposed ones; both score every row. The scores are stored
    as a table, and the area under the ROC curve of each model on its own group's test rows as another.
    """
    labelled = inputs.labelled(spark, data_dir).select(KEY, *ATTRIBUTES, "exposed", "response").dropna(subset=ATTRIBUTES).distinct()
    rows = materialize(labelled.withColumn("split", assign_split(seed, [KEY, *ATTRIBUTES], SPLIT_WEIGHTS, SPLIT_NAMES)))
    scored = rows
    for exposed, name in ((1, "response_if_exposed"), (0, "response_if_unexposed")):
        train = rows.where((F.col("split") == "train") & (F.col("exposed") == exposed))
        scored = propensity.score(propensity.fit_propensity(rows, "response", train=train), scored, name)
    stored = sinks.write_table(scored.withColumn("uplift", F.col("response_if_exposed") - F.col("response_if_unexposed")), "household_uplift")
    own = F.when(F.col("exposed") == 1, F.col("response_if_exposed")).otherwise(F.col("response_if_unexposed"))
    areas = scores.exact_auc_by(stored.where(F.col("split") == "test").withColumn("own", own), "own", "response", "exposed")
    report = [(e, p + n, auc) for e, (p, n, auc) in sorted(areas.items())]
    sinks.write_table(spark.createDataFrame(report, "exposed int, rows bigint, auc double"), "household_uplift_auc")
    return stored
