"""Jobs on the earlier propensity score feed: scan, validation and score-based lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import KEY
from ..operators import matching, response, scores
from ..operators.lift import resampled_lift
from ..session import materialize
from ..sources import feeds, sinks
from . import inputs

CALIPER = 0.01


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.scan_scores(inputs.score_lines(spark, data_dir))


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.kept_rows(_scanned(spark, data_dir))


def _responders(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.responders(inputs.visits(spark, data_dir))


def score_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the twelve-field score lines; other lines stored aside."""
    lines = inputs.score_lines(spark, data_dir)
    sinks.write_table(feeds.score_rejects(lines), "score_feed_rejects")
    return feeds.scan_scores(lines)


def drop_any_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows with every field present: the cleaning step before fitting on the feed."""
    return scores.complete_rows(_scanned(spark, data_dir))


def score_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each rule linking probabilities, class, flags and status."""
    return scores.consistency(_scanned(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean p1 against observed exposure per tenth of the score range."""
    return scores.calibration(_kept(spark, data_dir))


def common_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ranges of exposed and unexposed rows and rows outside the other's range."""
    return scores.common_support(_kept(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class against exposure status."""
    return scores.confusion(scores.without_position(_scanned(spark, data_dir)).distinct())


def roc_auc_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of p1 against exposure status."""
    pos, neg, auc = scores.exact_auc(_kept(spark, data_dir), "p1", "exposurestatus")
    schema = T.StructType([T.StructField("positives", T.LongType()),
                           T.StructField("negatives", T.LongType()),
                           T.StructField("auc", T.DoubleType())])
    return spark.createDataFrame([(pos, neg, auc)], schema)


def propensity_strata_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift within five strata of the given exposure score."""
    return scores.strata(_kept(spark, data_dir), _responders(spark, data_dir), 5)


def ipw_lift(spark: SparkSession, data_dir: str, trim: float = 0.01) -> DataFrame:
    """Lift from inverse-probability-weighted response rates."""
    rows = (scores.without_position(_scanned(spark, data_dir)).distinct()
            .where(F.col(KEY).isNotNull() & F.col("exposurestatus").isin(0, 1)))
    return scores.inverse_probability_lift(rows, _responders(spark, data_dir), trim)


def _pairs(kept: DataFrame, caliper: float) -> DataFrame:
    exposed = kept.where(F.col("exposurestatus") == 1).select(KEY, "p1")
    controls = kept.where(F.col("exposurestatus") == 0).select(KEY, "p1")
    m = scores.nearest_controls(exposed, controls, "p1", caliper)
    return m.select(F.col(KEY).alias("exposed_household_id"), F.col("p1").alias("exposed_p1"),
                    F.col("control_id").alias("control_household_id"),
                    F.col("control_score").alias("control_p1"), "distance")


def propensity_matching(spark: SparkSession, data_dir: str, caliper: float = CALIPER) -> DataFrame:
    """Nearest unexposed household by score for each exposed row, within a caliper."""
    return _pairs(_kept(spark, data_dir), caliper)


def _matched_sets(spark: SparkSession, data_dir: str, kept: DataFrame, caliper: float) -> DataFrame:
    """One row per control with its pairs and the responses of both sides."""
    r = _responders(spark, data_dir).withColumn("_r", F.lit(1))
    answered = _pairs(kept, caliper).join(r.withColumnRenamed(KEY, "exposed_household_id"), "exposed_household_id", "left") \
        .withColumn("response", F.coalesce("_r", F.lit(0)))
    return scores.matched_sets(answered, r.select(KEY), "control_household_id")


def _lift() -> F.Column:
    return F.when((F.col("control_rate") != 0) & (F.col("pairs") > 0),
                  (F.col("exposed_rate") - F.col("control_rate")) / F.col("control_rate"))


def matched_lift(spark: SparkSession, data_dir: str, caliper: float = CALIPER) -> DataFrame:
    """Lift of exposed households over their score-matched controls."""
    kept = _kept(spark, data_dir)
    one = scores.matched_rates(_matched_sets(spark, data_dir, kept, caliper))
    exposed_rows = kept.where(F.col("exposurestatus") == 1).select(F.count(F.lit(1))).scalar()
    return one.select("pairs", (exposed_rows - F.col("pairs")).alias("unmatched"),
                      "exposed_rate", "control_rate", _lift().alias("lift"))


def matched_lift_interval(spark: SparkSession, data_dir: str, caliper: float = CALIPER, draws: int = 5000, seed: int = 7) -> DataFrame:
    """The matched lift with bootstrap intervals that draw each control with all its pairs, one row."""
    sets = materialize(_matched_sets(spark, data_dir, _kept(spark, data_dir), caliper))
    drawn = resampled_lift(sets, draws, seed).agg(F.avg("lift").alias("average"), F.percentile("lift", [0.025, 0.975, 0.05, 0.95]).alias("ends"))
    ends = drawn.select("ends").scalar()
    return scores.matched_rates(sets).select(
        "pairs", sets.select(F.count(F.lit(1))).scalar().alias("controls"), _lift().alias("lift"), drawn.select("average").scalar().alias("average"),
        *[ends[i].alias(name) for i, name in enumerate(("lo95", "hi95", "lo90", "hi90"))])


def greedy_matching_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one matching on the score, without reuse of controls, inside independent score blocks."""
    pairs = matching.match_within_blocks(_kept(spark, data_dir), "p1", "exposurestatus")
    return pairs.withColumnsRenamed({"exposed_score": "exposed_p1", "control_score": "control_p1"})


def matching_balance(spark: SparkSession, data_dir: str, caliper: float = CALIPER) -> DataFrame:
    """Standardised attribute differences between exposed rows and controls, before and after matching."""
    kept = materialize(_kept(spark, data_dir))
    exposed = kept.where(F.col("exposurestatus") == 1).select(KEY, "p1", *scores.NUMERIC)
    controls = kept.where(F.col("exposurestatus") == 0).select(KEY, "p1")
    pairs = materialize(scores.nearest_controls(exposed, controls, "p1", caliper))
    return matching.balance(kept, pairs, scores.NUMERIC, "p1", "exposurestatus")
