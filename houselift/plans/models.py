"""Model jobs: encoders, propensity scores, the surrogate forest and their reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import ATTRIBUTES, KEY, NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES
from ..functions.hashing import assign_split, uniform
from ..operators import features, forest, freetext, propensity, scores
from ..operators.response import type_attributes
from ..session import materialize, output_path
from ..sources import feeds, sinks
from ..sources.tables import EXPOSURE_LINES, UNIVERSE_SOURCES, table_path
from . import inputs

SEED = 42
FOREST_SPLITS = (["train", "test", "validation"], [0.6, 0.2, 0.2])


@dataclass
class PropensityRun:
    rows: DataFrame          # model rows with in_training and probability_1 (checkpointed)
    model: PipelineModel
    label: str


def _model_rows(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return features.model_rows(inputs.flagged(spark, data_dir), label)


def propensity_run(spark: SparkSession, data_dir: str, label: str = "web_only",
                   seed: int = SEED) -> PropensityRun:
    """Fit the categorical logistic model on a seeded ~80% of model rows and score all."""
    return fit_propensity_run(_model_rows(spark, data_dir, label), label, seed)


def fit_propensity_run(rows: DataFrame, label: str, seed: int = SEED) -> PropensityRun:
    rows = materialize(rows.withColumn("in_training", propensity.training_flag(seed)))
    fit = propensity.fit_propensity(rows, label, train=rows.where(F.col("in_training") == 1))
    scored = materialize(propensity.score(fit, rows))
    return PropensityRun(scored, fit.model, label)


def _inputs_fingerprint(spark: SparkSession, data_dir: str) -> int:
    """Changes with the paths, sizes and times of the files that the models are fitted on; their contents are not read."""
    paths = [table_path(data_dir, name) for name in (*UNIVERSE_SOURCES, EXPOSURE_LINES)]
    files = spark.read.format("binaryFile").load(paths).select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    return files.agg(F.coalesce(F.bit_xor("h"), F.lit(0))).first()[0]


def _store_run(spark: SparkSession, data_dir: str, job: str) -> None:
    """Note which inputs the job's stored tables belong to; written after them, so that a run that broke off is not reported on."""
    sinks.write_table(spark.createDataFrame([(_inputs_fingerprint(spark, data_dir),)], "inputs bigint"), f"{job}_run")


def _report(spark: SparkSession, data_dir: str, job: Callable[[SparkSession, str], DataFrame], name: str) -> DataFrame:
    """The report ``name`` of the job's last run; the job runs first unless that run had the same inputs."""
    def at(table: str) -> str:
        return output_path(spark, "tables", table)

    try:
        stored = spark.read.parquet(at(f"{job.__name__}_run")).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is None or stored["inputs"] != _inputs_fingerprint(spark, data_dir):
        job(spark, data_dir)
    return spark.read.parquet(at(name))


def _score_columns(run: PropensityRun) -> DataFrame:
    return run.rows.select(KEY, *ATTRIBUTES, "probability_1", "in_training")


def _auc_rows(spark: SparkSession, run: PropensityRun) -> DataFrame:
    by_set = scores.exact_auc_by(run.rows, "probability_1", run.label, "in_training")
    out = []
    for name, flag in [("training", 1), ("held_out", 0)]:
        pos, neg, auc = by_set.get(flag, (0, 0, None))
        out.append((name, pos + neg, auc))
    schema = T.StructType([T.StructField("row_set", T.StringType()),
                           T.StructField("rows", T.LongType()),
                           T.StructField("auc", T.DoubleType())])
    return spark.createDataFrame(out, schema)


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of web-only exposure per household row, stored with its AUC report."""
    run = propensity_run(spark, data_dir, "web_only")
    sinks.write_table(_auc_rows(spark, run), "propensity_auc_report")
    scores_table = sinks.write_table(_score_columns(run), "propensity_scores")
    _store_run(spark, data_dir, "propensity_scores")
    return scores_table


def propensity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the stored propensity run, on training and held-out rows."""
    return _report(spark, data_dir, propensity_scores, "propensity_auc_report")


def propensity_any_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of exposure on any channel per household row."""
    return _score_columns(propensity_run(spark, data_dir, "exposed"))


def propensity_mle_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood probability of web-only exposure, fitted on every model row."""
    rows = materialize(_model_rows(spark, data_dir, "web_only"))
    fitted = propensity.maximum_likelihood(rows, "web_only")
    return fitted.select(KEY, *ATTRIBUTES, "probability_1")


def free_text_propensity(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Probability of web-only exposure, with the property description read as free text."""
    rows = materialize(_model_rows(spark, data_dir, "web_only").withColumn("in_training", propensity.training_flag(seed)))
    text = "home_property_type"
    fitted = freetext.fit(rows.where(F.col("in_training") == 1), "web_only", [a for a in ATTRIBUTES if a != text], text)
    return freetext.score(fitted, rows).select(KEY, *ATTRIBUTES, "probability_1", "in_training")


def index_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of each attribute level over the model rows."""
    return features.level_index(_model_rows(spark, data_dir, "web_only"))


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each attribute level in the one-hot feature vector."""
    return features.feature_layout(features.level_index(_model_rows(spark, data_dir, "web_only")))


# Surrogate forest ------------------------------------------------------------------------

@dataclass
class SurrogateRun:
    rows: DataFrame          # propensity rows with split and ps (checkpointed)
    model: PipelineModel


def surrogate_run(spark: SparkSession, data_dir: str, num_trees: int = forest.NUM_TREES,
                  seed: int = SEED) -> tuple[PropensityRun, SurrogateRun]:
    prop = propensity_run(spark, data_dir, "web_only", seed)
    return prop, fit_surrogate_run(prop, num_trees, seed)


def surrogate_rows(prop: PropensityRun, seed: int = SEED) -> DataFrame:
    names, weights = FOREST_SPLITS
    return materialize(prop.rows.select(KEY, *ATTRIBUTES, "probability_1").withColumn(
        "split", assign_split(seed + 1, [KEY, *ATTRIBUTES], weights, names)))


def fit_surrogate_run(prop: PropensityRun, num_trees: int = forest.NUM_TREES, seed: int = SEED) -> SurrogateRun:
    rows = surrogate_rows(prop, seed)
    model = forest.fit_surrogate(rows.where(F.col("split") == "train"), "probability_1",
                                 NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES, num_trees=num_trees, seed=seed)
    scored = materialize(forest.predict(model, rows))
    return SurrogateRun(scored, model)


def surrogate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest imitation of the propensity score for every row; model, metrics and importance stored."""
    _, run = surrogate_run(spark, data_dir)
    path = output_path(spark, "models", "surrogate_forest")
    run.model.write().overwrite().save(path)
    test = run.rows.where(F.col("split") == "test")
    sinks.write_table(forest.regression_metrics(test, "ps", "probability_1"), "surrogate_metrics")
    sinks.write_table(forest.importances(path, ATTRIBUTES), "surrogate_importance")
    scores_table = sinks.write_table(run.rows.select(KEY, *ATTRIBUTES, "split", "ps"), "surrogate_scores")
    _store_run(spark, data_dir, "surrogate_scores")
    return scores_table


def forest_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the stored surrogate forest against the propensity score on test rows."""
    return _report(spark, data_dir, surrogate_scores, "surrogate_metrics")


def variable_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution of each attribute to the stored surrogate forest."""
    return _report(spark, data_dir, surrogate_scores, "surrogate_importance")


def forest_out_of_bag_error(spark: SparkSession, data_dir: str, num_trees: int = forest.NUM_TREES, seed: int = SEED) -> DataFrame:
    """Error of the surrogate forest on training rows by trees that never saw them, beside its error on test rows."""
    rows = surrogate_rows(propensity_run(spark, data_dir, "web_only", seed), seed)
    share = F.floor(uniform(seed + 2, [KEY, *ATTRIBUTES]) * forest.SHARES)
    return forest.out_of_bag_error(rows, "probability_1", share, NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES, num_trees, seed=seed)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both models, load them in a new session and score the model rows again.

    The fitted scores are stored as a table first; the new session reads that
    table and scores it with the loaded models, so the comparison never
    leaves the cluster.
    """
    prop, sur = surrogate_run(spark, data_dir)
    p_path = output_path(spark, "models", "propensity")
    s_path = output_path(spark, "models", "surrogate_forest")
    prop.model.write().overwrite().save(p_path)
    sur.model.write().overwrite().save(s_path)
    sinks.write_table(sur.rows.select(KEY, *ATTRIBUTES,
                                      F.col("probability_1").alias("probability_1_fitted"),
                                      F.col("ps").alias("ps_fitted")), "model_scores_fitted")
    fresh = spark.newSession()
    rows = fresh.table("model_scores_fitted")
    loaded_p = propensity.score(PipelineModel.load(p_path), rows, "probability_1_loaded")
    loaded = forest.predict(PipelineModel.load(s_path), loaded_p, "ps_loaded")
    return loaded.select(KEY, *ATTRIBUTES, "probability_1_fitted", "probability_1_loaded",
                         "ps_fitted", "ps_loaded")


def score_new_households(spark: SparkSession, data_dir: str, num_trees: int = forest.NUM_TREES) -> DataFrame:
    """Propensity scores of households that the fitted models have never seen.

    Households of the first source are known: both models are fitted on their
    rows and saved. A new session loads the forest and scores the rows of
    the households that only the second source has. Unseen attribute values are
    scored as the rarest level.
    """
    known = inputs.sources(spark, data_dir)["universe_a"].select(KEY).distinct()
    prop = fit_propensity_run(_model_rows(spark, data_dir, "web_only").join(known, KEY, "left_semi"), "web_only")
    prop.model.write().overwrite().save(output_path(spark, "models", "known_households_propensity"))
    path = output_path(spark, "models", "known_households_forest")
    fit_surrogate_run(prop, num_trees).model.write().overwrite().save(path)
    new = type_attributes(inputs.universe(spark, data_dir).select(KEY, *ATTRIBUTES)).join(known, KEY, "left_anti")
    sinks.write_table(new.dropna().distinct(), "new_households")
    scored = forest.predict(PipelineModel.load(path), spark.newSession().table("new_households"))
    return sinks.write_table(scored, "new_household_scores")


def score_feed_surrogate(spark: SparkSession, data_dir: str, num_trees: int = forest.NUM_TREES,
                         seed: int = SEED) -> DataFrame:
    """Surrogate forest of p1 on the four numeric attributes of complete score-feed rows."""
    complete = scores.complete_rows(feeds.scan_scores(inputs.score_lines(spark, data_dir)))
    names, weights = FOREST_SPLITS
    rows = materialize(complete.select(KEY, *NUMERIC_ATTRIBUTES, "p1").withColumn(
        "split", assign_split(seed, [KEY, *NUMERIC_ATTRIBUTES, "p1"], weights, names)))
    model = forest.fit_surrogate(rows.where(F.col("split") == "train"), "p1", NUMERIC_ATTRIBUTES,
                                 num_trees=num_trees, seed=seed)
    path = output_path(spark, "models", "score_feed_forest")
    model.write().overwrite().save(path)
    scored = materialize(forest.predict(model, rows))
    sinks.write_table(forest.regression_metrics(scored.where(F.col("split") == "test"), "ps", "p1"),
                      "score_feed_surrogate_metrics")
    sinks.write_table(forest.importances(path, NUMERIC_ATTRIBUTES),
                      "score_feed_surrogate_importance")
    return scored.select(KEY, *NUMERIC_ATTRIBUTES, "p1", "split", "ps")


def logistic_split_tables(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Typed flagged rows split 20/20/60 into train, test and holdout, each stored de-duplicated."""
    flagged = inputs.flagged(spark, data_dir)
    names, weights = ["train", "test", "holdout"], [0.2, 0.2, 0.6]
    part = assign_split(seed, [KEY, *ATTRIBUTES], weights, names)
    typed = type_attributes(flagged.withColumn("part", part)).drop(*TEXT_ATTRIBUTES)
    typed = materialize(typed.distinct())
    stored = []
    for name in names:
        t = sinks.write_table(typed.where(F.col("part") == name).drop("part"),
                              f"logistic_{name}")
        stored.append(t.withColumn("part", F.lit(name)))
    out = stored[0]
    for s in stored[1:]:
        out = out.unionByName(s)
    return out
