"""Single steps of the measurement as jobs of their own.

Each job applies one building block to the input tables, so a step can be run,
inspected and checked on its own: scans and sinks, projections and filters,
the joins, distinct sets, lift statistics, splits, casts and encoders.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import ATTRIBUTES, FEEDS, KEY, NUMERIC_ATTRIBUTES
from ..operators import exposure, features, propensity, response, scores
from ..operators import universe as uni
from ..session import materialize, output_path
from ..sources import feeds, sinks
from ..sources.tables import read_table, register_views
from . import inputs
from .models import propensity_run



def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first demographic source, projected to the universe columns."""
    return read_table(spark, data_dir, "universe_a", uni.COLUMNS)


def temp_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows of both sources, selected through temporary views and Spark SQL."""
    register_views(spark, data_dir, ["universe_a", "universe_b"])
    cols = ", ".join(uni.COLUMNS)
    cond = " AND ".join(f"{a} IS NOT NULL" for a in ATTRIBUTES)
    spark.sql(f"SELECT {cols} FROM universe_a UNION ALL SELECT {cols} FROM universe_b") \
        .createOrReplaceTempView("universe_sources")
    return spark.sql(f"SELECT * FROM universe_sources WHERE {cond}")


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The universe stored as an external Parquet table at a given path, read back."""
    return sinks.write_table(inputs.universe(spark, data_dir), "household_universe_external",
                             path=output_path(spark, "tables", "household_universe_external"))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure flags written as multi-part CSV with a header and read back."""
    flagged = inputs.flagged(spark, data_dir)
    path = output_path(spark, "exports", "exposure_flags_multi_csv")
    sinks.write_csv(flagged, path)
    return sinks.read_csv(spark, path, flagged.schema)


def single_file_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response labels as one CSV file for each of the three splits, read back with their split."""
    labelled = materialize(inputs.labelled(spark, data_dir))
    line_breaks = sinks.has_line_breaks(labelled)
    parts = []
    for name in response.SPLIT_NAMES:
        part = labelled.where(F.col("split") == name).drop("split")
        path = output_path(spark, "exports", "response_single_csv", name)
        sinks.write_single_csv(part, path)
        parts.append(sinks.read_csv(spark, path, part.schema, line_breaks).withColumn("split", F.lit(name)))
    return reduce(DataFrame.unionByName, parts)


def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure feeds written as pipe-delimited part files per feed, read back by position."""
    lines = inputs.exposure_lines(spark, data_dir)
    root = output_path(spark, "feeds", "exposure")
    lines.select("feed", F.col("line").alias("value")).write.mode("overwrite") \
        .partitionBy("feed").text(root)
    read = spark.read.text(root).select("feed", F.input_file_name().alias("file_name"),
                                        F.col("value").alias("line"))
    return feeds.well_formed(read, 4).select("feed", *feeds.positional("line", feeds.EXPOSURE_FIELDS))


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and six attributes of the second source."""
    return read_table(spark, data_dir, "universe_b").select(*uni.COLUMNS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visiting households with the key renamed for a join by another name."""
    return inputs.visits(spark, data_dir).select(KEY).distinct().withColumnRenamed(KEY, "visitor_id")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged universe rows without the per-feed flags."""
    return inputs.flagged(spark, data_dir).drop(*FEEDS)


def literal_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct households of each feed with a constant 1 marker named after the feed."""
    hh = feeds.exposure_households(inputs.exposure_lines(spark, data_dir)).distinct()
    return hh.withColumn("flag", F.lit(1))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows with all six attributes present (repeats kept)."""
    return uni.complete_cases(uni.union_sources(list(inputs.sources(spark, data_dir).values())))


def not_null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows with an income value."""
    rows = uni.union_sources(list(inputs.sources(spark, data_dir).values()))
    return rows.where(F.col("estimated_hh_income").isNotNull())


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of 30 to 240 minutes, both ends included."""
    return inputs.visits(spark, data_dir).where(response.qualifies())


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe rows left-joined to feed flags, unmatched flags set to 0."""
    u = inputs.universe(spark, data_dir)
    return (u.join(exposure.feed_flags(inputs.exposure_lines(spark, data_dir)), KEY, "left")
            .fillna(0, subset=FEEDS))


def exposure_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each universe row's overall exposure status."""
    return inputs.flagged(spark, data_dir).select(*uni.COLUMNS, "exposed")


def match_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct universe households with 1 when they have a qualifying visit."""
    ids = inputs.universe(spark, data_dir).select(KEY).distinct()
    return response.label_response(ids, inputs.visits(spark, data_dir))


def broadcast_flag_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe with one flag per feed by chained left joins to each feed's key set.

    Adaptive execution broadcasts the key sets that turn out small. Rows stay one per universe row.
    """
    out = inputs.universe(spark, data_dir)
    hh = feeds.exposure_households(inputs.exposure_lines(spark, data_dir))
    for f in FEEDS:
        out = out.join(hh.where(F.col("feed") == f).select(KEY).distinct().withColumn(f, F.lit(1)), KEY, "left")
    out = out.fillna(0, subset=FEEDS)
    return out.withColumn("exposed", exposure.exposure_status())


def response_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged universe rows left-joined to distinct visiting households."""
    return response.label_response(inputs.flagged(spark, data_dir), inputs.visits(spark, data_dir))


def score_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-feed probabilities put back beside the universe attributes (inner join).

    A household can have several rows that differ in their attributes; each gets
    the score computed from its own. Rows with an unreadable number get none.
    """
    kept = scores.kept_rows(feeds.scan_scores(inputs.score_lines(spark, data_dir)))
    own = [KEY, *NUMERIC_ATTRIBUTES]
    return response.type_attributes(inputs.universe(spark, data_dir)).join(kept.select(*own, "p1").distinct(), own)


def _row_id() -> F.Column:
    """A row id from the row's own values: stable under recomputation."""
    return F.md5(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                         for c in feeds.SCORE_COLUMNS]))


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct score-feed rows with an id computed from their values."""
    rows = scores.without_position(feeds.scan_scores(inputs.score_lines(spark, data_dir))).distinct()
    return rows.withColumn("row_id", _row_id())


def prediction_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions and inputs re-attached by a row id assigned once (full outer join)."""
    rows = row_id(spark, data_dir)
    preds = rows.select("row_id", "predict", "p1")
    attrs = rows.select("row_id", KEY, "estimated_hh_income", "household_size", "number_adults",
                        "number_children")
    return attrs.join(preds, "row_id", "full")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows with exact repeats removed."""
    return uni.union_sources(list(inputs.sources(spark, data_dir).values())).distinct()


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of households of each feed."""
    return feeds.exposure_households(inputs.exposure_lines(spark, data_dir)).distinct()


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of both sources."""
    return uni.union_sources(list(inputs.sources(spark, data_dir).values()))


def _lift(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.lift import lift_summary
    return lift_summary(inputs.lift_lines(spark, data_dir))


def lift_five_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: minimum, quartiles and maximum of lift."""
    return _lift(spark, data_dir).select("run", "minimum", "q1", "q2", "q3", "maximum")


def lift_interval_95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: 95% percentile interval of lift and its mean."""
    return _lift(spark, data_dir).select("run", F.col("lo95").alias("lo"), "average",
                                         F.col("hi95").alias("hi"))


def lift_interval_90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: 90% percentile interval of lift and its mean."""
    return _lift(spark, data_dir).select("run", F.col("lo90").alias("lo"), "average",
                                         F.col("hi90").alias("hi"))


def max_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the highest iteration number, compared as an integer."""
    return _lift(spark, data_dir).select("run", "max_iteration")


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the response labels per 60/20/20 split."""
    return inputs.labelled(spark, data_dir).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def split_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with the seeded 80/20 training flag."""
    rows = features.model_rows(inputs.flagged(spark, data_dir), "web_only")
    return rows.withColumn("in_training", propensity.training_flag(42))


def cast_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe rows with the four numeric attributes read as int."""
    return response.type_attributes(inputs.universe(spark, data_dir))


def split_and_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift lines split on '|' and parsed by position, with a usable flag."""
    return feeds.lift_checked(inputs.lift_lines(spark, data_dir)).drop("line")


def one_hot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model row and attribute, the slot set in that attribute's one-hot block."""
    rows = features.model_rows(inputs.flagged(spark, data_dir), "web_only")
    indexed = features.fit_encoder(rows).stages[0].transform(features.with_text(rows))
    parts = [F.struct(F.lit(a).alias("attribute"), F.col(i).cast("int").alias("slot"))
             for a, i in zip(ATTRIBUTES, features.index_names(ATTRIBUTES))]
    return indexed.select(KEY, *ATTRIBUTES, F.inline(F.array(*parts)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model row, the positions set in the assembled feature vector."""
    rows = features.model_rows(inputs.flagged(spark, data_dir), "web_only")
    indexer = features.fit_encoder(rows).stages[0]
    starts = [0, *accumulate(len(levels) for levels in indexer.labelsArray)]
    places = [(F.col(i) + start).cast("int") for i, start in zip(features.index_names(ATTRIBUTES), starts)]
    return indexer.transform(features.with_text(rows)).select(
        KEY, *ATTRIBUTES, F.explode(F.array(*places)).alias("position"))


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with margin, class probabilities and predicted class at 0.5."""
    run = propensity_run(spark, data_dir, "web_only")
    scored = run.model.transform(features.with_text(run.rows.drop("probability_1")))
    return scored.select(KEY, *ATTRIBUTES, "web_only",
                         vector_to_array("rawPrediction")[1].alias("margin"),
                         propensity.bounded(vector_to_array("probability")[0]).alias("probability_0"),
                         propensity.bounded(vector_to_array("probability")[1]).alias("probability_1"),
                         F.col("prediction").cast("int").alias("prediction"))


def vector_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability vector of the fitted model expanded into one column per class."""
    return logistic_score(spark, data_dir).select(KEY, *ATTRIBUTES, "probability_0", "probability_1")


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the fitted logistic regression: width, iterations and final loss."""
    run = propensity_run(spark, data_dir, "web_only")
    lr = run.model.stages[-1]
    summary = lr.summary
    schema = T.StructType([T.StructField("features", T.IntegerType()),
                           T.StructField("iterations", T.IntegerType()),
                           T.StructField("final_loss", T.DoubleType()),
                           T.StructField("intercept", T.DoubleType())])
    return spark.createDataFrame([(lr.numFeatures, summary.totalIterations,
                                   float(summary.objectiveHistory[-1]), float(lr.intercept))], schema)
