"""Jobs on store visits and the response label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import ATTRIBUTES, FEEDS, KEY
from ..operators import exposure, response, trips
from ..operators.eventstudy import event_study
from ..operators.models import class_weights
from ..operators.universe import complete_cases, union_sources
from ..functions.parsing import fields
from ..session import materialize, output_path
from ..sources import sinks
from ..sources.feeds import line_shape
from . import inputs

LABEL_EXPORTS = "response_labels_csv"


def response_labels(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Response-labelled, typed universe rows with a 60/20/20 split.

    The labelled rows are stored once; each split is then exported from the
    stored table as one CSV file with a header, replacing earlier exports.
    """
    stored = sinks.write_table(inputs.labelled(spark, data_dir, seed), "response_labels")
    for name in response.SPLIT_NAMES:
        part = stored.where(F.col("split") == F.lit(name)).drop("split")
        sinks.write_single_csv(part, output_path(spark, "exports", LABEL_EXPORTS, name))
    return stored


def visit_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits and households per duration class."""
    return response.duration_profile(inputs.visits(spark, data_dir))


def qualifying_visits_per_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households per number of qualifying visits."""
    return response.qualifying_distribution(inputs.visits(spark, data_dir))


def top_visiting_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten households with most qualifying visits."""
    return response.top_households(inputs.visits(spark, data_dir), 10)


def market_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly visits, qualifying visits and households per market."""
    return response.market_weekly(inputs.visits(spark, data_dir), inputs.markets(spark, data_dir))


def store_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trips joined from overlapping sightings by wifi, app and till."""
    return trips.store_trips(inputs.visits(spark, data_dir))


def household_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit totals for every universe household."""
    return response.household_visits(inputs.universe(spark, data_dir), inputs.visits(spark, data_dir))


def time_to_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from first exposure to the first qualifying visit at or after it."""
    span = exposure.household_span(inputs.exposure_scan(spark, data_dir))
    return response.time_to_first_visit(span, inputs.visits(spark, data_dir))


def visit_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly visit rates around the first exposure, against unexposed households on the same dates."""
    span = exposure.household_span(inputs.exposure_scan(spark, data_dir))
    return event_study(inputs.universe(spark, data_dir), span, inputs.visits(spark, data_dir))


def late_visit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows arriving more than 48 hours after the visit, per arrival day and source."""
    return response.late_arrivals(inputs.visits(spark, data_dir), 48.0)


def response_rate_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rates of exposed and unexposed universe rows."""
    return response.rates_by(inputs.labelled(spark, data_dir), ["exposed"])


def response_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate and lift against the unexposed, per channel combination."""
    rates = response.rates_by(inputs.labelled(spark, data_dir), FEEDS)
    zero = F.col("tv_only") + F.col("web_only") + F.col("tv_and_web") == 0
    r0 = F.max(F.when(zero, F.col("response_rate"))).over(Window.partitionBy())  # over at most eight rows
    lift = (F.when(zero, F.lit(0.0))
            .when(r0 != 0, (F.col("response_rate") - r0) / r0))
    return rates.select(*FEEDS, "rows", "responders", "response_rate",
                        lift.alias("lift_vs_unexposed"))


def naive_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted relative and absolute lift of exposed over unexposed rows."""
    return response.naive_lift(inputs.labelled(spark, data_dir))


def channel_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of each channel's households over unexposed households with the same attributes."""
    return response.channel_lift(inputs.labelled(spark, data_dir))


def attribute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure, web exposure and response rates per attribute level."""
    return response.attribute_rates(inputs.labelled(spark, data_dir))


def post_exposure_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rates counting only qualifying visits at or after exposure start.

    Per household only the latest qualifying visit start matters ("is there a
    qualifying visit at or after the start time" is "is the latest one at or
    after it"), so visits reduce to one row per household before the join.
    """
    labelled = inputs.labelled(spark, data_dir)
    span = exposure.household_span(inputs.exposure_scan(spark, data_dir)).select(KEY, "first_exposed")
    campaign_start = span.select(F.min("first_exposed")).scalar()
    latest = (inputs.visits(spark, data_dir).where(response.qualifies())
              .groupBy(KEY).agg(F.max("visit_start").alias("_latest")))
    rows = (labelled.select(KEY, "exposed")
            .join(span, KEY, "left")
            .join(latest, KEY, "left"))
    start = F.when((F.col("exposed") == 1) & F.col("first_exposed").isNotNull(),
                   F.col("first_exposed")).otherwise(campaign_start)
    post = F.coalesce(F.col("_latest") >= start, F.lit(False)).cast("int")
    per = (rows.groupBy("exposed").agg(F.count(F.lit(1)).alias("rows"),
                                       F.sum(post).cast("bigint").alias("responders"))
           .withColumn("response_rate", F.col("responders") / F.col("rows")))
    both = Window.partitionBy()  # over the two result rows
    e = F.max(F.when(F.col("exposed") == 1, F.col("response_rate"))).over(both)
    u = F.max(F.when(F.col("exposed") == 0, F.col("response_rate"))).over(both)
    lift = F.when(u != 0, (e - u) / u)
    return per.select("exposed", "rows", "responders", "response_rate", lift.alias("lift"))


def visit_duration_quantiles_approx(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of qualifying durations per market.

    ``percentile_approx`` keeps a Greenwald-Khanna summary of relative rank
    error 1/accuracy per market and merges partial summaries across tasks, so
    a busy market costs a bounded state, not a sort of all its visits.
    """
    v = inputs.visits(spark, data_dir).distinct().where(response.qualifies())
    q = F.percentile_approx("visit_duration_minutes", [0.5, 0.9], accuracy)
    return (v.groupBy("market").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
            .select("market", "visits", F.col("_q")[0].alias("median_estimate"),
                    F.col("_q")[1].alias("p90_estimate")))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights for the response label: minority up-weighted to the majority's total."""
    return class_weights(inputs.labelled(spark, data_dir), "response")


def measurement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts surviving each stage from source rows to responding households.

    Four single-pass aggregates: the sources, the universe (checkpointed once
    and reused by the later stages), the feed lines, and the labelled rows.
    """
    union = union_sources(list(inputs.sources(spark, data_dir).values()))
    complete = F.lit(True)
    for a in ATTRIBUTES:
        complete = complete & F.col(a).isNotNull()
    src = union.agg(F.count(F.lit(1)).alias("source_rows"), F.count_if(complete).alias("complete_rows"))
    uni = materialize(complete_cases(union).distinct())
    u = uni.agg(F.count(F.lit(1)).alias("universe_rows"), F.count_distinct(KEY).alias("universe_households"))
    lines = inputs.exposure_lines(spark, data_dir)
    ok = line_shape("line", 4) == F.lit("ok")
    first = F.get(fields("line"), 0)
    feed = lines.agg(F.count(F.lit(1)).alias("feed_lines"), F.count_if(ok).alias("well_formed_lines"),
                     F.count_distinct(F.when(ok & (first != F.lit("")), first)).alias("feed_households"))
    labelled = response.response_labels(exposure.flag_exposure(uni, lines), inputs.visits(spark, data_dir))
    lab = labelled.agg(
        F.count_distinct(F.when(F.col("exposed") == 1, F.col(KEY))).alias("exposed_households"),
        F.count_distinct(F.when(F.col("response") == 1, F.col(KEY))).alias("responding_households"))
    stages = {"source_rows": src, "complete_rows": src, "universe_rows": u, "universe_households": u,
              "feed_lines": feed, "well_formed_lines": feed, "feed_households": feed,
              "exposed_households": lab, "responding_households": lab}
    out = None
    for stage, agg in stages.items():
        row = agg.select(F.lit(stage).alias("stage"), F.col(stage).cast("bigint").alias("n"))
        out = row if out is None else out.unionByName(row)
    return out
