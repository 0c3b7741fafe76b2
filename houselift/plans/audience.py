"""Jobs on the universe and the exposure feeds.

Every job is a function of ``(spark, data_dir)`` returning a DataFrame;
jobs whose purpose is a stored result also write it (tables in the session
catalog, exports under the output folder, see :mod:`houselift.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY
from ..operators import exposure, universe as uni
from ..session import output_path
from ..sources import feeds, sinks
from . import inputs

SKETCH_LG_K = 14
UNIVERSE_TABLE = "household_universe"
EXPOSURE_TABLE = "exposure_flags"


def household_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete rows of both sources, stored as a table (replaced on rerun)."""
    return sinks.write_table(inputs.universe(spark, data_dir), UNIVERSE_TABLE)


def household_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per household with its sources' disagreements settled, stored as a table."""
    return sinks.write_table(uni.household_master(inputs.sources(spark, data_dir)), "household_master")


def exposure_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feed exposure flags of every universe row, stored as a table and as CSV."""
    stored = sinks.write_table(inputs.flagged(spark, data_dir), EXPOSURE_TABLE)
    sinks.write_csv(stored, output_path(spark, "exports", EXPOSURE_TABLE + "_csv"))
    return stored


def exposure_from_folders(universe: DataFrame, folders: dict[str, str]) -> DataFrame:
    """Exposure flags from delivered text folders (feed name to path), stored as a table and as CSV."""
    spark = universe.sparkSession
    flags = exposure.flag_exposure(universe, feeds.read_feed_folders(spark, folders))
    stored = sinks.write_table(flags, "exposure_from_folders")
    sinks.write_csv(stored, output_path(spark, "exports", "exposure_from_folders_csv"))
    return stored


def audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct households and well-formed lines per exposure feed."""
    return exposure.audience_counts(inputs.exposure_lines(spark, data_dir))


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """HyperLogLog sketch estimate of distinct values (DataSketches, 2^lg_k buckets).

    Small groups stay in the sketch's exact list mode; large ones have a
    relative standard error of about 1.04 / sqrt(2^lg_k) (0.8 % at lg_k 14),
    from a state of a few kilobytes per group. Partial sketches merge across
    tasks, so the estimate costs one pass with no shuffle of the values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def audience_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct households per feed, within 5 % of the exact count."""
    hh = feeds.exposure_households(inputs.exposure_lines(spark, data_dir))
    lines = inputs.exposure_lines(spark, data_dir).select("feed").distinct()
    est = hh.groupBy("feed").agg(distinct_estimate(KEY).alias("households_estimate"))
    return (lines.join(est, "feed", "left")
            .select("feed", F.coalesce("households_estimate", F.lit(0.0)).alias("households_estimate")))


def exposure_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe rows and households per combination of feed flags."""
    return exposure.segment_counts(inputs.flagged(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households present in two or more feeds."""
    return exposure.feed_overlap(inputs.exposure_lines(spark, data_dir),
                                 inputs.universe(spark, data_dir))


def feed_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed households lost because they have no universe row."""
    return exposure.feed_orphans(inputs.exposure_lines(spark, data_dir),
                                 inputs.universe(spark, data_dir))


def market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed households and lines per feed and market."""
    return exposure.market_reach(inputs.exposure_scan(spark, data_dir),
                                 inputs.markets(spark, data_dir))


def market_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct households per known market over all feeds, within 5 %."""
    scanned = inputs.exposure_scan(spark, data_dir).where(F.col(KEY).isNotNull())
    names = inputs.markets(spark, data_dir).select(F.col("market_code").alias("market"),
                                                   "market_name")
    est = scanned.groupBy("market").agg(distinct_estimate(KEY).alias("households_estimate"))
    return (est.join(F.broadcast(names), "market")
            .select(F.col("market").alias("market_code"), "market_name", "households_estimate"))


def exposure_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure time range and unreadable or reversed lines per feed."""
    return exposure.window_stats(inputs.exposure_scan(spark, data_dir))


def household_exposure_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last exposure, markets and feeds per exposed household."""
    return exposure.household_span(inputs.exposure_scan(spark, data_dir))


def daily_new_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach curve per feed: new and cumulative households per day."""
    return exposure.daily_new_exposures(inputs.exposure_scan(spark, data_dir))


def feed_delivery_summary(spark: SparkSession, data_dir: str, lateness_days: float = 7.0) -> DataFrame:
    """Lines, well-formed lines, arrival times and late lines per delivered file."""
    return exposure.delivery_summary(inputs.exposure_lines(spark, data_dir), lateness_days)


def exposure_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the well-formed exposure lines; malformed lines are stored aside."""
    lines = inputs.exposure_lines(spark, data_dir)
    sinks.write_table(feeds.exposure_rejects(lines), "exposure_feed_rejects")
    return feeds.scan_exposure(lines)


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, short, long, well-formed and empty-field line counts per feed."""
    return exposure.feed_quality(inputs.exposure_lines(spark, data_dir))


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw attribute value per source with row and household counts."""
    return uni.attribute_profile(inputs.sources(spark, data_dir))


def attribute_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw numeric attribute values that do not read cleanly as integers."""
    return uni.cast_audit(inputs.sources(spark, data_dir))


def universe_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households with several universe rows and the attributes that differ."""
    return uni.conflicts(inputs.universe(spark, data_dir))


def universe_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households in the first source only, the second only, or both."""
    src = inputs.sources(spark, data_dir)
    a, b = src["universe_a"], src["universe_b"]
    return uni.source_overlap(a, b, uni.build_universe([a, b]))


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` exposure-flagged universe rows in a total order."""
    flagged = inputs.flagged(spark, data_dir)
    order = [KEY, *[c for c in uni.COLUMNS if c != KEY]]
    return flagged.orderBy(*order).limit(n)


def region_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed households and feed lines per market region and feed.

    Lines whose market code matches no market fall in region NULL.
    """
    scanned = inputs.exposure_scan(spark, data_dir).where(F.col(KEY).isNotNull())
    regions = inputs.markets(spark, data_dir).select(F.col("market_code").alias("market"), "region")
    return (scanned.join(F.broadcast(regions), "market", "left")
            .groupBy("region", "feed")
            .agg(F.count_distinct(KEY).alias("households"), F.count(F.lit(1)).alias("lines")))
