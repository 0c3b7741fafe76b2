"""Exposure: which universe households each feed reached, and feed diagnostics.

Feed households are the first field of well-formed lines, compared exactly.
Flags are computed once per feed household with a single aggregation and
then joined to the universe, instead of one join per feed: the universe is
scanned once and the join side is already one row per household.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import FEEDS, KEY
from ..functions.parsing import days_between, fields, utc_date, utc_timestamp
from ..sources.feeds import exposure_households, line_shape


def feed_flags(lines: DataFrame, feeds: list[str] = FEEDS) -> DataFrame:
    """One row per feed household with a 0/1 column per feed."""
    hh = exposure_households(lines)
    return hh.groupBy(KEY).agg(*[
        F.max(F.when(F.col("feed") == F.lit(f), F.lit(1)).otherwise(F.lit(0))).alias(f)
        for f in feeds])


def exposure_status(flags: list[str] = FEEDS) -> F.Column:
    """0 when every flag is 0, else 1 (flags must already be filled)."""
    return F.greatest(*[F.col(f) for f in flags]).cast("int")


def flag_exposure(universe: DataFrame, lines: DataFrame, feeds: list[str] = FEEDS) -> DataFrame:
    """Universe rows with one 0/1 flag per feed and ``exposed``.

    Feed households outside the universe are dropped by the left join; the
    row count equals the universe's. Unmatched flags are filled with 0.
    """
    joined = universe.join(feed_flags(lines, feeds), KEY, "left").fillna(0, subset=feeds)
    return joined.select(*universe.columns, *[F.col(f).cast("int").alias(f) for f in feeds],
                         exposure_status(feeds).alias("exposed"))


def audience_counts(lines: DataFrame) -> DataFrame:
    """Distinct households and well-formed lines per feed; a feed without any usable line counts 0."""
    hh = F.get(fields("line"), 0)
    usable = line_shape("line", 4) == F.lit("ok")
    return (lines.groupBy("feed")
            .agg(F.count_distinct(F.when(usable & (hh != F.lit("")), hh)).alias("households"),
                 F.count_if(usable).alias("lines")))


def segment_counts(flagged: DataFrame) -> DataFrame:
    """Rows and distinct households per combination of feed flags."""
    return (flagged.groupBy(*FEEDS)
            .agg(F.max("exposed").alias("exposed"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(KEY).alias("households"))
            .select(*FEEDS, F.col("exposed").cast("int").alias("exposed"), "rows", "households"))


def feed_overlap(lines: DataFrame, universe: DataFrame) -> DataFrame:
    """Households found in two or more feeds, their sorted feeds and universe membership."""
    hh = exposure_households(lines)
    multi = (hh.groupBy(KEY)
             .agg(F.sort_array(F.collect_set("feed")).alias("feeds"))
             .where(F.size("feeds") >= 2))
    ids = universe.select(KEY).distinct().withColumn("in_universe", F.lit(1))
    return (multi.join(ids, KEY, "left")
            .select(KEY, "feeds", F.coalesce("in_universe", F.lit(0)).alias("in_universe")))


def feed_orphans(lines: DataFrame, universe: DataFrame) -> DataFrame:
    """Per feed: distinct households, those without a universe row, and their share."""
    hh = exposure_households(lines).distinct()
    ids = universe.select(KEY).distinct().withColumn("in_u", F.lit(1))
    per = (hh.join(ids, KEY, "left").groupBy("feed")
           .agg(F.count(F.lit(1)).alias("households"),
                F.count_if(F.col("in_u").isNull()).alias("orphans")))
    share = F.when(F.col("households") > 0, F.col("orphans") / F.col("households"))
    return (lines.select("feed").distinct().join(per, "feed", "left").fillna(0, ["households", "orphans"])
            .select("feed", "households", "orphans", share.alias("orphan_share")))


def market_reach(scanned: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct households and lines per feed and market, with market name and region.

    ``markets`` is a fixed-size lookup table, so it is broadcast.
    """
    per = (scanned.where(F.col(KEY).isNotNull())
           .groupBy("feed", "market")
           .agg(F.count_distinct(KEY).alias("households"), F.count(F.lit(1)).alias("lines")))
    names = markets.select(F.col("market_code").alias("market"), "market_name", "region")
    return (per.join(F.broadcast(names), "market", "left")
            .select("feed", "market", "market_name", "region", "households", "lines"))


def window_stats(scanned: DataFrame) -> DataFrame:
    """Per feed: earliest first and latest last exposure, unreadable and reversed lines."""
    first, last = F.col("first_exposed_ts"), F.col("last_exposed_ts")
    per = scanned.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"), F.min(first).alias("first_min"),
        F.max(last).alias("last_max"),
        F.count_if(first.isNull() | last.isNull()).alias("unparsed"),
        F.count_if(first.isNotNull() & last.isNotNull() & (last < first)).alias("reversed"))
    return per.withColumn("span_days", days_between("first_min", "last_max"))


def household_span(scanned: DataFrame) -> DataFrame:
    """Per household: first and last exposure, distinct markets and feeds, lines."""
    return (scanned.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.min("first_exposed_ts").alias("first_exposed"),
                 F.max("last_exposed_ts").alias("last_exposed"),
                 F.count_distinct("market").alias("markets"),
                 F.count_distinct("feed").alias("feeds"),
                 F.count(F.lit(1)).alias("lines")))


def daily_new_exposures(scanned: DataFrame) -> DataFrame:
    """Per feed and UTC day: households first reached that day and the running total.

    The running total is a window over one feed's days, a series bounded by
    the campaign's length rather than by the data volume.
    """
    first = (scanned.where(F.col(KEY).isNotNull() & F.col("first_exposed_ts").isNotNull())
             .groupBy("feed", KEY).agg(F.min("first_exposed_ts").alias("first")))
    daily = (first.groupBy("feed", utc_date("first").alias("day"))
             .agg(F.count(F.lit(1)).alias("new_households")))
    w = Window.partitionBy("feed").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_households", F.sum("new_households").over(w))


def delivery_summary(lines: DataFrame, lateness_days: float = 7.0) -> DataFrame:
    """Per feed file: lines, well-formed lines, arrival times and late lines."""
    ok = line_shape("line", 4) == F.lit("ok")
    last = F.when(ok, utc_timestamp(F.get(fields("line"), 3)))
    late_edge = F.unix_micros("received_at") - F.lit(int(lateness_days * 86_400_000_000))
    return (lines.groupBy("feed", "file_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(ok).alias("well_formed"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.count_if(ok & last.isNotNull() & (F.unix_micros(last) < late_edge)).alias("late_lines")))


def feed_quality(lines: DataFrame) -> DataFrame:
    """Per feed: blank, too-short, too-long, well-formed and empty-field line counts."""
    shape = line_shape("line", 4)
    empty = F.exists(fields("line"), lambda x: x == F.lit(""))
    per = lines.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(shape == "blank").alias("blank"),
        F.count_if(shape == "too_few_fields").alias("too_few"),
        F.count_if(shape == "too_many_fields").alias("too_many"),
        F.count_if(shape == "ok").alias("well_formed"),
        F.count_if((shape == "ok") & empty).alias("empty_field"))
    return per.select("feed", "lines", "blank", "too_few", "too_many",
                      (F.col("blank") + F.col("too_few") + F.col("too_many")).alias("malformed"),
                      "well_formed", "empty_field")
