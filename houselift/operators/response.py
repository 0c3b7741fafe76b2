"""Response: which households visited a store, and visit diagnostics.

A visit qualifies as a response when its duration is between 30 and 240
minutes, both included; NULL and NaN never qualify. The visit table is the
largest input and one household holds a large share of it, so every job
reduces visits per household (a hash aggregate with a map-side partial
aggregate) before joining them to households: the hot household becomes one
row before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import ATTRIBUTES, FEEDS, KEY, NUMERIC_ATTRIBUTES
from ..functions.hashing import assign_split
from ..functions.parsing import hours_between, in_closed_range, int_from_text, utc_date, week_start_monday
from ..session import materialize

MIN_MINUTES = 30.0
MAX_MINUTES = 240.0
SPLIT_NAMES = ["train", "test", "validation"]
SPLIT_WEIGHTS = [0.6, 0.2, 0.2]


def qualifies(lo: float = MIN_MINUTES, hi: float = MAX_MINUTES) -> Column:
    return in_closed_range("visit_duration_minutes", lo, hi)


def type_attributes(df: DataFrame) -> DataFrame:
    """Numeric attributes read as int (lenient), text attributes kept as is."""
    typed = {a: int_from_text(a).alias(a) for a in NUMERIC_ATTRIBUTES}
    return df.select(*[typed.get(c, F.col(c)) for c in df.columns])


def responders(visits: DataFrame, lo: float = MIN_MINUTES, hi: float = MAX_MINUTES) -> DataFrame:
    """Distinct households with at least one qualifying visit."""
    return visits.where(qualifies(lo, hi)).select(KEY).distinct()


def label_response(households: DataFrame, visits: DataFrame, lo: float = MIN_MINUTES,
                   hi: float = MAX_MINUTES) -> DataFrame:
    """Households with ``response`` = 1 when any of their visits qualifies."""
    marked = responders(visits, lo, hi).withColumn("_visited", F.lit(1))
    return (households.join(marked, KEY, "left")
            .withColumn("response", F.col("_visited").isNotNull().cast("int"))
            .drop("_visited"))


def response_labels(flagged: DataFrame, visits: DataFrame, seed: int = 42) -> DataFrame:
    """Typed flagged universe rows with ``response`` and a 60/20/20 ``split``.

    The split hashes the row's delivered values with the seed, so it is stable
    under repartitioning and recomputation.
    """
    split = assign_split(seed, [KEY, *ATTRIBUTES], SPLIT_WEIGHTS, SPLIT_NAMES)
    with_split = flagged.withColumn("split", split)
    labelled = label_response(type_attributes(with_split), visits)
    return labelled.select(KEY, *ATTRIBUTES, *FEEDS, "exposed", "response", "split")


def duration_class() -> Column:
    d = F.col("visit_duration_minutes")
    return (F.when(d.isNull(), F.lit("null"))
            .when(F.isnan(d), F.lit("nan"))
            .when(d < 0, F.lit("negative"))
            .when(d < MIN_MINUTES, F.lit("short"))
            .when(d <= MAX_MINUTES, F.lit("qualifying"))
            .otherwise(F.lit("long")))


DURATION_CLASSES = ["null", "nan", "negative", "short", "qualifying", "long"]


def duration_profile(visits: DataFrame) -> DataFrame:
    """Distinct visit rows and households per duration class; all six classes present."""
    per = (visits.distinct().groupBy(duration_class().alias("duration_class"))
           .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct(KEY).alias("households")))
    spark = visits.sparkSession
    classes = spark.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in DURATION_CLASSES])).alias("duration_class"))
    return (classes.join(per, "duration_class", "left")
            .select("duration_class", F.coalesce("visits", F.lit(0)).alias("visits"),
                    F.coalesce("households", F.lit(0)).alias("households")))


def qualifying_per_household(visits: DataFrame) -> DataFrame:
    """Per household with qualifying visits, their number (distinct rows)."""
    return (visits.distinct().where(qualifies()).groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("qualifying_visits")))


def qualifying_distribution(visits: DataFrame) -> DataFrame:
    """How many households made 1, 2, 3, ... qualifying visits."""
    return (qualifying_per_household(visits).groupBy("qualifying_visits")
            .agg(F.count(F.lit(1)).alias("households")))


def top_households(visits: DataFrame, k: int = 10) -> DataFrame:
    """The k households with most qualifying visits and their share of all of them.

    Ordering and limit run as a per-partition top-k merged on the driver
    (TakeOrderedAndProject), so only k rows per partition move.
    """
    per = materialize(qualifying_per_household(visits))
    total = per.select(F.sum("qualifying_visits")).scalar()
    top = per.orderBy(F.desc("qualifying_visits"), F.asc(KEY)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("qualifying_visits"), F.asc(KEY))).cast("int"))
    return ranked.select("rank", KEY, "qualifying_visits",
                         (F.col("qualifying_visits") / total).alias("share"))


def market_weekly(visits: DataFrame, markets: DataFrame) -> DataFrame:
    """Visits, qualifying visits and households per market and week (Monday start)."""
    week = week_start_monday(utc_date("visit_start"))
    per = (visits.distinct().groupBy("market", week.alias("week_start"))
           .agg(F.count(F.lit(1)).alias("visits"), F.count_if(qualifies()).alias("qualifying"),
                F.count_distinct(KEY).alias("households")))
    names = markets.select(F.col("market_code").alias("market"), "market_name")
    return (per.join(F.broadcast(names), "market", "left")
            .select("market", "week_start", "market_name", "visits", "qualifying", "households"))


def household_visits(universe: DataFrame, visits: DataFrame) -> DataFrame:
    """Visit summary for every distinct universe household, also those without visits.

    Visits are reduced per household before the join, so the busiest
    household is a single row on the join's visit side.
    """
    q = qualifies()
    per = (visits.distinct().groupBy(KEY)
           .agg(F.count(F.lit(1)).alias("visits"), F.count_if(q).alias("qualifying"),
                F.sum(F.when(q, F.col("visit_duration_minutes"))).alias("qualifying_minutes"),
                F.min("visit_start").alias("first_visit"), F.max("visit_start").alias("last_visit")))
    ids = universe.select(KEY).distinct()
    return (ids.join(per, KEY, "left")
            .select(KEY, F.coalesce("visits", F.lit(0)).alias("visits"),
                    F.coalesce("qualifying", F.lit(0)).alias("qualifying"),
                    F.coalesce("qualifying_minutes", F.lit(0.0)).alias("qualifying_minutes"),
                    "first_visit", "last_visit"))


def time_to_first_visit(span: DataFrame, visits: DataFrame) -> DataFrame:
    """Hours from each household's first exposure to its first qualifying visit after it.

    Visits are never joined row by row to households. For days after the
    exposure day only each (household, day)'s earliest qualifying visit
    matters, so visits are first reduced to one row per household and day (a
    partial aggregate: a household with millions of visits becomes at most one
    row per campaign day). Only the exposure day itself needs raw rows, and
    the join on (household, day) brings just that day's visits.
    """
    firsts = (span.where(F.col("first_exposed").isNotNull())
              .select(KEY, "first_exposed", utc_date("first_exposed").alias("_day")))
    qv = visits.where(qualifies()).select(KEY, "visit_start", utc_date("visit_start").alias("_day"))
    daily = qv.groupBy(KEY, "_day").agg(F.min("visit_start").alias("_daily_first"))
    later = (daily.join(firsts.select(KEY, F.col("_day").alias("_first_day")), KEY)
             .where(F.col("_day") > F.col("_first_day"))
             .groupBy(KEY).agg(F.min("_daily_first").alias("_later")))
    same_day = (qv.join(firsts, [KEY, "_day"])
                .where(F.col("visit_start") >= F.col("first_exposed"))
                .groupBy(KEY).agg(F.min("visit_start").alias("_same")))
    per = (firsts.join(same_day, KEY, "left").join(later, KEY, "left")
           .withColumn("first_visit", F.coalesce("_same", "_later"))
           .where(F.col("first_visit").isNotNull()))
    return per.select(KEY, "first_exposed", "first_visit",
                      hours_between("first_exposed", "first_visit").alias("hours"))


def late_arrivals(visits: DataFrame, allowance_hours: float = 48.0) -> DataFrame:
    """Per UTC arrival day and source: rows, rows later than the allowance, largest delay."""
    delay = hours_between("visit_start", "received_at")
    return (visits.groupBy(utc_date("received_at").alias("arrival_day"), "source")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > F.lit(allowance_hours)).alias("late"),
                 F.max(delay).alias("max_delay_hours")))


def rates_by(labelled: DataFrame, by: list[str]) -> DataFrame:
    """Rows, responders and response rate per group."""
    return (labelled.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("response").cast("bigint").alias("responders"))
            .withColumn("response_rate", F.col("responders") / F.col("rows")))


def naive_lift(labelled: DataFrame) -> DataFrame:
    """Unadjusted lift: exposed against unexposed response rates, one row."""
    e = F.col("exposed") == 1
    u = F.col("exposed") == 0
    one = labelled.agg(
        F.count_if(e).alias("exposed_rows"), F.count_if(u).alias("unexposed_rows"),
        F.avg(F.when(e, F.col("response"))).alias("exposed_rate"),
        F.avg(F.when(u, F.col("response"))).alias("unexposed_rate"))
    absolute = F.col("exposed_rate") - F.col("unexposed_rate")
    return one.select("exposed_rows", "unexposed_rows", "exposed_rate", "unexposed_rate",
                      absolute.alias("absolute_lift"),
                      F.when(F.col("unexposed_rate") != 0, absolute / F.col("unexposed_rate"))
                      .alias("lift"))


def attribute_rates(labelled: DataFrame) -> DataFrame:
    """Per attribute and level: rows, exposure, web exposure and response rates."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("level"))
                      for a in ATTRIBUTES])
    long = labelled.select("exposed", "web_only", "response", F.inline(pairs))
    return (long.groupBy("attribute", "level")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("exposed").alias("exposed_rate"),
                 F.avg("web_only").alias("web_rate"), F.avg("response").alias("response_rate")))


def channel_lift(labelled: DataFrame, channels: list[str] = FEEDS) -> DataFrame:
    """Per channel: response of its rows against unexposed rows with the same attributes.

    The expected rate is the unexposed response in each combination of attributes,
    weighted by the channel's own rows there (direct standardisation). Everything is
    counted in one pass per combination, so exposed and unexposed rows never meet in a
    join. Rows in a combination without unexposed rows are counted as ``other_rows``.
    """
    complete = labelled.select(KEY, *ATTRIBUTES, *channels, "exposed", "response").dropna(subset=ATTRIBUTES).distinct()
    base = F.col("exposed") == 0
    cells = complete.groupBy(*ATTRIBUTES).agg(
        F.avg(F.when(base, F.col("response"))).alias("_base"),
        *[f(F.when(F.col(c) == 1, F.col("response"))).alias(f"{c}_{n}") for c in channels for n, f in (("rows", F.count), ("sum", F.sum))])
    comparable = F.col("_base").isNotNull()
    one = cells.agg(*[x for c in channels for x in (
        F.sum(F.when(comparable, F.col(f"{c}_rows"))).alias(f"{c}_comparable"),
        F.sum(F.when(~comparable, F.col(f"{c}_rows"))).alias(f"{c}_other"),
        F.sum(F.when(comparable, F.col(f"{c}_sum"))).alias(f"{c}_responders"),
        F.sum(F.col("_base") * F.col(f"{c}_rows")).alias(f"{c}_expected"))])
    rows = one.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("channel"), F.coalesce(f"{c}_comparable", F.lit(0)).alias("comparable_rows"), F.coalesce(f"{c}_other", F.lit(0)).alias("other_rows"),
        F.coalesce(f"{c}_responders", F.lit(0)).alias("_responders"), F.col(f"{c}_expected").alias("_expected")) for c in channels])))
    some = F.when(F.col("comparable_rows") > 0, F.col("comparable_rows"))
    rated = rows.select("channel", "comparable_rows", "other_rows", (F.col("_responders") / some).alias("response_rate"), (F.col("_expected") / some).alias("expected_rate"))
    lift = F.when(F.col("expected_rate") != 0, (F.col("response_rate") - F.col("expected_rate")) / F.col("expected_rate"))
    return rated.withColumn("lift", lift)
