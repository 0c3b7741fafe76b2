"""Visits around the first exposure: weekly visit rates against unexposed households on the same dates.

Visits are reduced to the dates on which a household came. What unexposed households do in a week depends on its
first date alone, so it is counted once per date and met by the exposed households' weeks there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..functions.parsing import utc_date
from ..session import materialize
from .response import qualifies

FIRST_WEEK, LAST_WEEK = -4, 8


def event_study(universe: DataFrame, span: DataFrame, visits: DataFrame, first: int = FIRST_WEEK, last: int = LAST_WEEK) -> DataFrame:
    """One row per week from the first exposure (week 0): households, visit_rate, expected_rate and difference.

    ``span`` is the result of ``exposure.household_span``. A household's week counts if all its seven dates lie
    within those of ``visits``. Households in the feeds without a readable first exposure are left out.
    """
    seen = span.select(KEY, F.lit(True).alias("fed"), utc_date("first_exposed").alias("start"))
    households = materialize(universe.select(KEY).distinct().join(seen, KEY, "left").where(F.col("start").isNotNull() | F.col("fed").isNull()))
    exposed, unexposed = households.where("start is not null").select(KEY, "start"), households.where("start is null").select(KEY)
    period = visits.agg(utc_date(F.min("visit_start")).alias("a"), utc_date(F.max("visit_start")).alias("b"))
    a, b = period.select("a").scalar(), period.select("b").scalar()
    dates = materialize(visits.where(qualifies()).select(KEY, utc_date("visit_start").alias("date")).distinct())

    # a visit falls into the seven weeks that begin on its date or up to six days before
    others = unexposed.select(F.count(F.lit(1))).scalar()
    usual = (dates.join(unexposed, KEY).select(KEY, F.explode(F.sequence(F.date_sub("date", 6), F.col("date"))).alias("begin")).distinct()
             .groupBy("begin").agg((F.count(F.lit(1)) / others).alias("share")))
    weeks = (exposed.groupBy("start").agg(F.count(F.lit(1)).alias("n"))
             .select("start", "n", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("week"))
             .withColumn("begin", F.date_add("start", F.col("week") * 7)).where((F.col("begin") >= a) & (F.date_add("begin", 6) <= b)))
    share = F.when(others > 0, F.coalesce("share", F.lit(0.0)))
    expected = weeks.join(usual, "begin", "left").groupBy("week").agg(
        F.sum("n").alias("households"), (F.sum(F.col("n") * share) / F.sum("n")).alias("expected_rate"))
    week = F.floor(F.datediff("date", "start") / 7).cast("int")
    came = (dates.join(exposed, KEY).select(KEY, "start", week.alias("week")).distinct()
            .join(weeks.select("start", "week"), ["start", "week"]).groupBy("week").agg(F.count(F.lit(1)).alias("visitors")))
    rate = F.coalesce("visitors", F.lit(0)) / F.col("households")
    return expected.join(came, "week", "left").select("week", "households", rate.alias("visit_rate"), "expected_rate", (rate - F.col("expected_rate")).alias("difference"))
