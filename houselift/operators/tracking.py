"""The campaign as it was known at the end of each week.

Lines and visits count from the week in which they arrive, however old they
are. A household needs only two facts: the week in which its first usable feed
line arrived, and the week of its first qualifying visit. Rows are counted by
these two weeks, and running totals over the weeks give every report, so a
longer campaign adds rows to a small table, not passes over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import KEY
from ..functions.parsing import field, fields, utc_date, week_start_monday
from ..session import materialize
from ..sources.feeds import line_shape
from .response import qualifies


def arrivals(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Per household and week of arrival: whether a usable feed line and a qualifying visit came.

    Lines without a readable household are kept under a NULL key, since they too show
    that something arrived that week. A busy household becomes one row a week before
    the exchange.
    """
    week = week_start_monday(utc_date("received_at")).alias("week")
    household = F.when(line_shape("line", 4) == "ok", field(fields("line"), 0))
    seen = lines.select(household.alias(KEY), week, household.isNotNull().alias("exposed"), F.lit(False).alias("responded"))
    came = visits.select(KEY, week, F.lit(False).alias("exposed"), qualifies().alias("responded"))
    return seen.unionByName(came).groupBy(KEY, "week").agg(F.max("exposed").alias("exposed"), F.max("responded").alias("responded"))


def weekly_state(universe: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per week with an arrival: exposed and unexposed rows, their responders, rates and lift so far.

    ``arrived`` is the result of :func:`arrivals`. Rates of an empty group are NULL,
    and so is a lift over a rate of 0.
    """
    arrived = materialize(arrived)
    first = arrived.groupBy(KEY).agg(F.min(F.when(F.col("exposed"), F.col("week"))).alias("exposed_week"),
                                     F.min(F.when(F.col("responded"), F.col("week"))).alias("response_week"))
    cells = (universe.select(KEY).join(first, KEY, "left")
             .groupBy("exposed_week", "response_week").agg(F.count(F.lit(1)).alias("n")))
    n, none = F.col("n"), F.lit(0).cast("bigint")
    both = F.when(F.col("exposed_week").isNotNull() & F.col("response_week").isNotNull(), F.greatest("exposed_week", "response_week"))
    changes = F.array(*[
        F.struct(week.alias("week"), *[(n if own == name else none).alias(name) for name in ("rows", "exposed", "responders", "both")])
        for own, week in (("rows", F.lit(None).cast("date")), ("exposed", F.col("exposed_week")), ("responders", F.col("response_week")), ("both", both))])
    named = F.col("week").isNotNull()
    weeks = arrived.select("week").distinct().select("week", *[none.alias(c) for c in ("rows", "exposed", "responders", "both")])
    # one row per week from here on; "rows" has no week, and the other changes without one never took place
    by_week = (cells.select(F.inline(changes)).where(named | (F.col("rows") > 0)).unionByName(weeks)
               .groupBy("week").agg(*[F.sum(c).alias(c) for c in ("rows", "exposed", "responders", "both")]))
    so_far = Window.orderBy(F.asc_nulls_first("week")).rowsBetween(Window.unboundedPreceding, 0)
    total = by_week.select("week", *[F.sum(c).over(so_far).alias(c) for c in ("rows", "exposed", "responders", "both")]).where(named)
    counts = total.select("week", F.col("exposed").alias("exposed_rows"), (F.col("rows") - F.col("exposed")).alias("unexposed_rows"),
                          F.col("both").alias("exposed_responders"), (F.col("responders") - F.col("both")).alias("unexposed_responders"))
    e = F.when(F.col("exposed_rows") > 0, F.col("exposed_responders") / F.col("exposed_rows"))
    u = F.when(F.col("unexposed_rows") > 0, F.col("unexposed_responders") / F.col("unexposed_rows"))
    rated = counts.withColumns({"exposed_rate": e, "unexposed_rate": u})
    lift = F.when(F.col("unexposed_rate") != 0, (F.col("exposed_rate") - F.col("unexposed_rate")) / F.col("unexposed_rate"))
    return rated.withColumn("lift", lift)
