"""Store trips: overlapping sightings of one household at one market joined into one trip.

Wifi, app and till see the same trip at different times. Sightings that overlap or touch, directly or
through others, are one trip. They are joined within each UTC day first, so that a household with very
many sightings is split over its days. A trip that reaches into a neighbouring day meets that day's
trips in a second step, which reads only trips near midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import KEY
from ..functions.parsing import in_closed_range
from .response import qualifies

PLACE = [KEY, "market"]
DAY = 86_400_000_000  # microseconds


def _joined(rows: DataFrame, by: list[str], sightings: Column, sources: Column) -> DataFrame:
    """Runs of rows (start, end) that overlap or touch, as one row each."""
    before = Window.partitionBy(*by).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    upto = Window.partitionBy(*by).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("_begins", begins).withColumn("_trip", F.sum("_begins").over(upto))
    return numbered.groupBy(*by, "_trip").agg(F.min("start").alias("start"), F.max("end").alias("end"), sightings.alias("sightings"), sources.alias("sources")).drop("_trip")


def store_trips(visits: DataFrame, most_minutes: float = 240.0) -> DataFrame:
    """One row per trip: household, market, trip_start, trip_end, sightings, sources, minutes and qualifies.

    Repeated rows count once. Sightings without a duration, and those below 0 or above ``most_minutes``, are left out.
    """
    usable = visits.distinct().where(in_closed_range("visit_duration_minutes", 0.0, most_minutes))
    start = F.unix_micros("visit_start")
    seen = usable.select(*PLACE, "source", start.alias("start"), (start + F.round(F.col("visit_duration_minutes") * 60_000_000).cast("bigint")).alias("end"))
    daily = _joined(seen.withColumn("day", F.floor(F.col("start") / DAY)), [*PLACE, "day"], F.count(F.lit(1)), F.collect_set("source"))

    # a day's trips meet others only if the day before reaches into them, or they into the day after
    reach = daily.groupBy(*PLACE, "day").agg(F.max("end").alias("reach")).where(F.col("reach") >= (F.col("day") + 1) * DAY).withColumn("day", F.col("day") + 1)
    near = (daily.join(reach, [*PLACE, "day"], "left")
            .withColumn("near", F.coalesce(F.col("start") <= F.col("reach"), F.lit(False)) | (F.col("end") >= (F.col("day") + 1) * DAY)).drop("reach", "day"))
    across = _joined(near.where("near").drop("near"), PLACE, F.sum("sightings"), F.array_distinct(F.flatten(F.collect_list("sources"))))
    trips = near.where("not near").drop("near").unionByName(across)
    minutes = ((F.col("end") - F.col("start")) / 60_000_000.0).alias("visit_duration_minutes")
    return (trips.select(*PLACE, F.timestamp_micros("start").alias("trip_start"), F.timestamp_micros("end").alias("trip_end"), "sightings",
                         F.size("sources").cast("bigint").alias("sources"), minutes)
            .withColumn("qualifies", qualifies().cast("int")).withColumnRenamed("visit_duration_minutes", "minutes"))
