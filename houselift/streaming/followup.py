"""Following each exposed household as data arrives: did it visit a store soon after its first exposure?

Feed lines and visits arrive in any order, and a late line can move the first exposure, and with it the
window, to an earlier time. So a household keeps its visits from before the first exposure known so
far, which may still come to lie in the window, but no later ones than its first response: these can't
matter any more. A change is written when it happens, and a timer settles households whose window ends without a visit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from .. import KEY
from ..operators.response import qualifies
from ..sources.feeds import scan_exposure
from .jobs import use_disk_backed_state
from .runner import read_batches, write_batch

WINDOW_DAYS = 14
DAY = 86_400_000_000  # microseconds

CHANGES = f"{KEY} string, exposed bigint, response bigint, settled boolean, version bigint"


class FollowUp(StatefulProcessor):
    """One household: its first exposure, its first response in the window, and visits that may still count. Times are microseconds."""

    def __init__(self, window: int):
        self.window = window

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.known = handle.getValueState("known", "exposed bigint, response bigint, version bigint")
        self.earlier = handle.getListState("earlier", "visit bigint")

    def _change(self, key: tuple, exposed: int, response: int | None, settled: bool, version: int) -> pd.DataFrame:
        self.known.update((exposed, response, version))
        return pd.DataFrame({KEY: [key[0]], "exposed": [exposed], "response": pd.array([response], "Int64"), "settled": [settled], "version": [version]})

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        exposures, visits = set(), set()
        for frame in rows:
            exposures.update(frame["exposed"].dropna().astype("int64").tolist())
            visits.update(frame["visit"].dropna().astype("int64").tolist())
        exposed, response, version = self.known.get() if self.known.exists() else (None, None, 0)
        before = exposed, response
        if exposures and (exposed is None or min(exposures) < exposed):
            exposed = min(exposures)
            visits.update(row[0] for row in self.earlier.get())
            visits.update([] if response is None else [response])
            response = None
            self.earlier.clear()
        older = [(v,) for v in sorted(visits) if exposed is None or v < exposed]
        if older:
            self.earlier.appendList(older)
        if exposed is None:
            return
        end = exposed + self.window
        response = min([v for v in visits if exposed <= v <= end] + ([] if response is None else [response]), default=None)
        if (exposed, response) != before:
            over = end // 1000 < timerValues.getCurrentProcessingTimeInMs()
            if response is None and not over:
                self.handle.registerTimer(end // 1000 + 1)
            yield self._change(key, exposed, response, response is not None or over, version + 1)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        exposed, response, version = self.known.get()
        if response is None and expiredTimerInfo.getExpiryTimeInMs() == (exposed + self.window) // 1000 + 1:
            yield self._change(key, exposed, None, True, version + 1)

    def close(self) -> None:
        pass


def exposure_response_stream(spark: SparkSession, lines: DataFrame, visits: DataFrame, state: str, window_days: float = WINDOW_DAYS) -> DataFrame:
    """Each exposed household with its first response within ``window_days`` of its first exposure.

    ``lines`` and ``visits`` are streams; progress is kept under ``state``, so a rerun
    resumes after what it has read. Returns household, first_exposed, first_response and responded as of now.
    Households whose window is still open count as not responding so far; in ``state``/changes they are not settled.
    """
    use_disk_backed_state(spark)
    none = F.lit(None).cast("bigint")
    seen = scan_exposure(lines).where(F.col(KEY).isNotNull() & F.col("first_exposed_ts").isNotNull()).select(
        KEY, F.unix_micros("first_exposed_ts").alias("exposed"), none.alias("visit"))
    came = visits.where(qualifies()).select(KEY, none.alias("exposed"), F.unix_micros("visit_start").alias("visit"))
    changes = seen.unionByName(came).groupBy(KEY).transformWithStateInPandas(
        FollowUp(int(window_days * DAY)), CHANGES, "Update", "ProcessingTime")
    # with timers, Spark would go on with empty batches for ever instead of ending when it has caught up
    empty_batches = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(empty_batches)
    spark.conf.set(empty_batches, "false")
    try:
        query = (changes.writeStream.outputMode("update").foreachBatch(lambda batch, n: write_batch(batch, f"{state}/changes", n))
                 .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    finally:
        spark.conf.set(empty_batches, before)
    query.awaitTermination()
    written = read_batches(spark, f"{state}/changes", spark.createDataFrame([], CHANGES).schema)
    latest = written.groupBy(KEY).agg(F.max_by(F.struct("exposed", "response"), "version").alias("now"))
    return latest.select(KEY, F.timestamp_micros("now.exposed").alias("first_exposed"), F.timestamp_micros("now.response").alias("first_response"),
                         F.col("now.response").isNotNull().cast("int").alias("responded"))
