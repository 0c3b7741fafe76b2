"""Merging deliveries into stored tables, bucket by bucket.

A stored table is divided into buckets by household. A run finds the arrival days that
are new or have changed since they were logged, whatever their order, reduces their rows to the
households they touch, and writes only these households' buckets anew, as the next version. A log
entry names the version's buckets, the days and the files it holds. It comes last and is one row,
so an interrupted run leaves the table as it was and is simply repeated. Merges only turn flags on, so applying rows
twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .. import FEEDS, KEY
from ..functions.parsing import utc_date
from ..operators import exposure
from ..operators.response import qualifies
from ..session import materialize
from ..sources.feeds import exposure_households

BUCKET_ROWS = 1_000_000
FEWEST, MOST = 16, 10_000  # buckets of a table, which are fixed when it is made

LOG = ("version int, n_buckets int, buckets array<int>, deliveries array<struct<delivery: date, n: bigint, fingerprint: bigint>>, "
       "files array<struct<path: string, length: bigint, modified: timestamp>>")


def _log(spark: SparkSession, store: str) -> DataFrame:
    """One row for each version; empty before the first delivery."""
    try:
        return spark.read.schema(LOG).parquet(f"{store}/log")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def bucket_of(n: int) -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(n)).cast("int")


def unread_files(spark: SparkSession, path: str, store: str) -> list[Row]:
    """path, length and modified of the files at ``path`` that no logged version holds; only the listing is read."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", F.col("modificationTime").alias("modified"))
    return files.join(_log(spark, store).select(F.inline("files")), ["path", "length", "modified"], "left_anti").collect()


def stored_table(spark: SparkSession, store: str, buckets: Sequence[int] | None = None) -> DataFrame:
    """The newest version of every bucket, or of the given ones, with the column ``bucket``."""
    newest = _log(spark, store).select("version", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.max("version").alias("version")).collect()
    paths = [f"{store}/data/version={r['version']}/bucket={r['bucket']}" for r in newest if buckets is None or r["bucket"] in set(buckets)]
    return spark.read.option("basePath", f"{store}/data").parquet(*paths).drop("version")


def apply_deliveries(spark: SparkSession, initial: DataFrame, deliveries: DataFrame, touched: Callable[[DataFrame], DataFrame],
                     merge: Callable[[DataFrame, DataFrame], DataFrame], store: str, files: Sequence[Row] = ()) -> DataFrame:
    """Merge deliveries (rows with ``received_at``) into the stored table, which starts as ``initial``.

    ``touched`` reduces rows to one for each household that they may change, and ``merge`` applies
    these to rows of the table. ``files``: what the deliveries were read from, to be logged.
    The list of changed days and that of buckets reach the driver.
    """
    day = utc_date("received_at")
    days = deliveries.groupBy(day.alias("delivery")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*deliveries.columns)).alias("fingerprint"))
    log = _log(spark, store)
    newest = log.agg(F.max("version"), F.max("n_buckets")).first()
    changed = sorted(days.join(log.select(F.inline("deliveries")), ["delivery", "n", "fingerprint"], "left_anti").collect())
    if changed or newest[0] is None:
        # The range of arrival times reaches the scan; the days within it are picked after it.
        dates = [r["delivery"] for r in changed]
        arrived = (F.col("received_at").between(F.lit(min(dates)) - F.expr("interval 1 day"), F.lit(max(dates)) + F.expr("interval 2 days"))
                   & day.isin(dates)) if dates else F.lit(False)
        changes = materialize(touched(deliveries.where(arrived)))
    if newest[0] is None:
        rows = materialize(initial)
        version, n = 0, min(max(-(-rows.count() // BUCKET_ROWS), FEWEST), MOST)
        base = rows.withColumn("bucket", bucket_of(n))
        buckets = [r[0] for r in base.select("bucket").distinct().collect()]
    elif not changed and not files:
        return stored_table(spark, store).drop("bucket")
    else:
        version, n = newest[0] + 1, newest[1]
        held = {r[0] for r in log.select(F.explode("buckets")).distinct().collect()}
        buckets = [r[0] for r in changes.select(bucket_of(n)).distinct().collect() if r[0] in held] if changed else []
        base = stored_table(spark, store, buckets) if buckets else None
    if buckets:
        merge(base, changes).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/data/version={version}")
    spark.createDataFrame([(version, n, buckets, [tuple(r) for r in changed], [tuple(f) for f in files])], LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")
    return stored_table(spark, store).drop("bucket")


def _flag_hits(lines: DataFrame) -> DataFrame:
    return exposure_households(lines).groupBy(KEY).agg(*[
        F.max(F.when(F.col("feed") == f, 1).otherwise(0)).alias(f"_new_{f}") for f in FEEDS])


def _flag_merge(base: DataFrame, hits: DataFrame) -> DataFrame:
    flags = {f: F.greatest(F.col(f), F.coalesce(F.col(f"_new_{f}"), F.lit(0))).cast("int") for f in FEEDS}
    joined = base.join(hits, KEY, "left").withColumns(flags).withColumn("exposed", exposure.exposure_status())
    return joined.select(*base.columns)


def exposure_upsert(spark: SparkSession, universe: DataFrame, lines: DataFrame, store: str, files: Sequence[Row] = ()) -> DataFrame:
    """Exposure flags kept current by merging each arrival day's feed lines."""
    initial = universe.select(*universe.columns, *[F.lit(0).alias(f) for f in FEEDS],
                              F.lit(0).alias("exposed"))
    return apply_deliveries(spark, initial, lines, _flag_hits, _flag_merge, store, files)


def _response_hits(visits: DataFrame) -> DataFrame:
    return visits.where(qualifies()).select(KEY).distinct().withColumn("_hit", F.lit(1))


def _response_merge(base: DataFrame, hits: DataFrame) -> DataFrame:
    response = F.greatest(F.col("response"), F.coalesce(F.col("_hit"), F.lit(0))).cast("int")
    return base.join(hits, KEY, "left").withColumn("response", response).select(*base.columns)


def response_upsert(spark: SparkSession, labelled: DataFrame, visits: DataFrame, store: str, files: Sequence[Row] = ()) -> DataFrame:
    """Response labels kept current by merging each arrival day's visits."""
    initial = labelled.withColumn("response", F.lit(0))
    return apply_deliveries(spark, initial, visits, _response_hits, _response_merge, store, files)
