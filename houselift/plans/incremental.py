"""Incremental jobs over the stored tables: day-by-day merges of deliveries.

Each store lives under the output root in a folder named for the data
folder it tracks; rerunning a job reads only files that have come or changed since,
and applies only deliveries not yet applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from ..session import output_path
from ..sources.tables import EXPOSURE_LINES, VISITS, table_path
from ..streaming import upserts
from . import inputs


def _store(spark: SparkSession, name: str, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return output_path(spark, "bucket_stores", name, tag)


def _unread(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str], store: str) -> tuple[DataFrame, list[Row]]:
    """The rows of a table's files that the store doesn't hold yet, and these files."""
    files = upserts.unread_files(spark, table_path(data_dir, name), store)
    table = spark.read.parquet(table_path(data_dir, name))
    rows = spark.read.schema(table.schema).parquet(*[f["path"] for f in files]) if files else table.limit(0)
    return rows.select(*columns), files


def exposure_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure flags of the universe, kept current by merging the feed lines that arrived since the last run."""
    store = _store(spark, "exposure_upsert", data_dir)
    lines, files = _unread(spark, data_dir, EXPOSURE_LINES, inputs.EXPOSURE_COLUMNS, store)
    return upserts.exposure_upsert(spark, inputs.universe(spark, data_dir), lines, store, files)


def response_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response labels, kept current by merging the visits that arrived since the last run."""
    store = _store(spark, "response_upsert", data_dir)
    labelled = inputs.labelled(spark, data_dir).drop("split")
    visits, files = _unread(spark, data_dir, VISITS, inputs.VISIT_COLUMNS, store)
    return upserts.response_upsert(spark, labelled, visits, store, files)
