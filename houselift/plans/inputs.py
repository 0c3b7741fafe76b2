"""Shared stages of the measurement, built lazily from a data folder.

Each function returns a DataFrame plan over the input tables; nothing runs
until a job writes or returns it. The stages chain exactly as the jobs do:
sources -> universe -> exposure flags -> response labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import exposure, response, universe as uni
from ..sources import feeds
from ..sources.tables import (EXPOSURE_LINES, LIFT_LINES, MARKETS, SCORE_LINES, UNIVERSE_SOURCES,
                              VISITS, read_table)

EXPOSURE_COLUMNS = ["feed", "file_name", "line_no", "line", "received_at"]
VISIT_COLUMNS = ["household_id", "visit_start", "visit_duration_minutes", "market", "site_id",
                 "source", "received_at"]


def sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name, uni.COLUMNS) for name in UNIVERSE_SOURCES}


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return uni.build_universe(list(sources(spark, data_dir).values()))


def exposure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPOSURE_LINES, EXPOSURE_COLUMNS)


def exposure_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.scan_exposure(exposure_lines(spark, data_dir))


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VISITS, VISIT_COLUMNS)


def markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MARKETS)


def lift_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LIFT_LINES, ["run", "file_name", "line_no", "line"])


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_LINES, ["file_name", "line_no", "line"])


def flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.flag_exposure(universe(spark, data_dir), exposure_lines(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return response.response_labels(flagged(spark, data_dir), visits(spark, data_dir), seed)
