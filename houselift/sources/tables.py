"""Reading the input tables.

Every input is a Parquet table under one data folder, ``<folder>/<name>.parquet``.
Callers name the columns they need, so the scan reads only those (the
physical plan shows them in ``ReadSchema``) and filters applied afterwards are
pushed into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Input tables of the measurement.
UNIVERSE_SOURCES = ["universe_a", "universe_b"]
EXPOSURE_LINES = "exposure_lines"
VISITS = "visits"
SCORE_LINES = "score_lines"
LIFT_LINES = "lift_lines"
MARKETS = "markets"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one input table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def register_views(spark: SparkSession, data_dir: str, names: Sequence[str]) -> None:
    """Name input tables as temporary views for Spark SQL."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
