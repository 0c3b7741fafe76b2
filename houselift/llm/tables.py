"""The tables that jobs read, and intermediate tables that several steps of a job read."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselift.session import checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate result once, to the cluster's shared checkpoint folder, and read it back.

    Later steps then read small columns instead of texts, a lost executor costs
    only its own tasks, and the planner knows the table's true size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(docs: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as it takes to differ from the columns of `docs`, whatever their case."""
    taken, out = {c.lower() for c in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out


def rows_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of `docs`, with all its columns, for each doc_id and text fingerprint in `chosen`."""
    own, own_print, picked, picked_print = unused(docs, "id", "print", "picked", "picked_print")
    wanted = chosen.select(F.col("doc_id").alias(picked), F.col("fingerprint").alias(picked_print))
    return (docs.withColumns({own: F.col("doc_id"), own_print: text_fingerprint(docs)})
            .join(wanted, F.col(own).eqNullSafe(F.col(picked)) & (F.col(own_print) == F.col(picked_print)))
            .dropDuplicates([own, own_print]).select(*docs.columns))


def text_fingerprint(docs: DataFrame) -> Column:
    return F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
