"""Sinks round-trip: stored tables, CSV exports and saved models read back unchanged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from houselift.plans import audience, inputs, models, steps, visits
from houselift.session import output_path
from houselift.sources import sinks

from .conftest import data_root


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_tables_and_csv_read_back(spark):
    d = os.path.join(data_root(), "sf0.01")
    plan = inputs.flagged(spark, d)
    cols = plan.columns
    assert _rows(audience.exposure_flags(spark, d), cols) == _rows(plan, cols)
    assert _rows(steps.csv_sink(spark, d), cols) == _rows(plan, cols)
    uni = inputs.universe(spark, d)
    assert _rows(steps.table_sink(spark, d), uni.columns) == _rows(uni, uni.columns)


def test_split_exports_are_single_files_with_all_rows(spark):
    d = os.path.join(data_root(), "sf0.01")
    stored = visits.response_labels(spark, d)
    total = 0
    for name in ["train", "test", "validation"]:
        folder = output_path(spark, "exports", visits.LABEL_EXPORTS, name)
        parts = [f for f in os.listdir(folder.replace("file:", "")) if f.startswith("part-")]
        assert len(parts) == 1
        back = spark.read.option("header", "true").csv(folder)
        assert back.count() == stored.where(F.col("split") == name).count()
        total += back.count()
    assert total == stored.count()


def test_single_file_export_holds_every_split(spark):
    d = os.path.join(data_root(), "sf0.01")
    plan = inputs.labelled(spark, d)
    assert _rows(steps.single_file_csv_sink(spark, d), plan.columns) == _rows(plan, plan.columns)
    for name in ["train", "test", "validation"]:
        folder = output_path(spark, "exports", "response_single_csv", name).replace("file:", "")
        assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1


def test_split_tables_read_back(spark):
    d = os.path.join(data_root(), "sf0.01")
    parts = models.logistic_split_tables(spark, d)
    for name in ["train", "test", "holdout"]:
        table = spark.table(f"logistic_{name}")
        assert _rows(table, table.columns) == _rows(parts.where(F.col("part") == name), table.columns)


def test_saved_models_score_identically(spark):
    d = os.path.join(data_root(), "sf0.001")
    out = models.model_save_load(spark, d)
    diff = out.where((F.col("probability_1_fitted") != F.col("probability_1_loaded"))
                     | (F.col("ps_fitted") != F.col("ps_loaded"))).count()
    assert diff == 0 and out.count() > 0


def test_single_file_export_moves_compressed_rows(spark, tmp_path):
    """The one task that writes the file reads far less than the rows' size, and the file holds them unchanged."""
    rows = [(f"h{i}", i % 7, None if i % 5 else ' a "b",\n', "") for i in range(20_000)]
    df = spark.createDataFrame(rows, "household_id string, n int, code string, empty string").repartition(3)
    packed = sum(len(r["rows"]) for r in df.mapInArrow(sinks._pack, "rows binary").collect())
    assert packed < 8 * len(rows)
    for name, part in (("all", df), ("none", df.where("n > 9"))):
        sinks.write_single_csv(part, f"{tmp_path}/{name}")
        [file] = (tmp_path / name).glob("*.csv")
        assert file.read_text().startswith("household_id,n,code,empty\n")
        assert _rows(sinks.read_csv(spark, f"{tmp_path}/{name}", df.schema), df.columns) == _rows(part, df.columns)


def test_several_tasks_read_a_file_without_line_breaks(spark, tmp_path):
    """A file with line breaks inside its texts is read as a whole; others are shared out."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    plain = spark.range(20_000).selectExpr("cast(id as string) id", "if(id % 2 = 0, ' a \"b\",', null) code")
    broken = plain.union(spark.createDataFrame([("x", "two\nlines"), ("y", "\r")], plain.schema))
    assert not sinks.has_line_breaks(plain) and sinks.has_line_breaks(broken)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        for name, df in (("plain", plain), ("broken", broken)):
            sinks.write_single_csv(df, f"{tmp_path}/{name}")
            read = sinks.read_csv(spark, f"{tmp_path}/{name}", df.schema, sinks.has_line_breaks(df))
            assert (read.rdd.getNumPartitions() > 1) == (name == "plain")
            assert _rows(read, df.columns) == _rows(df, df.columns)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
