"""Lenient readers, line shapes and splits on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from houselift.functions import hashing, parsing
from houselift.sources import feeds


def test_int_from_text(spark):
    values = ["3", " 3 ", "3.7", "-3.7", "A", "", "1e2", "99999999999", "007", None, "U", "-1"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parsing.int_from_text("v")).collect()]
    assert got == [3, 3, 3, -3, None, None, None, None, 7, None, None, -1]


def test_finite_double(spark):
    values = ["0.05", "5e-05", "NaN", "Infinity", "null", "", "1e400", "-0.2", " 1 ", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parsing.finite_double("v")).collect()]
    assert got == [0.05, 5e-05, None, None, None, None, None, -0.2, None, 0.5]


def test_utc_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = ["2026-03-04 18:22:05", "2026-03-04T18:22:05Z", "2026-02-30 10:00:00",
                  "2026-3-4 1:2:3", "garbage", None]
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r[0] for r in df.select(F.unix_seconds(parsing.utc_timestamp("v"))).collect()]
        want = int(dt.datetime(2026, 3, 4, 18, 22, 5, tzinfo=dt.timezone.utc).timestamp())
        assert got == [want, want, None, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_line_shapes(spark):
    lines = ["a|b|c|d", "a|b|c|", "", "a|b|c", "a|b|c|d|e", '"a"|b|c|d', "|||"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = [r[0] for r in df.select(feeds.line_shape("line", 4)).collect()]
    assert got == ["ok", "ok", "blank", "too_few_fields", "too_many_fields", "ok", "ok"]


def test_exposure_scan_keeps_text_and_nulls_empty_fields(spark):
    # Made-up feed lines for the test: a padded key, a quoted market, an empty last field.
    rows = [("tv_only", "f1", 0, " ab |\"MK1\"|2026-03-02 01:00:00|", dt.datetime(2026, 3, 3)),
            ("tv_only", "f1", 1, "x|y", dt.datetime(2026, 3, 3))]
    df = spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string, received_at timestamp")
    got = feeds.scan_exposure(df).collect()
    assert len(got) == 1
    r = got[0]
    assert r["household_id"] == " ab " and r["market"] == '"MK1"' and r["last_exposed_ts"] is None
    rej = feeds.exposure_rejects(df).collect()
    assert [(x["line_no"], x["reason"]) for x in rej] == [(1, "too_few_fields")]


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    split = hashing.assign_split(42, ["k"], [0.6, 0.2, 0.2], ["train", "test", "validation"])
    a = {r["k"]: r["s"] for r in df.select("k", split.alias("s")).collect()}
    b = {r["k"]: r["s"] for r in df.repartition(7).select("k", split.alias("s")).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert 0.55 < share < 0.65
