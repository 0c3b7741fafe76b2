"""Repeated and incremental runs: nothing is lost and earlier results are replaced. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from houselift import ATTRIBUTES, FEEDS
from houselift.operators import exposure, scores
from houselift.functions import parsing
from houselift.plans import audience, incremental
from houselift.session import output_path
from houselift.sources import sinks
from houselift.streaming import followup, upserts


def test_table_replaced_after_catalog_forgot_it(spark):
    name = f"rerun_{uuid.uuid4().hex[:8]}"
    sinks.write_table(spark.range(5), name)
    spark.sql(f"drop table {name}")  # the files stay, as for a new session
    assert sinks.write_table(spark.range(3), name).count() == 3
    assert sinks.write_table(spark.range(4), name).count() == 4


def _line(household, feed, day):
    return (feed, f"{household}|MK001|2026-03-02 10:00:00|2026-03-02 11:00:00", dt.datetime(2026, 3, day, 12))


def test_merge_takes_late_days_and_late_rows(spark):
    universe = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "household_id string")
    store = output_path(spark, "stores", uuid.uuid4().hex)

    def run(rows):
        lines = spark.createDataFrame(rows, "feed string, line string, received_at timestamp")
        return {r[0] for r in upserts.exposure_upsert(spark, universe, lines, store).where("exposed = 1").select("household_id").collect()}

    rows = [_line("A", FEEDS[0], 1), _line("B", FEEDS[1], 3)]
    assert run(rows) == {"A", "B"}
    assert run(rows + [_line("C", FEEDS[0], 2)]) == {"A", "B", "C"}  # a day between applied ones
    rows += [_line("C", FEEDS[0], 2), _line("D", FEEDS[2], 3)]       # a row more for an applied day
    assert run(rows) == {"A", "B", "C", "D"}
    assert run(rows) == {"A", "B", "C", "D"}


def test_a_delivery_rewrites_only_the_buckets_of_its_households(spark, tmp_path):
    rows = [(f"H{i}", "1", "2", "1", "1", "O", "SFDU") for i in range(500)]
    columns = ["household_id", *ATTRIBUTES]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/universe_a.parquet")
    spark.createDataFrame(rows[:1], columns).write.parquet(f"{tmp_path}/universe_b.parquet")

    def deliver(*lines):
        spark.createDataFrame([(f, "f", i, x, at) for i, (f, x, at) in enumerate(lines)], "feed string, file_name string, line_no bigint, line string, received_at timestamp") \
            .coalesce(1).write.mode("append").parquet(f"{tmp_path}/exposure_lines.parquet")
        got = incremental.exposure_upsert(spark, str(tmp_path))
        assert sorted(got.collect()) == sorted(audience.exposure_flags(spark, str(tmp_path)).collect())
        return upserts._log(spark, incremental._store(spark, "exposure_upsert", str(tmp_path))).orderBy("version").collect()

    first = deliver(*[_line(f"H{i}", FEEDS[i % 3], 1) for i in range(0, 500, 7)])
    second = deliver(_line("H1", FEEDS[1], 1), _line("nobody", FEEDS[1], 2))
    assert len(first) == 1 and len(first[0]["buckets"]) == first[0]["n_buckets"] == 16
    assert len(second) == 2 and 1 <= len(second[1]["buckets"]) <= 2 and len(second[1]["files"]) == 1
    incremental.exposure_upsert(spark, str(tmp_path))
    assert upserts._log(spark, incremental._store(spark, "exposure_upsert", str(tmp_path))).count() == 2  # nothing new, nothing written


def test_feed_without_usable_lines_is_counted(spark):
    lines = spark.createDataFrame([("tv_only", "only|three|fields"), ("web_only", "A|MK001|x|y")], "feed string, line string")
    assert {tuple(r) for r in exposure.audience_counts(lines).collect()} == {("tv_only", 0, 0), ("web_only", 1, 1)}


def test_auc_of_no_rows(spark):
    empty = spark.createDataFrame([], "s double, y int")
    assert scores.exact_auc(empty, "s", "y") == (0, 0, None)


def test_number_before_line_break_is_no_number(spark):
    row = spark.createDataFrame([("12\n", "12")], "a string, b string").select(*[F.col(c).rlike(parsing.INTEGER) for c in "ab"]).first()
    assert tuple(row) == (False, True)


def test_follow_up_is_corrected_by_late_rows_after_a_restart(spark, tmp_path):
    """Each delivery is a run of its own on the same state. The window is 14 days, both ends included."""
    def deliver(exposures=(), visits=()):
        lines = [(FEEDS[0], "f", i, f"{h}|MK001|{at:%Y-%m-%d %H:%M:%S}|x", at) for i, (h, at) in enumerate(exposures)]
        came = [(h, at, m, "MK001", 1, "app", at) for h, at, m in visits]
        tables = (("lines", lines, "feed string, file_name string, line_no bigint, line string, received_at timestamp"),
                  ("visits", came, "household_id string, visit_start timestamp, visit_duration_minutes double, market string, site_id bigint, source string, received_at timestamp"))
        streams = []
        for name, rows, schema in tables:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
            streams.append(spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}"))
        out = followup.exposure_response_stream(spark, *streams, f"{tmp_path}/state")
        return {r["household_id"]: (r["first_exposed"], r["first_response"], r["responded"]) for r in out.collect()}

    def day(d, second=0):
        return dt.datetime(2026, 3, d, 10, 0, second)

    assert deliver(visits=[("A", day(2), 60.0), ("A", day(20), 60.0), ("B", day(9), 60.0), ("B", day(8), 5.0)]) == {}
    assert deliver(exposures=[("A", day(5)), ("C", day(1))]) == {"A": (day(5), None, 0), "C": (day(1), None, 0)}
    # a visit at the very end of the window, one just after it, and a first exposure that moves back
    got = deliver(exposures=[("A", day(6)), ("B", day(9))], visits=[("A", day(19), 30.0), ("C", day(15, 1), 60.0)])
    assert got == {"A": (day(5), day(19), 1), "B": (day(9), day(9), 1), "C": (day(1), None, 0)}
    assert deliver(exposures=[("A", day(1))], visits=[("A", day(19), 30.0)])["A"] == (day(1), day(2), 1)
    assert deliver(exposures=[("B", day(1))], visits=[("C", day(15), 240.0)]) == {"A": (day(1), day(2), 1), "B": (day(1), day(9), 1), "C": (day(1), day(15), 1)}
