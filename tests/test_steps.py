"""Single-step jobs agree with the jobs they are part of."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.errors import AnalysisException

from houselift import ATTRIBUTES, FEEDS, KEY
from houselift.operators import features, universe
from houselift.plans import audience, models, steps

from .conftest import data_root


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_chained_flag_joins_equal_single_join(spark):
    d = os.path.join(data_root(), "sf0.01")
    single = audience.exposure_flags(spark, d)
    assert _rows(steps.broadcast_flag_join(spark, d), single.columns) == _rows(single, single.columns)


def test_delimited_files_scan_like_the_line_table(spark):
    d = os.path.join(data_root(), "sf0.01")
    from_files = steps.delimited_scan(spark, d)
    from_table = audience.exposure_feed_scan(spark, d)
    cols = ["feed", "household_id", "market"]
    assert _rows(from_files, cols) == _rows(from_table, cols)


def test_logistic_score_identities(spark):
    import math
    d = os.path.join(data_root(), "sf0.001")
    for r in steps.logistic_score(spark, d).collect():
        p = 1 / (1 + math.exp(-r["margin"])) if r["margin"] > -700 else 0.0
        assert abs(r["probability_1"] - p) <= 1e-12
        assert abs(r["probability_0"] + r["probability_1"] - 1) <= 1e-12
        assert r["prediction"] == (1 if r["probability_1"] > 0.5 else 0)


def test_feature_vector_has_the_stated_layout(spark):
    d = os.path.join(data_root(), "sf0.001")
    layout = models.feature_layout(spark, d).collect()
    position = {(r["attribute"], r["level"]): r["position"] for r in layout}
    rows = models._model_rows(spark, d, "web_only")
    seen = features.fit_encoder(rows).transform(features.with_text(rows)).collect()
    for r in seen:
        want = sorted(position[a, str(r[a])] for a in ATTRIBUTES)
        assert r["features"].size == layout[0]["width"] and sorted(r["features"].indices.tolist()) == want
    spread = sorted((r[KEY], position[a, str(r[a])]) for r in seen for a in ATTRIBUTES)
    assert spread == sorted((r[KEY], r["position"]) for r in steps.assemble_features(spark, d).collect())
    first = {a: min(p for (b, _), p in position.items() if b == a) for a in ATTRIBUTES}
    assert spread == sorted((r[KEY], first[r["attribute"]] + r["slot"]) for r in steps.one_hot_columns(spark, d).collect())


def test_each_row_gets_its_own_score(spark, tmp_path):
    # Made-up rows: household A has two rows that differ in income, each with a score of its own.
    columns = [KEY, *ATTRIBUTES]
    spark.createDataFrame([("A", "1", "2", "1", "1", "O", "SFDU"), ("A", "3", "2", "1", "1", "O", "SFDU"),
                           ("B", "1", "1", "1", "0", "R", "MFDU")], columns).write.parquet(f"{tmp_path}/universe_a.parquet")
    spark.read.parquet(f"{tmp_path}/universe_a.parquet").limit(0).write.parquet(f"{tmp_path}/universe_b.parquet")
    lines = ["A|1|2|1|1|0|0|0|0|0|0.9|0.1", "A|3|2|1|1|0|0|0|0|0|0.7|0.3"]
    spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string") \
        .write.parquet(f"{tmp_path}/score_lines.parquet")
    got = steps.score_inner_join(spark, str(tmp_path)).select(KEY, "estimated_hh_income", "p1").collect()
    assert sorted(map(tuple, got)) == [("A", 1, 0.1), ("A", 3, 0.3)]


def test_flags_from_delivered_folders(spark, tmp_path):
    # Made-up deliveries: one folder with two part files and a file to ignore, two with an empty part file.
    columns = [KEY, *ATTRIBUTES]
    universe = spark.createDataFrame([(h, "1", "2", "1", "1", "O", "SFDU") for h in "ABC"], columns)
    folders = {feed: str(tmp_path / feed) for feed in FEEDS}
    for feed in FEEDS:
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "part-0").write_text("")
    (tmp_path / FEEDS[0] / "part-1").write_text("A|M|2026-03-02 00:00:00|2026-03-02 00:00:00\nbroken|line\n")
    (tmp_path / FEEDS[0] / "notes.txt").write_text("B|M|2026-03-02 00:00:00|2026-03-02 00:00:00\n")
    got = audience.exposure_from_folders(universe, folders).select(KEY, *FEEDS, "exposed").collect()
    assert sorted(map(tuple, got)) == [("A", 1, 0, 0, 1), ("B", 0, 0, 0, 0), ("C", 0, 0, 0, 0)]
    (tmp_path / FEEDS[1] / "part-0").rename(tmp_path / FEEDS[1] / "late")
    with pytest.raises(AnalysisException):
        audience.exposure_from_folders(universe, folders)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A few made-up rows of each table, with repeats, gaps and malformed lines."""
    folder = str(tmp_path_factory.mktemp("small"))
    full, gap = ("A", " 5 ", "2", "1", "1", "O", "SFDU"), ("B", None, "2", "1", "1", "O", "SFDU")
    universe = [KEY, *ATTRIBUTES]
    extra = f"{', '.join(f'{c} string' for c in universe)}, other string"
    spark.createDataFrame([(*full, "x"), (*full, "x"), (*gap, "x")], extra).write.parquet(f"{folder}/universe_a.parquet")
    spark.createDataFrame([(*full, "y"), ("C", "1", "1", "1", "0", "", "MFDU", "y")], extra).write.parquet(f"{folder}/universe_b.parquet")
    lines = [("tv_only", "A|M|t|t"), ("tv_only", "A|N|t|t"), ("web_only", "A|M|t|t"), ("web_only", "|M|t|t"), ("web_only", "C|M|t"), ("tv_and_web", "")]
    spark.createDataFrame([(f, "f", i, x, None) for i, (f, x) in enumerate(lines)],
                          "feed string, file_name string, line_no bigint, line string, received_at timestamp").write.parquet(f"{folder}/exposure_lines.parquet")
    spark.createDataFrame([(h, None, m, "M", None, "app", None) for h, m in (("A", 30.0), ("A", 30.0), ("C", 1.0))],
                          "household_id string, visit_start timestamp, visit_duration_minutes double, market string, site_id bigint, source string, received_at timestamp") \
        .write.parquet(f"{folder}/visits.parquet")
    scored = ["A|5|2|1|1|1|0|0|1|1|0.2|0.8", "A|5|2|1|1|1|0|0|1|1|0.2|0.8", "B||2|1|1|0|0|0|0|0|0.9|0.1", "short|line"]
    spark.createDataFrame([("f", i, x) for i, x in enumerate(scored)], "file_name string, line_no bigint, line string").write.parquet(f"{folder}/score_lines.parquet")
    return folder


A = ("A", " 5 ", "2", "1", "1", "O", "SFDU")
B = ("B", None, "2", "1", "1", "O", "SFDU")
C = ("C", "1", "1", "1", "0", "", "MFDU")


@pytest.mark.parametrize("step, columns, want", [
    (steps.table_scan, [KEY, *ATTRIBUTES], [A, A, B]),
    (steps.project, [KEY, *ATTRIBUTES], [A, C]),
    (steps.temp_view_sql, [KEY, *ATTRIBUTES], [A, A, A, C]),
    (steps.not_null_filter, [KEY, *ATTRIBUTES], [A, A, A, C]),
    (steps.distinct_rows, [KEY, *ATTRIBUTES], [A, B, C]),
    (steps.drop_columns, [KEY, *ATTRIBUTES, "exposed"], [(*A, 1), (*C, 0)]),
    (steps.rename_columns, ["visitor_id"], [("A",), ("C",)]),
    (steps.distinct_keys, ["feed", KEY], [("tv_only", "A"), ("web_only", "A")]),
    (steps.literal_flag, ["feed", KEY, "flag"], [("tv_only", "A", 1), ("web_only", "A", 1)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_single_steps_on_known_rows(spark, small, step, columns, want):
    got = step(spark, small)
    assert got.columns == columns and _rows(got, columns) == want


def test_predictions_return_to_their_own_rows(spark, small):
    rows = steps.row_id(spark, small).collect()
    values = {"A": "A 5 2 1 1 1 0 0 1 1 0.2 0.8", "B": "B \0 2 1 1 0 0 0 0 0 0.9 0.1"}
    assert {r[KEY]: r["row_id"] for r in rows} == {h: hashlib.md5(v.replace(" ", "\1").encode()).hexdigest() for h, v in values.items()}
    joined = steps.prediction_outer_join(spark, small)
    assert _rows(joined, [KEY, "estimated_hh_income", "number_adults", "predict", "p1"]) == [("A", 5, 1, 1, 0.8), ("B", None, 1, 0, 0.1)]


def test_household_master_votes_only_where_values_differ(spark):
    """Ties go to the first source, then to the smallest value; gaps are filled; a missing id is a household too."""
    cols = [KEY, *ATTRIBUTES]
    a = [("h1", "5", "2", "1", "0", "o", "house"), ("h1", "5", "2", "1", "0", "o", "house"), ("h1", "7", "2", "1", None, " r ", None),
         ("h2", None, None, None, None, "", None), (None, "1", "1", "1", "1", "O", "flat")]
    b = [("h1", "9", "3", "1", "4", "R", "HOUSE"), ("h1", "9", "3", "1", "4", "r", "barn"), (None, "1", "2", "1", "1", "O", "flat")]
    schema = ", ".join(f"{c} string" for c in cols)
    got = universe.household_master({"a": spark.createDataFrame(a, schema), "b": spark.createDataFrame(b, schema)})
    assert {tuple(r) for r in got.collect()} == {
        ("h1", 9, 2, 1, 4, "R", "HOUSE", 5), ("h2", None, None, None, None, None, None, 0), (None, 1, 1, 1, 1, "O", "FLAT", 1)}
