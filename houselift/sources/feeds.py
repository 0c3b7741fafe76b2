"""Pipe-delimited feeds: positional parsing into fixed schemas, with rejects.

Feeds arrive as text lines ``a|b|c|...`` with no header and no quoting (a
double quote is an ordinary character). A line is parsed by position into a
fixed schema only when it has exactly the expected number of fields; every
other line is set aside with a reason instead of failing the job. Counting
fields with ``split(line, '|', -1)`` keeps trailing empty fields, so a short
line is never mistaken for a complete one.

The same parsers serve two inputs: a table of lines (``line`` plus its
delivery columns) and raw text folders read with :func:`read_text_lines`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import (field, field_count, fields, finite_double, int_from_text,
                                 long_from_text, utc_timestamp)

# Positional layout of an exposure feed line.
EXPOSURE_FIELDS = T.StructType([
    T.StructField("household_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("first_exposed_ts", T.StringType()),
    T.StructField("last_exposed_ts", T.StringType()),
])

# Positional layout of a Monte Carlo lift result line.
LIFT_FIELDS = T.StructType([
    T.StructField("itr_idx", T.StringType()),
    T.StructField("exposed_response_rate", T.StringType()),
    T.StructField("nonexposed_response_rate", T.StringType()),
    T.StructField("lift", T.StringType()),
])

# Positional layout of a score feed line.
SCORE_FIELDS = T.StructType([
    T.StructField("household_id", T.StringType()),
    T.StructField("estimated_hh_income", T.StringType()),
    T.StructField("household_size", T.StringType()),
    T.StructField("number_adults", T.StringType()),
    T.StructField("number_children", T.StringType()),
    T.StructField("tvonly", T.StringType()),
    T.StructField("webonly", T.StringType()),
    T.StructField("tvandweb", T.StringType()),
    T.StructField("exposurestatus", T.StringType()),
    T.StructField("predict", T.StringType()),
    T.StructField("p0", T.StringType()),
    T.StructField("p1", T.StringType()),
])


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read delimited text files (for example a ``part*`` glob) as lines.

    Returns ``file_name`` and ``line``; malformed lines are kept so that the
    scanners can set them aside.
    """
    return (spark.read.text(paths)
            .select(F.input_file_name().alias("file_name"), F.col("value").alias("line")))


def read_feed_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``feed`` and ``line`` of the delivered folders, one per feed.

    Only files whose names begin with 'part' are read. A folder that is missing
    or has no such file is an error, so that a failed delivery isn't taken for an empty one.
    """
    parts = [read_text_lines(spark, f"{folder.rstrip('/')}/part*").select(F.lit(feed).alias("feed"), "line")
             for feed, folder in folders.items()]
    return reduce(DataFrame.unionByName, parts)


def line_shape(line: str = "line", expected: int = 4) -> F.Column:
    """'ok', 'blank', 'too_few_fields' or 'too_many_fields'."""
    n = field_count(line)
    return (F.when(F.col(line) == F.lit(""), F.lit("blank"))
            .when(n < F.lit(expected), F.lit("too_few_fields"))
            .when(n > F.lit(expected), F.lit("too_many_fields"))
            .otherwise(F.lit("ok")))


def positional(line: str, layout: T.StructType) -> list[F.Column]:
    """Fields of ``line`` by position, named and typed by ``layout``; '' -> NULL."""
    parts = fields(line)
    return [field(parts, i).cast(f.dataType).alias(f.name) for i, f in enumerate(layout.fields)]


def well_formed(lines: DataFrame, expected: int) -> DataFrame:
    return lines.where(line_shape("line", expected) == F.lit("ok"))


def rejects(lines: DataFrame, expected: int, keys: list[str]) -> DataFrame:
    """Lines of the wrong shape, with their identifying columns and a reason."""
    shape = line_shape("line", expected)
    return lines.where(shape != F.lit("ok")).select(*keys, shape.alias("reason"), "line")


# Exposure feeds ---------------------------------------------------------------------------

EXPOSURE_KEYS = ["feed", "file_name", "line_no"]


def exposure_households(lines: DataFrame) -> DataFrame:
    """(feed, household_id) of every well-formed line with a non-empty household.

    Only the line is parsed; ids are kept exactly as delivered.
    """
    hh = field(fields("line"), 0)
    return (lines.select("feed", "line")
            .where(line_shape("line", 4) == F.lit("ok"))
            .select("feed", hh.alias("household_id"))
            .where(F.col("household_id").isNotNull()))


def scan_exposure(lines: DataFrame) -> DataFrame:
    """Typed rows of the well-formed exposure lines.

    household_id and market are the text as delivered; the two times are UTC
    instants, NULL when unreadable.
    """
    raw = well_formed(lines, 4).select(
        "feed", "file_name", "line_no", "received_at", *positional("line", EXPOSURE_FIELDS))
    return raw.select(
        "feed", "file_name", "line_no", "household_id", "market",
        utc_timestamp("first_exposed_ts").alias("first_exposed_ts"),
        utc_timestamp("last_exposed_ts").alias("last_exposed_ts"),
        "received_at")


def exposure_rejects(lines: DataFrame) -> DataFrame:
    return rejects(lines, 4, EXPOSURE_KEYS)


# Monte Carlo lift results -----------------------------------------------------------------

LIFT_KEYS = ["run", "file_name", "line_no"]


def _lift_typed(lines: DataFrame) -> DataFrame:
    raw = well_formed(lines, 4).select(*LIFT_KEYS, *positional("line", LIFT_FIELDS))
    return raw.select(
        *LIFT_KEYS,
        long_from_text("itr_idx").alias("itr_idx"),
        finite_double("exposed_response_rate").alias("exposed_response_rate"),
        finite_double("nonexposed_response_rate").alias("nonexposed_response_rate"),
        finite_double("lift").alias("lift"))


def _lift_usable() -> F.Column:
    return (F.col("itr_idx").isNotNull() & F.col("exposed_response_rate").isNotNull()
            & F.col("nonexposed_response_rate").isNotNull() & F.col("lift").isNotNull())


def lift_checked(lines: DataFrame) -> DataFrame:
    """Every lift line with its shape, typed fields and a boolean ``usable``."""
    parts = fields("line")
    shape = line_shape("line", 4)
    ok = shape == F.lit("ok")
    out = lines.select(
        *LIFT_KEYS, "line", shape.alias("shape"),
        F.when(ok, long_from_text(F.get(parts, 0))).alias("itr_idx"),
        F.when(ok, finite_double(F.get(parts, 1))).alias("exposed_response_rate"),
        F.when(ok, finite_double(F.get(parts, 2))).alias("nonexposed_response_rate"),
        F.when(ok, finite_double(F.get(parts, 3))).alias("lift"))
    return out.withColumn("usable", _lift_usable())


def read_lift_run(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Lift result files of one run folder as lift lines (run, file_name, line_no, line).

    ``line_no`` is the line's position within its file split, which is the
    line number for files read as one split.
    """
    pos = F.row_number().over(Window.partitionBy("file_name").orderBy("_pos")) - 1
    return (read_text_lines(spark, folder)
            .select(F.lit(run).alias("run"), "file_name", "line",
                    F.monotonically_increasing_id().alias("_pos"))
            .withColumn("line_no", pos.cast("bigint"))
            .select("run", "file_name", "line_no", "line"))


def scan_lift(lines: DataFrame) -> DataFrame:
    """Typed rows of the usable lift lines, repeats kept."""
    typed = _lift_typed(lines)
    return typed.where(_lift_usable())


def lift_rejects(lines: DataFrame) -> DataFrame:
    """Lift lines that are not usable, with a reason."""
    checked = lift_checked(lines)
    reason = (F.when(F.col("shape") != F.lit("ok"), F.col("shape"))
              .when(F.col("itr_idx").isNull(), F.lit("bad_iteration"))
              .otherwise(F.lit("not_a_finite_number")))
    return checked.where(~F.col("usable")).select(*LIFT_KEYS, reason.alias("reason"), "line")


# Score feed -------------------------------------------------------------------------------

SCORE_KEYS = ["file_name", "line_no"]
SCORE_COLUMNS = ["household_id", "estimated_hh_income", "household_size", "number_adults",
                 "number_children", "tvonly", "webonly", "tvandweb", "exposurestatus",
                 "predict", "p0", "p1"]


def scan_scores(lines: DataFrame) -> DataFrame:
    """Typed rows of the twelve-field score lines, repeats kept."""
    raw = well_formed(lines, 12).select(*SCORE_KEYS, *positional("line", SCORE_FIELDS))
    ints = ["estimated_hh_income", "household_size", "number_adults", "number_children",
            "exposurestatus", "predict"]
    return raw.select(
        *SCORE_KEYS, "household_id",
        *[int_from_text(c).alias(c) for c in ints[:4]],
        "tvonly", "webonly", "tvandweb",
        *[int_from_text(c).alias(c) for c in ints[4:]],
        finite_double("p0").alias("p0"), finite_double("p1").alias("p1"))


def score_rejects(lines: DataFrame) -> DataFrame:
    return rejects(lines, 12, SCORE_KEYS)
