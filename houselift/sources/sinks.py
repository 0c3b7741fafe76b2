"""Writing results: catalog tables, CSV exports and delimited text.

Tables are written with ``saveAsTable`` in overwrite mode, so a rerun
replaces the earlier version, and read back from the catalog, so callers get
the stored rows rather than a second evaluation of the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import output_path

def write_table(df: DataFrame, name: str, path: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` (Parquet), replacing any earlier version.

    The table is external: its files lie at ``path``, by default in a folder of
    the output root named like the table. A session whose catalog does not know
    the table can therefore replace it too. Returns the stored table.
    """
    out = df.repartition(partitions) if partitions else df
    target = path or output_path(df.sparkSession, "tables", name)
    out.write.mode("overwrite").format("parquet").option("path", target).saveAsTable(name)
    return df.sparkSession.table(name)


# CSV options that keep text exactly as delivered: Spark's CSV writer trims
# leading and trailing spaces unless told not to. Empty text is written as ""
# and NULL as an empty field; reading back with a null marker that never occurs
# keeps the two apart, and multi-line values need multi-line reading.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0001"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Multi-part CSV with a header; every task writes its own part."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, schema, line_breaks: bool = True) -> DataFrame:
    """Read back CSV written by :func:`write_csv` with its schema.

    Several tasks can share a file only where no text holds a line break, which ``line_breaks=False`` promises.
    """
    options = {**CSV_READ_OPTIONS, "multiLine": str(line_breaks).lower()}
    return spark.read.schema(schema).options(**options).csv(path)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text in the rows holds a line feed or carriage return."""
    texts = [F.col(c).rlike("[\\r\\n]") for c, kind in df.dtypes if kind == "string"]
    return bool(df.agg(F.bool_or(F.exists(F.array(*texts), lambda x: F.coalesce(x, F.lit(False))))).first()[0])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"rows": pa.array([out.getvalue().to_pybytes()], pa.binary())})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch.column("rows"):
            yield from pa.ipc.open_stream(rows.as_buffer())


def write_single_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One CSV part file with a header.

    The final write runs as one task. The plan that feeds it stays parallel up to
    the last exchange, which rows cross as compressed columns, a small part of their size.
    """
    packed = df.mapInArrow(_pack, "rows binary").repartition(1)
    packed.mapInArrow(_unpack, df.schema).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_pipe_lines(df: DataFrame, path: str, columns: list[str], mode: str = "overwrite") -> None:
    """Write rows as pipe-delimited text lines without a header.

    NULL values are written as empty fields.
    """
    line = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode(mode).text(path)
