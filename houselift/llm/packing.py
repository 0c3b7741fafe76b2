"""Packing by powers of two: every document is cut into pieces of 1, 2, 4, ... tokens, and each
piece is a training sequence of its own.

A document of n tokens gives n // longest pieces of the longest length, then one
piece for each binary digit of the rest, longest first. Sequences of one length
form a bucket to draw batches from. No sequence holds two documents and none
needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselift.llm.tables import table
from houselift.llm.tokens import END_OF_TEXT, encoder, tokenizer_path
from houselift.llm.words import blocks

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary")


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of each piece of documents with so many tokens."""
    whole = lengths // longest
    digits = 2 ** np.arange(longest.bit_length() - 2, -1, -1)
    has = (lengths[:, None] % longest) & digits > 0
    count = whole + has.sum(1)
    row = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    size = np.full(len(row), longest)
    size[nth >= whole[row]] = np.broadcast_to(digits, has.shape)[has]
    ends = np.cumsum(size)
    before = np.cumsum(lengths) - lengths
    return row, ends - size - before[row], size


def with_end(ids: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the end-of-text id after each row's ids."""
    return np.insert(ids, borders[1:], END_OF_TEXT), borders + np.arange(len(borders))


def pack(docs: DataFrame, tokenizer: str, longest: int = 2048) -> DataFrame:
    """One row per sequence: its document, place, length and ids (little-endian unsigned 32-bit).

    `longest` is a power of two. A null or empty text is the end-of-text id
    alone; a null doc_id stays null; repeated rows are packed as often as they
    occur; other columns are ignored. An empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in blocks(batches):
            ids, borders = with_end(*encode(batch.column("text")))
            lengths = np.diff(borders)
            row, start, size = binary_pieces(lengths, longest)
            raw, at = memoryview(ids.astype("<u4").tobytes()), (borders[row] + start) * 4
            pieces = [raw[a:b] for a, b in zip(at.tolist(), (at + size * 4).tolist())]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(row)), "start": start, "length": size,
                "ids_crc32": pa.array(map(zlib.crc32, pieces), pa.int64()), "doc_tokens": lengths[row],
                "ids": pa.array(map(bytes, pieces), pa.binary()),
            })

    pieces = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"), "ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of a power of two of tokens, 2048 at most, without the ids themselves."""
    return pack(table(spark, data_dir, "documents"), tokenizer_path()).drop("ids")
