"""Training order on disk: every sequence gets a global slot by a keyed permutation, and shards hold slots in order.

Documents are put in an order of their own, by a hash of what they hold, so that the same documents give
the same sequences however they are stored. Their tokens, one document after the other, are cut
into sequences of equal length, numbered without gaps. A Feistel network permutes the numbers; a number that
leaves the range is permuted again until it is back in it (cycle walking), so that slots have no
gaps either and anyone with the key can compute a sequence's slot, or the sequence of a slot.

A shard is a plain file of records of equal size: the ids as 16-bit little-endian numbers, then a line feed.
Slot s is record s % per_shard of shard s // per_shard, so a reader resumes at any slot by seeking to it. Spark's own text
writer writes the files, and with it Spark's rule that a failed task leaves nothing behind.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houselift.llm.packing import with_end
from houselift.llm.tables import table
from houselift.llm.tokens import encoder, tokenizer_path
from houselift.llm.words import blocks, mix
from houselift.session import output_path

LENGTH = 2048
PER_SHARD = 16384
ROUNDS = 4
PART_BYTES = 64 << 20
MOST_PARTS = 65_536  # the number of sequences of each part is known to every task
WORDS = 300_000  # that a tokenising process remembers

INDEX = "slot bigint, shard bigint, byte_offset bigint, n_tokens int, ids_crc32 bigint, documents array<struct<doc_id: bigint, start: int>>"


def permuted(numbers: np.ndarray, n: int, key: int, back: bool = False) -> np.ndarray:
    """A permutation of 0 .. n - 1 that depends on the key; back: its inverse."""
    half = max((max(n - 1, 1).bit_length() + 1) // 2, 1)
    mask, shift = np.uint64(2**half - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % 2**64))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for k in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mix(left ^ k) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = left << shift | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def record_size(length: int = LENGTH) -> int:
    return 2 * length + 1


def tokenised(docs: DataFrame, tokenizer: str, parts: int) -> DataFrame:
    """part, place, doc_id, n and ids (16-bit, compressed) of each document, with the end-of-text id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, WORDS)
        for batch in blocks(batches, most_bytes=1 << 20):
            ids, borders = with_end(*encode(batch.column("text")))
            if ids.max() >= 2**16:
                raise ValueError("the tokenizer has ids beyond 16 bits")
            ids = ids.astype("<u2")
            yield pa.record_batch({**{c: batch.column(c) for c in ("part", "place", "doc_id")}, "n": np.diff(borders).astype(np.int64),
                                   "ids": pa.array([zstandard.compress(ids[a:b].tobytes(), 3) for a, b in zip(borders, borders[1:])], pa.binary())})

    place = F.xxhash64("doc_id", "text")
    named = docs.select(F.pmod(place, F.lit(parts)).cast("int").alias("part"), place.alias("place"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return named.mapInArrow(run, "part int, place bigint, doc_id bigint, n bigint, ids binary")


def cut(rows: Iterator[tuple[int, int | None, np.ndarray]], length: int) -> Iterator[tuple[int, int, np.ndarray, int, list[dict]]]:
    """part, number in the part, ids, tokens and documents of each sequence, from documents (part, doc_id, ids) that come part by part.

    Only a part's last sequence is padded, with zeros. A document that began in an earlier sequence has start 0.
    """
    at, nth, ids, filled, held = None, 0, np.zeros(length, "<u2"), 0, []
    for part, doc, tokens in rows:
        if part != at:
            if filled:
                yield at, nth, ids, filled, held
            at, nth, ids, filled, held = part, 0, np.zeros(length, "<u2"), 0, []
        done = 0
        while done < len(tokens):
            some = min(length - filled, len(tokens) - done)
            ids[filled:filled + some] = tokens[done:done + some]
            held.append({"doc_id": doc, "start": filled})
            filled, done = filled + some, done + some
            if filled == length:
                yield at, nth, ids, filled, held
                nth, ids, filled, held = nth + 1, np.zeros(length, "<u2"), 0, []
    if filled:
        yield at, nth, ids, filled, held


def write_shards(docs: DataFrame, tokenizer: str, path: str, key: int = 0, length: int = LENGTH, per_shard: int = PER_SHARD, part_bytes: int = PART_BYTES) -> DataFrame:
    """Write all documents in training order to a new folder `path`, and return its index.

    The ids lie in files under path/kind=ids/shard=N, one for each shard. The index has a row for each sequence:
    slot, shard, byte_offset in the shard's file, n_tokens (the rest is padding), the checksum of its ids, and
    the documents with the place where each begins. The tokens cross the network twice: to their
    document's part, and to their shard.

    A null or empty text is the end-of-text id alone. Equal rows are tokenised as often as they occur. An empty
    table gives no rows and no files.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], INDEX)
    parts = min(max(-(-size // part_bytes), 1), MOST_PARTS)
    dealt = tokenised(docs, tokenizer, parts).repartition("part")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(parts, np.int64)
        for batch in batches:
            np.add.at(totals, batch.column("part").to_numpy(), batch.column("n").to_numpy())
        some = np.flatnonzero(totals)
        yield pa.record_batch({"part": some.astype(np.int32), "n": -(-totals[some] // length)})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where: dict[int, tuple[int, int]] = {}

        def rows() -> Iterator[tuple[int, int | None, np.ndarray]]:
            for batch in batches:
                for part, doc, ids, before, total in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "ids", "before", "total"))):
                    where[part] = before, total
                    yield part, doc, np.frombuffer(zstandard.decompress(ids), "<u2")

        def out(found: list[tuple]) -> pa.RecordBatch:
            numbers = np.array([where[part][0] + nth for part, nth, *_ in found])
            slots = permuted(numbers, where[found[0][0]][1], key)
            lines = []
            for slot, (_, _, ids, n, held) in zip(slots.tolist(), found):
                starts = ";".join(f"{'' if d['doc_id'] is None else d['doc_id']}:{d['start']}" for d in held)
                lines.append(f"{slot},{n},{zlib.crc32(ids)},{starts}".encode())
            data = [zstandard.compress(ids.tobytes(), 3) for _, _, ids, _, _ in found]
            return pa.record_batch({"kind": pa.array(["ids"] * len(found) + ["index"] * len(found)), "shard": np.tile(slots // per_shard, 2), "slot": np.tile(slots, 2),
                                    "value": pa.array(data + lines, pa.binary())})

        found = []
        for sequence in cut(rows(), length):
            found.append(sequence)
            if len(found) == 512:
                yield out(found)
                found = []
        if found:
            yield out(found)

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(k, 512) for k in range(0, batch.num_rows, 512)):
                values = [zstandard.decompress(v) if kind == "ids" else v for kind, v in zip(some.column("kind").to_pylist(), some.column("value").to_pylist())]
                yield pa.record_batch({"kind": some.column("kind"), "shard": some.column("shard"), "slot": some.column("slot"), "value": pa.array(values, pa.binary())})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each part
    numbers = (dealt.mapInArrow(count, "part int, n bigint").groupBy("part").agg(F.sum("n").alias("n"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total")))
    # an inner join would filter one reading of the dealt documents, and they would be tokenised twice
    ordered = dealt.join(F.broadcast(numbers), "part", "left").sortWithinPartitions("part", "place", "doc_id")
    placed = ordered.mapInArrow(place, "kind string, shard bigint, slot bigint, value binary")
    records = placed.repartition("kind", "shard").sortWithinPartitions("kind", "shard", "slot").mapInArrow(plain, placed.schema)
    # the files are written in this order; bytes pass the text writer unchanged
    records.select("kind", "shard", F.col("value").cast("string").alias("value")).write.partitionBy("kind", "shard").option("compression", "none").text(path)
    return read_index(docs.sparkSession, path, length, per_shard)


def read_index(spark: SparkSession, path: str, length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """The index that write_shards stored under `path`."""
    fields = F.split("value", ",", 4)
    documents = F.transform(F.split(fields[3], ";"), lambda d: F.struct(
        F.substring_index(d, ":", 1).try_cast("bigint").alias("doc_id"), F.substring_index(d, ":", -1).cast("int").alias("start")))
    slot = fields[0].cast("bigint")
    return spark.read.schema("value string").text(f"{path}/kind=index").select(
        slot.alias("slot"), F.floor(slot / per_shard).alias("shard"), (slot % per_shard * record_size(length)).alias("byte_offset"),
        fields[1].cast("int").alias("n_tokens"), fields[2].cast("bigint").alias("ids_crc32"), documents.alias("documents"))


def document_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of 2048 ids in training order, written as shards to a new folder of the output root; their index."""
    return write_shards(table(spark, data_dir, "documents"), tokenizer_path(), output_path(spark, "shards", uuid.uuid4().hex))
