"""Removing repeated passages: every run of 35 words that occurs anywhere else in the corpus.

Each window of words has a Rabin-Karp hash. Documents are dealt into chunks; a
chunk sends each hash it holds once, sorted and packed, to the bucket that the
hash belongs to. Buckets find the hashes that several chunks hold and answer with
one bit for each hash received. The chunk, which computes its hashes anew, marks
repeated windows, merges them into maximal intervals and cuts these out. So a
window costs eight bytes and a bit of shuffling, and a passage that very many
documents share is met once per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselift.llm.tables import table
from houselift.llm.words import Texts, covered

WINDOW = 35
CHUNK_BYTES = 4 << 20


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are equal ranges of hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def held_elsewhere(parts: list[np.ndarray]) -> list[np.ndarray]:
    """For arrays of distinct hashes, marks those that another array holds too."""
    values = np.concatenate(parts)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    same = ranked[1:] == ranked[:-1]
    several = np.zeros(len(values), bool)
    several[order[1:][same]] = True
    several[order[:-1][same]] = True
    return np.split(several, np.cumsum([len(p) for p in parts])[:-1])


def cut_out(t: Texts, gone: np.ndarray) -> pa.Array:
    """The texts without the marked words, the others joined by one space."""
    starts, ends = t.starts[~gone], t.ends[~gone]
    kept = np.bincount(t.row_of_word()[~gone], minlength=len(t.rows) - 1)
    lengths = ends - starts + 1
    border = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=border[1:])
    data = np.append(t.bytes, np.uint8(32))[np.repeat(starts - border[:-1], lengths) + np.arange(border[-1])]
    data[border[1:] - 1] = 32
    rows = np.append(0, np.cumsum(kept))
    last = np.zeros(len(data), bool)
    last[border[rows[1:][kept > 0]] - 1] = True  # no space after a text's last word
    offsets = border[rows] - np.append(0, np.cumsum(kept > 0))
    return pa.LargeStringArray.from_buffers(len(kept), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[~last].tobytes()))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed, kept_text and removed (first and end word of each interval) of each row.

    A window counts as repeated when its words also start at any other place, in
    the same document or another; a repeated row repeats all its windows. Windows
    are judged on the input as it is. A null text has no words; a text shorter than
    the window stays whole. Rows with the same doc_id are treated one by one.
    Hashes have 64 bits: among n windows, one is removed in error with probability n / 2**64.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    chunks = max(16, -(-size // CHUNK_BYTES))
    dealt = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("bigint").alias("chunk"))

    def send(key: tuple, group: pa.Table) -> pa.Table:
        t = Texts(group.column("text").combine_chunks())
        hashes = np.unique(t.windows(t.word_hashes(), window)[1])
        bucket = bucket_of(hashes, chunks)
        edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
        return pa.table({"chunk": pa.array([key[0].as_py()] * (len(edges) - 1), pa.int64()), "bucket": bucket[edges[:-1]],
                         "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})

    def answer(group: pa.Table) -> pa.Table:
        found = held_elsewhere([np.frombuffer(x, np.uint64) for x in group.column("hashes").to_pylist()])
        return pa.table({"chunk": group.column("chunk"), "bucket": group.column("bucket"), "found": pa.array([np.packbits(x).tobytes() for x in found], pa.binary())})

    def finish(group: pa.Table, answers: pa.Table) -> pa.Table:
        t = Texts(group.column("text").combine_chunks())
        first, hashes = t.windows(t.word_hashes(), window)
        unique, which, n = np.unique(hashes, return_inverse=True, return_counts=True)
        again = n > 1
        edges = np.searchsorted(bucket_of(unique, chunks), np.arange(chunks + 1))
        for bucket, found in zip(answers.column("bucket").to_pylist(), answers.column("found").to_pylist()):
            a, b = edges[bucket], edges[bucket + 1]
            again[a:b] |= np.unpackbits(np.frombuffer(found, np.uint8), count=b - a).astype(bool)
        gone = covered(first[again[which]], window, len(t.starts))
        row_of = t.row_of_word()
        # a new interval begins at a removed word whose neighbour stays or belongs to another text
        edge = np.ones(len(gone) + 1, bool)
        edge[1:-1] = row_of[1:] != row_of[:-1]
        begin = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])))
        end = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False))) + 1
        spans = pa.StructArray.from_arrays([pa.array(x - t.rows[row_of[begin]]) for x in (begin, end)], ["start", "end"])
        return pa.table({"doc_id": group.column("doc_id"), "n_words": np.diff(t.rows), "n_removed": np.bincount(row_of[gone], minlength=group.num_rows),
                         "kept_text": cut_out(t, gone).cast(pa.string()),
                         "removed": pa.ListArray.from_arrays(np.searchsorted(row_of[begin], np.arange(group.num_rows + 1)).astype(np.int32), spans)})

    sent = dealt.groupBy("chunk").applyInArrow(send, "chunk bigint, bucket bigint, hashes binary")
    answers = sent.groupBy("bucket").applyInArrow(answer, "chunk bigint, bucket bigint, found binary")
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        finish, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, removed array<struct<start: bigint, end: bigint>>")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeated passages, and the digest of what stays."""
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
