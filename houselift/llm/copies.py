"""Exact copies: an incoming batch against an immutable snapshot of what is already stored.

The snapshot's digests lie in buckets, each with a static filter. A digest of the
batch that its bucket's filter rejects is new for certain, and needs only be
grouped within the batch; the others are compared with the snapshot's whole digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselift.llm import fuse
from houselift.llm.tables import rows_of, stored, table, text_fingerprint

BUCKET_KEYS = 50_000


def normalised(text: Column) -> Column:
    """Texts are equal when they are identical after lower-casing A-Z; null counts as empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), upper, upper.lower())


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest (SHA-256 of the normalised text), the digest's first 60 bits, the text's own fingerprint, and a number for the row."""
    digest = F.sha2(normalised(F.col("text")), 256)
    return (docs.select("doc_id", digest.alias("digest"), text_fingerprint(docs).alias("fingerprint"), F.monotonically_increasing_id().alias("row"))
            .withColumn("key", F.conv(F.substring("digest", 1, 15), 16, 10).cast("bigint")))


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One static filter for each bucket of the snapshot's digests."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        seed, segment, slots = fuse.build(group.column("key").to_numpy())
        return pa.table({"bucket": [key[0].as_py()], "seed": [seed], "segment": [segment], "slots": [slots.tobytes()]})

    keys = snapshot.select("key").distinct().withColumn("bucket", F.col("key") % buckets)
    return keys.groupBy("bucket").applyInArrow(run, "bucket bigint, seed bigint, segment bigint, slots binary")


def screened(keys: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The keys that the filter of their bucket lets pass."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not right.num_rows:
            return left.select(["key"]).slice(0, 0)
        f = right.to_pylist()[0]
        passed = fuse.contains(left.column("key").to_numpy(), f["seed"], f["segment"], np.frombuffer(f["slots"], np.uint8))
        return left.select(["key"]).filter(pa.array(passed))

    return (keys.withColumn("bucket", F.col("key") % buckets).groupBy("bucket")
            .cogroup(filters.groupBy("bucket")).applyInArrow(run, "key bigint"))


def exact_copies(batch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Group equal texts of a batch and a snapshot; the row with the largest doc_id of a group stays.

    One row for each input row of either: doc_id, keep_id, group_size, kept,
    text_sha256, in_snapshot and the fingerprint of the text. Of rows that share the largest doc_id one is kept; a
    null doc_id is smaller than any other. Both tables need doc_id and text; either may be empty.
    """
    rows = stored(digests(snapshot).withColumn("in_snapshot", F.lit(True)).unionByName(digests(batch).withColumn("in_snapshot", F.lit(False))))
    old, new = rows.where("in_snapshot"), rows.where("not in_snapshot")
    best = F.max(F.struct("doc_id", "in_snapshot", "row")).alias("best")
    old_texts = old.groupBy("digest", "key").agg(best, F.count(F.lit(1)).alias("n"))
    new_texts = stored(new.groupBy("digest", "key").agg(best, F.count(F.lit(1)).alias("n")))

    n_old = old.count()
    buckets = max(16, -(-n_old // BUCKET_KEYS))
    passed = screened(new_texts.select("key").distinct(), snapshot_filters(old, buckets), buckets)
    maybe_old = new_texts.join(passed, "key", "left_semi")
    found = old_texts.join(maybe_old.select("digest", F.col("best").alias("new_best"), F.col("n").alias("n_new")), "digest", "left")
    groups = (found.select("digest", F.greatest("best", F.coalesce("new_best", "best")).alias("best"), (F.col("n") + F.coalesce("n_new", F.lit(0))).alias("n"))
              .unionByName(new_texts.join(found.where("n_new is not null"), "digest", "left_anti").select("digest", "best", "n")))
    return rows.join(groups, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        ((F.col("best.row") == F.col("row")) & (F.col("best.in_snapshot") == F.col("in_snapshot"))).alias("kept"),
        F.col("digest").alias("text_sha256"), "in_snapshot", "fingerprint")


def halves(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch and snapshot: documents in the upper half of the range of ids, and the earlier ones."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = (low + high) // 2 if low is not None else 0
    early = F.coalesce(F.col("doc_id") <= middle, F.lit(True))
    return docs.where(~early), docs.where(early)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row for each different text, with all its columns: the one with the largest doc_id.

    Null texts count as empty. Of rows with the same doc_id and text, any one stays.
    """
    return rows_of(docs, exact_copies(*halves(docs)).where("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and whether it is the one."""
    return exact_copies(*halves(table(spark, data_dir, "documents"))).drop("in_snapshot", "fingerprint")
