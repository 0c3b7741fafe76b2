"""Near copies: documents whose five-word phrases overlap by 0.8 or more, by DartMinHash.

A text is a weighted set: its phrases, each weighing as much as it occurs. Darts
fall on every phrase's region at random, seeded by the phrase, so that equal
regions in two texts receive the same darts. Each dart belongs to one coordinate
of the signature, which keeps its earliest dart. Two signatures agree in a
coordinate with a probability equal to the texts' weighted Jaccard similarity.

Bands of coordinates bring likely pairs together. Each member of a band's group is
first compared with the group's leader, the member that shares most with others, which
in a family of edited copies is the original. That joins most of a family at once. Where
a group still holds texts that nothing links, all its members are compared with each
other, block by block on their phrases, so that copies of an edge member are found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselift.llm.tables import rows_of, stored, table, text_fingerprint
from houselift.llm.words import WORD_BASE, Texts, blocks, mix, stretches

PHRASE = 5
SIMILARITY = 0.8
COORDINATES = 256
BANDS, ROWS = 25, 5  # a pair of similarity 0.8 shares at least one band with probability 0.99995

BLOCK = 256  # texts of a group that are compared with another such block at a time
COLUMNS = 4096  # phrases that a comparison of blocks takes at a time

DOUBT = 0.1  # four standard errors of an estimate from so many coordinates

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _gaps(seeds: np.ndarray) -> np.ndarray:
    """Exponential waiting times."""
    return -np.log((mix(seeds) >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)


def earliest_darts(rows: np.ndarray, strips: np.ndarray, n_rows: int, k: int = COORDINATES) -> np.ndarray:
    """For each row and coordinate, the dart that falls first on the row's strips; 0 where none falls in time.

    A strip is a region of weight one. Darts fall on it at rate one; all rows look
    until about k * (ln k + 2) darts have fallen, which leaves one coordinate in
    seven texts without a dart.
    """
    weight = np.bincount(rows, minlength=n_rows)
    until = k * (np.log(k) + 2) / np.maximum(weight, 1)
    owner, seed, time = [], [], []
    r, s, t, nth, many = rows, strips, np.zeros(len(rows)), 0, 1
    while len(s):
        seeds = s[:, None] + (np.arange(nth + 1, nth + many + 1, dtype=np.uint64) * _STEP)[None, :]
        times = t[:, None] + np.cumsum(_gaps(seeds), 1)
        hit = times <= until[r][:, None]
        owner.append(np.broadcast_to(r[:, None], hit.shape)[hit])
        seed.append(seeds[hit])
        time.append(times[hit])
        on = hit[:, -1]
        r, s, t, nth, many = r[on], s[on], times[on, -1], nth + many, many * 2
    owner, seed, time = (np.concatenate(x) if x else np.zeros(0) for x in (owner, seed, time))
    out = np.zeros(n_rows * k, np.uint64)
    darts = mix(seed.astype(np.uint64) ^ _STEP)
    place = owner.astype(np.int64) * k + (darts >> np.uint64(32)).astype(np.int64) % k
    latest_first = np.argsort(-time)
    out[place[latest_first]] = darts[latest_first]  # of several values for one place, the last stays
    return out.reshape(n_rows, k)


def strips(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of each phrase occurrence, and the number of words of each row.

    The second, third, ... occurrence of a phrase in its text has a hash of its own, so
    that sets of hashes compare as weighted sets of phrases. Fewer than five words are one
    phrase; A-Z count as a-z.
    """
    t = Texts(texts)
    words, row_of, n = t.word_hashes(folded=True), t.row_of_word(), np.diff(t.rows)
    first, phrases = t.windows(words, PHRASE)
    short = np.flatnonzero((n > 0) & (n < PHRASE))
    rows = np.concatenate([row_of[first], short])
    phrases = np.concatenate([phrases, stretches(words, WORD_BASE, t.rows[short], t.rows[short + 1])])
    order = np.lexsort((phrases, rows))
    rows, phrases = rows[order], phrases[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (phrases[1:] != phrases[:-1])
    start = np.flatnonzero(new)
    nth = np.arange(len(rows)) - np.repeat(start, np.diff(np.append(start, len(rows))))
    return rows, mix(phrases + nth.astype(np.uint64) * _STEP), n


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The signature of each text, and whether it has any word."""
    rows, hashes, n = strips(texts)
    return earliest_darts(rows, hashes, len(n)), n > 0


def signature_table(docs: DataFrame) -> DataFrame:
    """row, doc_id, fingerprint, sketch (a byte for each coordinate) and bands of each document with a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most_bytes=1 << 20):
            s, some = signatures(batch.column("text"))
            band = s[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
            keys = np.zeros(band.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                keys = mix(keys * _STEP + band[:, :, k])
            sketch = (s & np.uint64(255)).astype(np.uint8)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel().view(np.int64)))
            out = pa.record_batch({**{c: batch.column(c) for c in ("row", "doc_id", "fingerprint")}, "sketch": pa.array([x.tobytes() for x in sketch], pa.binary()), "bands": lists})
            yield out.filter(pa.array(some))

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), text_fingerprint(docs).alias("fingerprint"), F.col("text").cast("string")).mapInArrow(
        run, "row bigint, doc_id bigint, fingerprint bigint, sketch binary, bands array<bigint>")


def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, COORDINATES) for x in (a, b))
    return pd.Series(((a == b).mean(1) - 1 / 256) / (1 - 1 / 256))


def similarity(a: str, b: str) -> Column:
    """Estimated from the agreeing bytes of two sketches, less those that agree by chance."""
    return F.pandas_udf(_agreement, "double")(a, b)


def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b):
        rows, hashes, _ = strips(pa.array([x, y]))
        common = len(np.intersect1d(hashes[rows == 0], hashes[rows == 1], assume_unique=True))
        out.append(common / max(len(hashes) - common, 1))
    return pd.Series(out, dtype=float)


def exact_where_close(judged: DataFrame, texts: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Replace estimates near the threshold by the similarity of the texts themselves.

    `texts` names one document (doc_id) for each fingerprint.
    """
    close = F.abs(F.col("similarity") - least) < DOUBT
    doubtful = judged.where(close)
    if doubtful.isEmpty():
        return judged
    wanted = doubtful.select(F.explode(F.array("fingerprint", "leader")).alias("fingerprint")).distinct()
    picked = rows_of(docs.select("doc_id", "text"), texts.select("fingerprint", "doc_id").join(wanted, "fingerprint"))
    whole = stored(picked.select(text_fingerprint(picked).alias("fingerprint"), F.col("text").cast("string").alias("one")))
    settled = (doubtful.join(whole, "fingerprint").join(whole.toDF("leader", "two"), "leader")
               .withColumn("similarity", F.pandas_udf(_overlap, "double")("one", "two")))
    return stored(judged.where(~close).unionByName(settled.select(*judged.columns)))


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is linked to, directly or not), for all nodes of the links a, b.

    In each round every node joins its smallest neighbour, and links between the
    joined groups go on; their number falls by half at least.
    """
    found, links = None, stored(links.select("a", "b"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"))
        if found is None:
            found = joined
        else:
            step = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = stored(found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        a, b = (joined.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        links = stored(links.join(a, "a").join(b, "b").where("root_a != root_b")
                       .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct())
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def phrase_sets(docs: DataFrame) -> DataFrame:
    """fingerprint and phrases (their 64-bit hashes) of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most_bytes=1 << 20):
            rows, hashes, n = strips(batch.column("text"))
            borders = np.searchsorted(rows, np.arange(len(n) + 1))
            yield pa.record_batch({"fingerprint": batch.column("fingerprint"), "phrases": pa.array([hashes[a:b].tobytes() for a, b in zip(borders, borders[1:])], pa.binary())})

    return docs.select(text_fingerprint(docs).alias("fingerprint"), F.col("text").cast("string")).mapInArrow(run, "fingerprint bigint, phrases binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The similarity of every two sets of phrases."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[n[column] > 1], (np.cumsum(n > 1) - 1)[column[n[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int((n > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        marks = np.zeros((len(sets), column[b - 1] - first + 1), np.float32)
        marks[owner[a:b], column[a:b] - first] = 1
        common += marks @ marks.T
    np.fill_diagonal(common, sizes)
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)


def links_within(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links a, b between the roots of near copies that share a group.

    `members` has group, fingerprint and root. Every two members of a group meet in one pair
    of blocks; of the links there, as many are given as join what belongs together.
    """
    def run(table: pa.Table) -> pa.Table:
        roots = table.column("root").to_numpy()
        near = overlaps([np.frombuffer(x, np.uint64) for x in table.column("phrases").to_pylist()]) >= least
        near |= roots[:, None] == roots[None, :]
        label, before = np.arange(len(roots)), None
        while before is None or (label != before).any():
            before, label = label, np.where(near, label[None, :], len(roots)).min(1)
            label = label[label]
        pairs = np.unique(np.stack([roots, roots[label]], 1)[roots != roots[label]], axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    counted = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("fingerprint", "group"), F.col("n_blocks")).cast("int")
    # a block meets itself too where it is the only one; else each pair of blocks covers the pairs within both
    other = F.explode(F.when(F.col("n_blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda k: k != F.col("own"))))
    met = members.join(counted, "group").withColumn("own", own).select("group", "fingerprint", "root", "own", other.alias("other"))
    return (met.join(sets, "fingerprint").select("group", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "root", "phrases")
            .groupBy("group", "one", "two").applyInArrow(run, "a bigint, b bigint"))


def near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row for each document: doc_id, class_id, class_size, chosen, fingerprint.

    class_id is the smallest doc_id of the documents that a chain of near copies
    links; exactly one of them is chosen. A document without words is alone in its
    class. Null ids count as larger than any other. An empty table gives no rows.
    """
    signed = stored(signature_table(docs))
    texts = stored(signed.drop("row").dropDuplicates(["fingerprint"]))  # equal texts are compared as one
    seats = texts.select("fingerprint", F.explode("bands").alias("group"))
    sizes = seats.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # a text has a few dozen seats at most
    seated = seats.join(sizes, "group").groupBy("fingerprint").agg(F.sum("n").alias("shared"), F.collect_list("group").alias("groups"))
    members = stored(seated.select("fingerprint", "shared", F.explode("groups").alias("group")))
    leaders = members.groupBy("group").agg(F.max(F.struct("shared", "fingerprint"))["fingerprint"].alias("leader"))
    led = stored(members.join(leaders, "group").where("fingerprint != leader").select("group", "fingerprint", "leader"))
    sketches = texts.select("fingerprint", "sketch")
    judged = stored(led.select("fingerprint", "leader").distinct().join(sketches, "fingerprint").join(sketches.toDF("leader", "other"), "leader")
                    .select("fingerprint", "leader", similarity("sketch", "other").alias("similarity")))
    judged = exact_where_close(judged, texts, docs, least)
    joined = stored(components(judged.where(F.col("similarity") >= least).select(F.col("leader").alias("a"), F.col("fingerprint").alias("b")))
                    .withColumnRenamed("node", "fingerprint"))

    # the leader has met all others of its group; they have yet to meet each other where nothing links them
    rest = led.select("group", "fingerprint").join(joined, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    open_groups = rest.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("group")
    apart = stored(rest.join(open_groups, "group"))
    wanted = rows_of(docs.select("doc_id", "text"), texts.select("fingerprint", "doc_id").join(apart.select("fingerprint").distinct(), "fingerprint"))
    later = components(links_within(apart, stored(phrase_sets(wanted)), least)).toDF("root", "whole")

    everyone = (signed.select("row", "doc_id", "fingerprint").join(joined, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
                .join(later, "root", "left").withColumn("root", F.coalesce("whole", "root")).drop("whole"))
    groups = everyone.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"), F.min("row").alias("first"))
    with_words = everyone.join(groups, "root").select("doc_id", "class_id", "class_size", (F.col("row") == F.col("first")).alias("chosen"), "fingerprint")
    empty = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return with_words.unionByName(empty.select(F.col("doc_id").cast("bigint"), F.col("doc_id").cast("bigint").alias("class_id"), F.lit(1).cast("bigint").alias("class_size"), F.lit(True).alias("chosen"), text_fingerprint(docs).alias("fingerprint")))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class of near copies, with all its columns."""
    return rows_of(docs, near_copies(docs).where("chosen"))


def document_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies(table(spark, data_dir, "documents")).drop("fingerprint", "chosen")
