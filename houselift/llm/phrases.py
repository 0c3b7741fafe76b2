"""Phrases whose words occur together far more often than apart, by Toivonen's mining.

The frequent words are counted first, and a bounded sample of the corpus proposes phrases that are likely
frequent. One pass over everything then counts, exactly, each proposed phrase and the border around them:
every phrase that wasn't proposed though both of its parts (all words but the last, all but the first)
were. A phrase can be frequent only if its parts are, so nothing is missed as long as the border holds
no frequent phrase. Where it does, further passes count the phrases that these open up, until no new
one is frequent.

Texts are turned once into chunks of word numbers. A chunk sends the hash and number of each
phrase that is due to the bucket its hash belongs to; the bucket adds up and tells those
chunks which of them are frequent, how often they occur, and which chunk is to report them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houselift.llm.passages import bucket_of
from houselift.llm.tables import stored, table
from houselift.llm.words import BYTE_BASE, BYTE_VALUES, Texts, blocks, mix, stretches

LEAST = 10  # occurrences of a phrase
LONGEST = 3  # words
MOST_COVERED = 50  # percent of a phrase's occurrences that lie in one longer phrase, from which on it is dropped
TOP = 2000
SAMPLE_WORDS = 4_000_000  # the proposed words and phrases take at most sixteen bytes for each of these
BUCKET_HASHES = 1_000_000

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
INSIDE = ~BREAKS
INSIDE[[0x20, 0x09]] = False

CHUNK = "nth bigint, words array<string>, hashes binary, langs array<string>, lang_words array<bigint>, lang binary, codes binary"
PHRASE = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("hash", pa.int64()), ("inner", pa.list_(pa.int64())),
                    *((c, pa.int64()) for c in ("a", "l", "r", "score"))])
TOLD = pa.schema([("chunk", pa.int64()), *((c, pa.binary()) for c in ("hashes", "totals", "own")), ("round", pa.int32()), ("missed", pa.int64())])
ANSWER = "chunk bigint, hashes binary, totals binary, own binary, round int, missed bigint"


def chunks(docs: DataFrame) -> DataFrame:
    """Runs of documents as numbers of words: chunk, the different words (by language) with their hashes, and the codes.

    A code is twice a word's number, plus one where a piece of text begins.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nth = 0
        for batch in blocks(batches):
            t = Texts(batch.column("text"), INSIDE)
            if not len(t.starts):
                continue
            named = batch.column("lang").dictionary_encode()
            langs, lang = named.dictionary.to_pylist(), named.indices.to_numpy()[t.row_of_word()]
            names = Texts(pa.array(langs, pa.string()))
            own = stretches(BYTE_VALUES[names.bytes], BYTE_BASE, names.borders[:-1], names.borders[1:])
            hashes = joined(own[lang], t.word_hashes(folded=True), 1)  # not symmetric: "es" in de isn't "de" in es
            unique, example, which = np.unique(hashes, return_index=True, return_inverse=True)
            breaks = np.cumsum(BREAKS[t.bytes], dtype=np.int32)[t.starts]
            begins = np.ones(len(which), bool)
            begins[1:] = breaks[1:] != breaks[:-1]
            begins[t.rows[:-1][np.diff(t.rows) > 0]] = True
            raw = t.bytes.tobytes()
            words = [raw[a:b].lower().decode() for a, b in zip(t.starts[example].tolist(), t.ends[example].tolist())]
            yield pa.record_batch([pa.array([x], k) for x, k in (
                (nth, pa.int64()), (words, pa.list_(pa.string())), (packed_hashes(unique), pa.binary()), (langs, pa.list_(pa.string())),
                (np.bincount(lang, minlength=len(langs)), pa.list_(pa.int64())), (lang[example].astype(np.int32).tobytes(), pa.binary()),
                (packed((which * 2 + begins).astype(np.int32)), pa.binary()))],
                ["nth", "words", "hashes", "langs", "lang_words", "lang", "codes"])
            nth += 1

    cut = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string")).mapInArrow(run, CHUNK)
    return cut.select((F.spark_partition_id().cast("bigint") * 2**32 + F.col("nth")).alias("chunk"), *[c for c in cut.columns if c != "nth"])


def joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The hash of a phrase of `size` words from those of its parts."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + mix(right + np.uint64(size)))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each value in a sorted array, or -1."""
    at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
    return np.where(known[at] == values, at, -1) if len(known) else np.full(len(values), -1)


@dataclass
class Known:
    """Frequent phrases of a chunk, sorted by hash: how often each occurs in the corpus, since which pass that is known, and whose it is to report."""

    hashes: np.ndarray
    totals: np.ndarray
    since: np.ndarray
    own: np.ndarray

    @classmethod
    def of(cls, answers: pa.Table) -> Known:
        columns = {c: answers.column(c).to_pylist() for c in ("hashes", "totals", "own", "round")}
        parts = [unpacked_hashes(x) for x in columns["hashes"]]
        hashes = np.concatenate([np.zeros(0, np.uint64), *parts])
        totals, own = (np.concatenate([np.zeros(0, t), *[unpacked(x, t) for x in columns[c]]]) for c, t in (("totals", np.int64), ("own", bool)))
        since = np.repeat(np.array(columns["round"], np.int64), [len(x) for x in parts])
        order = np.argsort(hashes)
        return cls(hashes[order], totals[order], since[order], own[order])


@dataclass
class Level:
    """The different phrases of one length in a chunk."""

    size: int
    hashes: np.ndarray
    counts: np.ndarray  # occurrences in the chunk
    due: np.ndarray  # the pass that counts the phrase; 0: none, so far
    meant: np.ndarray  # whether it was proposed
    totals: np.ndarray  # occurrences in the corpus, where they are known to be frequent
    own: np.ndarray
    heads: list[np.ndarray]  # totals of the first 1, 2, ... words
    tails: list[np.ndarray]  # totals of the last 1, 2, ... words
    inner: list[np.ndarray]  # hashes of the shorter phrases within, from two words on
    words: np.ndarray  # numbers of the words


def levels(hashes: np.ndarray, codes: np.ndarray, proposed: np.ndarray | None, known: Known, longest: int) -> Iterator[Level]:
    """A chunk's words, then its phrases of two words, and so on, as far as their parts are proposed (None: all are) or frequent."""
    def level(size: int, hashes: np.ndarray, counts: np.ndarray, due: np.ndarray, *rest: object) -> tuple[Level, np.ndarray]:
        at = among(hashes, known.hashes)
        found = at >= 0
        take = (lambda x: np.where(found, x[at], 0)) if len(known.hashes) else (lambda x: np.zeros(len(hashes), x.dtype))
        meant = np.ones(len(hashes), bool) if proposed is None else among(hashes, proposed) >= 0
        return Level(size, hashes, counts, due, meant, take(known.totals), take(known.own).astype(bool), *rest), take(known.since)

    ids, at = codes >> 1, np.arange(len(codes))
    begins = (codes & 1).astype(bool)
    one, since = level(1, hashes, np.bincount(ids, minlength=len(hashes)), np.ones(len(hashes), int), [], [], [], np.arange(len(hashes))[:, None])
    yield one
    for size in range(2, longest + 1):
        open_ = (one.meant | (since > 0))[ids]
        at, ids = at[open_], ids[open_]
        pair = np.flatnonzero((np.diff(at) == 1) & ~begins[at[1:]]) if len(at) else np.zeros(0, int)
        unique, ids, counts = np.unique(ids[pair].astype(np.int64) * len(one.hashes) + ids[pair + 1], return_inverse=True, return_counts=True)
        at, (a, b) = at[pair], np.divmod(unique, max(len(one.hashes), 1))
        due = np.where(one.meant[a] & one.meant[b], 1, np.where((since[a] > 0) & (since[b] > 0), np.maximum(since[a], since[b]) + 1, 0))
        inner = [one.hashes[a], one.hashes[b], *[x[i] for x in one.inner for i in (a, b)]] if size > 2 else []
        one, since = level(size, joined(one.hashes[a], one.hashes[b], size), counts, due, [*[x[a] for x in one.heads], one.totals[a]],
                                  [*[x[b] for x in one.tails], one.totals[b]], inner, np.hstack([one.words[a], one.words[b][:, -1:]]))
        yield one


def packed(values: np.ndarray) -> bytes:
    """Small numbers take an eighth of their room compressed."""
    return zstandard.compress(values.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def packed_hashes(values: np.ndarray) -> bytes:
    """Sorted hashes as the steps between them, all first bytes, then all second ones: the highest are mostly zero and shrink."""
    return packed(np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T)


def unpacked_hashes(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(unpacked(data, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


NOTHING = Known(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, bool)))


def frequent_words(chunked: DataFrame, n_words: int, least: int, most: int) -> np.ndarray:
    """Hashes of all words with `least` occurrences; where they are more than `most`, of the commonest of them, again at most so many."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, codes in zip(*(x.to_pylist() for x in batch.columns)):
                hashes = unpacked_hashes(hashes)
                yield pa.record_batch({"hash": hashes.view(np.int64), "n": np.bincount(unpacked(codes, np.int32) >> 1, minlength=len(hashes))})

    words = chunked.select("hashes", "codes").mapInArrow(run, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    words = stored(words.where(F.col("n") >= least))
    if words.count() > most:
        words = words.where(F.col("n") > n_words / most)
    return words.select("hash").toArrow().column(0).to_numpy().view(np.uint64)


def proposals(chunked: DataFrame, n_words: int, least: int, longest: int, sample_words: int) -> np.ndarray:
    """Sorted hashes of the frequent words, and of the longer phrases, but the longest, that seem frequent in a sample of pieces of text.

    The bar for phrases is two standard deviations below what one of `least` occurrences has there.
    """
    share = min(1.0, sample_words / max(n_words, 1))
    bar = max(2, int(least * share - 2 * (least * share * (1 - share)) ** 0.5)) if share < 1 else least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, hashes, codes in zip(*(x.to_pylist() for x in batch.columns)):
                codes = unpacked(codes, np.int32)
                piece = np.cumsum(codes & 1).astype(np.uint64) + np.uint64(chunk) * np.uint64(0xC2B2AE3D27D4EB4F)
                chosen = codes[(mix(piece) >> np.uint64(11)).astype(float) * 2.0**-53 < share]
                for x in levels(unpacked_hashes(hashes), chosen, None, NOTHING, longest - 1):
                    if x.size > 1:
                        yield pa.record_batch({"hash": x.hashes.view(np.int64), "n": x.counts})

    counted = chunked.select("chunk", "hashes", "codes").mapInArrow(run, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    phrases = counted.where(F.col("n") >= bar).select("hash").toArrow().column(0).to_numpy().view(np.uint64)
    return np.sort(np.concatenate([frequent_words(chunked, n_words, least, sample_words), phrases]))


def counted(chunked: DataFrame, answers: DataFrame | None, nth: int, proposed: np.ndarray, buckets: int, least: int, longest: int) -> DataFrame:
    """One pass: count the phrases that are due, and tell each chunk which of its own are frequent."""
    def sent(chunk: int, hashes: bytes, codes: bytes, known: Known) -> pa.Table:
        due = [(x.hashes[now], x.counts[now] * 2 + (~x.meant[now] & (x.size < longest)))
               for x in levels(unpacked_hashes(hashes), unpacked(codes, np.int32), proposed, known, longest) for now in [x.due == nth]]
        values, counts = (np.concatenate(x) for x in zip(*due))
        order = np.argsort(values)
        values, counts = values[order], counts[order].astype(np.int32)
        bucket = bucket_of(values, buckets)
        edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
        cut = list(zip(edges, edges[1:]))
        return pa.table({"chunk": pa.array([chunk] * len(cut), pa.int64()), "bucket": bucket[edges[:-1]],
                         "hashes": pa.array([packed_hashes(values[a:b]) for a, b in cut], pa.binary()), "counts": pa.array([packed(counts[a:b]) for a, b in cut], pa.binary())})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(x.to_pylist() for x in batch.columns)):
                yield from sent(*row, NOTHING).to_batches()

    def later(group: pa.Table, told: pa.Table) -> pa.Table:
        return sent(*(group.column(c)[0].as_py() for c in ("chunk", "hashes", "codes")), Known.of(told))

    def add(group: pa.Table) -> pa.Table:
        parts = [unpacked_hashes(x) for x in group.column("hashes").to_pylist()]
        values, counts = np.concatenate(parts), np.concatenate([unpacked(x, np.int32) for x in group.column("counts").to_pylist()])
        order = np.argsort(values, kind="stable")
        start = np.flatnonzero(np.append(True, np.diff(values[order]) > 0))
        sums = np.add.reduceat((counts >> 1).astype(np.int64)[order], start)
        totals = np.empty(len(values), np.int64)
        totals[order] = np.repeat(sums, np.diff(np.append(start, len(values))))
        own = np.zeros(len(values), bool)
        own[order[start]] = True  # the first chunk that holds a phrase reports it
        rows = []
        for chunk, a, b in zip(group.column("chunk").to_pylist(), *(lambda e: (e, e[1:]))(np.cumsum([0, *map(len, parts)]))):
            some = a + np.flatnonzero(totals[a:b] >= least)
            if len(some):
                rows.append((chunk, packed_hashes(values[some]), packed(totals[some]), packed(own[some]), nth, int((own[some] & (counts[some] & 1 > 0)).sum())))
        return pa.Table.from_pylist([dict(zip(("chunk", "hashes", "totals", "own", "round", "missed"), r)) for r in rows], TOLD)

    kind = "chunk bigint, bucket bigint, hashes binary, counts binary"
    rows = chunked.select("chunk", "hashes", "codes")
    messages = rows.mapInArrow(first, kind) if answers is None else rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(later, kind)
    return messages.groupBy("bucket").applyInArrow(add, ANSWER)


def frequent_phrases(chunked: DataFrame, answers: DataFrame, longest: int) -> DataFrame:
    """Each frequent phrase of two words or more once: its counts, those of the parts at its weakest cut, and its score."""
    def run(group: pa.Table, told: pa.Table) -> pa.Table:
        row = group.to_pylist()[0]
        words, lang = np.array([*row["words"], None], object)[:-1], np.frombuffer(row["lang"], np.int32)
        out = []
        for x in levels(unpacked_hashes(row["hashes"]), unpacked(row["codes"], np.int32), np.zeros(0, np.uint64), Known.of(told), longest):
            own = np.flatnonzero(x.own)
            if x.size == 1 or not len(own):
                continue
            a = x.totals[own].astype(object)  # whole numbers without limit
            # the lowest score, then the earliest cut
            cuts = [[(1_000_000 * n * n // (l * r), k, l, r) for n, l, r in zip(a, x.heads[k][own].tolist(), x.tails[-1 - k][own].tolist())] for k in range(x.size - 1)]
            score, _, left, right = zip(*map(min, zip(*cuts)))
            inner = np.stack([i[own] for i in x.inner], 1).view(np.int64).tolist() if x.inner else [[]] * len(own)
            out.append(pa.table([pa.array(v, k) for v, k in zip(
                ([row["langs"][i] for i in lang[x.words[own, 0]]], [" ".join(w) for w in words[x.words[own]]], x.hashes[own].view(np.int64), inner, list(a), left, right, score),
                PHRASE.types)], schema=PHRASE))
        return pa.concat_tables(out) if out else PHRASE.empty_table()

    held = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    return held.applyInArrow(run, "lang string, phrase string, hash bigint, inner array<bigint>, a bigint, l bigint, r bigint, score bigint")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase has two to `longest` words within one piece of text; pieces end at punctuation and line
    breaks, and A-Z count as a-z. It occurs `a` times, at least `least`. Cut in two, its parts occur l and r times; the score
    is 1,000,000 a^2 / (l r), rounded down, at the cut where that is lowest. n is the number of words of the
    language. Phrases that mostly occur within a longer one are dropped. The first `top` by score, a and phrase are given.

    A null text is empty, and a null language is "und". Repeated rows count as often as they occur.
    An empty table gives no rows. Phrases are told apart by 64-bit hashes.
    """
    chunked = stored(chunks(docs))
    by_lang = stored(chunked.select(F.inline(F.arrays_zip("langs", "lang_words"))).groupBy(F.col("langs").alias("lang")).agg(F.sum("lang_words").alias("n")))
    n_words = by_lang.agg(F.sum("n")).first()[0] or 0
    proposed = proposals(chunked, n_words, least, longest, sample_words)
    buckets = max(16, n_words // BUCKET_HASHES)
    answers, nth, missed = None, 1, 1
    while missed:  # frequent phrases outside the proposals open up longer ones
        new = stored(counted(chunked, answers, nth, proposed, buckets, least, longest))
        answers, nth = new if answers is None else answers.unionByName(new), nth + 1
        missed = new.agg(F.sum("missed")).first()[0]

    phrases = stored(frequent_phrases(chunked, answers, longest))
    covering = phrases.select(F.explode("inner").alias("hash"), "a").groupBy("hash").agg(F.max("a").alias("longer"))
    free = phrases.join(covering, "hash", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < MOST_COVERED * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(by_lang, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language in the documents."""
    return collocations(table(spark, data_dir, "documents"))
