"""Toxic spans by a linear-chain conditional random field over words.

Labels mark whole documents. Words and word beginnings that meet many different
surroundings in toxic documents and few in others become the cues of a token
labelling: a cue within a toxic document is a toxic token. A two-state chain is
fitted to these tokens; its forward-backward marginals give each word's
probability of being part of an insult, runs of likely words are the offending
spans, and a logistic curve over their sum gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselift.llm.tables import stored, table
from houselift.llm.words import BYTE_BASE, FOLDED_VALUES, LETTERS, Texts, blocks, mix, stretches

SAMPLE = 5000       # labelled documents to learn from, at most
CHAIN_SAMPLE = 1000  # of these, documents that the chain is fitted to
BEGINNING = 4       # bytes of a word's beginning
LEAST_CONTEXTS = 5
STEPS = 128


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id; its label is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def word_cues(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its first bytes, case ignored."""
    values = FOLDED_VALUES[t.bytes]
    start = stretches(values, BYTE_BASE, t.starts, np.minimum(t.starts + BEGINNING, t.ends))
    return stretches(values, BYTE_BASE, t.starts, t.ends), start ^ np.uint64(0x5BD1E995)


@dataclass
class Model:
    """Cues (sorted hashes) with their log odds, the chain's weights and the curve of the score."""

    cues: np.ndarray
    odds: np.ndarray
    chain: np.ndarray
    curve: np.ndarray

    def evidence(self, words: np.ndarray, beginnings: np.ndarray) -> np.ndarray:
        """The stronger cue of each word, 0 without any."""
        out = np.zeros(len(words))
        for x in (words, beginnings):
            if len(self.cues):
                at = np.minimum(np.searchsorted(self.cues, x), len(self.cues) - 1)
                out = np.maximum(out, np.where(self.cues[at] == x, self.odds[at], 0))
        return out

    def toxic(self, words: np.ndarray, beginnings: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Each word's probability of being toxic; rows: borders of the texts."""
        return marginals(self.evidence(words, beginnings), rows, self.chain)[0]

    def score(self, chance: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic, from the expected number of its toxic words."""
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * expected(chance, rows), -500, 500)))


def expected(chance: np.ndarray, rows: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(chance))
    return np.log(np.diff(sums[rows]) + 0.05)


def marginals(x: np.ndarray, rows: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of state 1 at each word, and the expected number of moves between the states (2 by 2).

    chain: bias and weight of the evidence, then the log potentials of staying in
    or moving to state 1 from 0, to 0 from 1 and of staying in 1. All texts run as one chain that starts
    anew at each text, cut into pieces of equal length that advance together: first
    every piece's product of steps, then the state at its ends, then each word.
    """
    n = len(x)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    pieces = -(-n // STEPS)
    move = np.exp([[0.0, chain[2]], [chain[3], chain[4]]])
    potential = np.ones(pieces * STEPS)
    potential[:n] = np.exp(np.clip(chain[0] + chain[1] * x, -30, 30))
    fresh = np.zeros(pieces * STEPS, bool)
    fresh[rows[:-1][np.diff(rows) > 0]] = True
    fresh[n:] = True
    step = np.empty((STEPS, pieces, 2, 2))
    first = fresh.reshape(pieces, STEPS).T
    for i in (0, 1):
        step[:, :, i, 0] = np.where(first, 1, move[i, 0])
        step[:, :, i, 1] = np.where(first, 1, move[i, 1]) * potential.reshape(pieces, STEPS).T

    def scaled(v: np.ndarray) -> np.ndarray:
        return v / v.sum(tuple(range(1, v.ndim)), keepdims=True)

    whole = np.broadcast_to(np.eye(2), (pieces, 2, 2))
    for k in range(STEPS):
        whole = scaled(whole @ step[k])
    before, after = np.ones((pieces, 2)), np.ones((pieces, 2))
    for k in range(1, pieces):
        v = before[k - 1] @ whole[k - 1]
        before[k] = v / v.sum()
    for k in range(pieces - 2, -1, -1):
        v = whole[k + 1] @ after[k + 1]
        after[k] = v / v.sum()
    ahead, behind = np.empty((STEPS + 1, pieces, 2)), np.empty((STEPS + 1, pieces, 2))
    ahead[0], behind[STEPS] = before, after
    for k in range(STEPS):
        ahead[k + 1] = scaled(np.einsum("pi,pij->pj", ahead[k], step[k]))
    for k in range(STEPS - 1, -1, -1):
        behind[k] = scaled(np.einsum("pij,pj->pi", step[k], behind[k + 1]))
    both = ahead[1:] * behind[1:]
    chance = (both[..., 1] / both.sum(2)).T.ravel()[:n]
    pairs = ahead[:-1, :, :, None] * step * behind[1:, :, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return chance, pairs[~first].sum(0)


def fit_chain(x: np.ndarray, rows: np.ndarray, labels: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights that make the labelled tokens likeliest, by gradient ascent with a small penalty."""
    chain, speed, size = np.array([-3.0, 1.0, -1.0, 0.0, 0.0]), np.zeros(5), np.zeros(5)
    inner = np.ones(len(x), bool)
    inner[rows[:-1][np.diff(rows) > 0]] = False
    pair = np.flatnonzero(inner)
    seen = np.bincount(labels[pair - 1] * 2 + labels[pair], minlength=4).reshape(2, 2)
    for k in range(1, rounds + 1):
        chance, moves = marginals(x, rows, chain)
        gap = labels - chance
        slope = np.array([gap.sum(), (gap * x).sum(), *(seen - moves).ravel()[1:]]) / max(labels.sum(), 1) - 0.01 * chain
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        chain = chain + 0.15 * (speed / (1 - 0.9**k)) / (np.sqrt(size / (1 - 0.99**k)) + 1e-8)
    return chain


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic curve by Newton's method with a small penalty."""
    a, w = np.stack([np.ones(len(x)), x], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w = w + np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2), a.T @ (y - p) - 0.01 * w)
    return w


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]]) -> Model:
    """Learn from (label, hashes of words, hashes of their beginnings) of labelled texts."""
    if not examples:
        return Model(np.zeros(0, np.uint64), np.zeros(0), np.array([-3.0, 1, -1, 0, 0]), np.array([-3.0, 0]))
    label = np.array([x[0] for x in examples])
    rows = np.append(0, np.cumsum([len(x[1]) for x in examples]))
    words, beginnings = (np.concatenate([x[k] for x in examples]) for k in (1, 2))
    toxic = np.repeat(label, np.diff(rows)).astype(bool)
    # copies repeat their surroundings, so each cue counts once for each pair of neighbours
    around = mix(np.append(0, words[:-1]).astype(np.uint64)) + np.append(words[1:], 0).astype(np.uint64)
    cues, odds = [], []
    for x in (words, beginnings):
        _, once = np.unique(mix(x ^ mix(around)) ^ toxic.astype(np.uint64), return_index=True)
        values, which = np.unique(x[once], return_inverse=True)
        bad, good = (np.bincount(which, toxic[once] == side, len(values)) for side in (True, False))
        ratio = np.log((bad + 0.5) / (toxic[once].sum() + 1)) - np.log((good + 0.5) / ((~toxic[once]).sum() + 1))
        strong = (bad >= LEAST_CONTEXTS) & (ratio > 2)
        cues.append(values[strong])
        odds.append(ratio[strong])
    cues, odds = np.concatenate(cues), np.concatenate(odds)
    order = np.argsort(cues)
    model = Model(cues[order], odds[order], np.zeros(5), np.zeros(2))
    evidence = model.evidence(words, beginnings)
    # the chain learns from as many toxic as other documents
    some = np.sort(np.concatenate([np.flatnonzero(label == side)[:CHAIN_SAMPLE // 2] for side in (0, 1)]))
    picked = np.concatenate([np.arange(rows[k], rows[k + 1]) for k in some])
    few = np.append(0, np.cumsum(np.diff(rows)[some]))
    model.chain = fit_chain(evidence[picked], few, (toxic[picked] & (evidence[picked] > 0)).astype(int))
    parts = [rows[k:k + 501] for k in range(0, len(label), 500)]  # few documents at a time need little memory
    model.curve = fit_curve(np.concatenate([expected(marginals(evidence[r[0]:r[-1]], r - r[0], model.chain)[0], r - r[0]) for r in parts]), label)
    return model


def learned(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit the model to a sample of labelled documents that are not held out; only hashes of words reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            t = Texts(batch.column("text"), LETTERS)
            hashes = [[x[a:b].tobytes() for a, b in zip(t.rows, t.rows[1:])] for x in word_cues(t)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("toxic"), *(pa.array(x, pa.binary()) for x in hashes)], ["doc_id", "toxic", "words", "beginnings"])

    chosen = stored(labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
                    .select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(chosen, "doc_id")
    found = texts.select("doc_id", "toxic", "text").mapInArrow(run, "doc_id bigint, toxic int, words binary, beginnings binary").toArrow().sort_by("doc_id")
    columns = (found.column(c).to_pylist() for c in ("toxic", "words", "beginnings"))
    return fit([(y, np.frombuffer(w, np.uint64), np.frombuffer(b, np.uint64)) for y, w, b in zip(*columns)])


def find_toxic(docs: DataFrame, model: Model, likely: float = 0.5) -> DataFrame:
    """One row for each row of `docs`: doc_id, score (0 to 1) and spans of likely toxic words.

    Places are code points, the end exclusive. A null or empty text gets the score of
    a text without toxic words; repeated rows are scored alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            t = Texts(batch.column("text"), LETTERS)
            chance = model.toxic(*word_cues(t), t.rows)
            row_of, hit = t.row_of_word(), np.flatnonzero(chance >= likely)
            first = np.ones(len(hit), bool)
            first[1:] = (np.diff(hit) > 1) | (np.diff(row_of[hit]) > 0)
            last = np.append(first[1:], True)[:len(hit)]
            begin, end = hit[first], hit[last]
            base = t.characters(t.borders[:-1])[row_of[begin]]
            spans = pa.StructArray.from_arrays([pa.array(t.characters(t.starts[begin]) - base), pa.array(t.characters(t.ends[end]) - base)], ["start", "end"])
            places = pa.array(np.searchsorted(row_of[begin], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(chance, t.rows)), pa.ListArray.from_arrays(places, spans)], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, score double, spans array<struct<start: bigint, end: bigint>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, and its verdict at 0.5."""
    docs = table(spark, data_dir, "documents")
    model = learned(docs, table(spark, data_dir, "labels"))
    return find_toxic(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                          (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("spans").alias("n_spans"))
