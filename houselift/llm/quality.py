"""Quality filter by weak supervision: simple rules vote, and their agreement says how far to trust each.

Each rule calls a text good or bad or abstains. Expectation-maximisation over
the votes of the whole corpus estimates how often each rule votes how on good
and on bad texts; the posterior probability that a text is good decides, instead
of a demand that it pass every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselift.llm.tables import table
from houselift.llm.words import BYTE_BASE, BYTE_VALUES, SPACE, Texts, blocks, covered, mix, stretches

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_letters", "n_chars")

_NEVER = -np.inf
#: rule: measure of a text; texts at or below the first bound are good, at or above the second bad, between them the rule abstains
RULES = {
    "symbols": (lambda c: c["n_symbols"] / np.maximum(c["n_words"], 1), 0.01, 0.1),
    "few letters": (lambda c: 1 - c["n_letters"] / np.maximum(c["n_chars"], 1), 0.05, 0.2),
    "repeated lines": (lambda c: c["n_dup_lines"] / np.maximum(c["n_lines"], 1), _NEVER, 0.5),
    "repeated phrases": (lambda c: c["n_repeat_words"] / np.maximum(c["n_words"], 1), _NEVER, 0.3),
    "word length": (lambda c: np.abs(c["word_chars"] / np.maximum(c["n_words"], 1) - 6), _NEVER, 4),
    "few distinct words": (lambda c: -c["n_distinct_words"] / np.clip(c["n_words"], 1, 1000), _NEVER, -0.2),
}


def _classes(codes: list[int] | bytes) -> np.ndarray:
    marks = np.zeros(256, bool)
    marks[list(codes)] = True
    return marks


_SYMBOL = _classes(SYMBOLS)
_LETTER = _classes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)])
_WHOLE = ~_classes(range(0x80, 0xC0))  # bytes that begin a character


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text, over all of it; a null text has none of anything.

    n_repeat_words: words in three-word windows that occur twice or more in the
    text. n_dup_lines: lines with a word that equal an earlier line.
    """
    t = Texts(texts)
    n_rows, n_words = len(t.rows) - 1, np.diff(t.rows)
    words, row_of = t.word_hashes(), t.row_of_word()

    def times(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each row's value occurs in its row; the number of distinct values of each row."""
        keys, first, which, n = np.unique(mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_inverse=True, return_counts=True)
        return n[which], np.bincount(rows[first], minlength=n_rows)

    first, phrases = t.windows(words, 3)
    again, _ = times(row_of[first], phrases)
    repeated = covered(first[again > 1], 3, len(words))
    line_starts, line_ends = t.runs(t.bytes != 10)
    row_of_line = np.searchsorted(t.borders, line_starts, "right") - 1
    full = np.searchsorted(t.starts, line_ends) > np.searchsorted(t.starts, line_starts)
    _, distinct_lines = times(row_of_line[full], stretches(BYTE_VALUES[t.bytes], BYTE_BASE, line_starts[full], line_ends[full]))
    n_lines = np.bincount(row_of_line[full], minlength=n_rows)
    return {
        "n_words": n_words, "word_chars": t.per_row(~SPACE[t.bytes] & _WHOLE[t.bytes]), "n_symbols": t.per_row(_SYMBOL[t.bytes]),
        "n_dup_lines": n_lines - distinct_lines, "n_repeat_words": np.bincount(row_of[repeated], minlength=n_rows), "n_lines": n_lines,
        "n_distinct_words": times(row_of, words)[1], "n_letters": t.per_row(_LETTER[t.bytes]), "n_chars": t.per_row(_WHOLE[t.bytes] & ~SPACE[t.bytes]),
    }


def votes(c: dict[str, np.ndarray]) -> np.ndarray:
    """The rules' votes on each text as one number in base 3: 0 abstains, 1 good, 2 bad."""
    out = np.zeros(len(c["n_words"]), np.int64)
    for measure, good, bad in RULES.values():
        x = measure(c)
        out = out * 3 + np.where(x <= good, 1, np.where(x >= bad, 2, 0))
    return out


def posterior(patterns: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text with each vote pattern is good, fitted to how often the patterns occur.

    Rules count as independent given the truth. The fit starts from rules that
    are right four times in five, which also fixes which class is the good one.
    """
    digits = patterns[:, None] // 3 ** np.arange(len(RULES) - 1, -1, -1) % 3
    cast = np.eye(3)[digits]  # pattern, rule, vote
    prior, rates = 0.5, np.tile([[0.2, 0.64, 0.16], [0.2, 0.16, 0.64]], (len(RULES), 1, 1))
    for _ in range(rounds):
        logs = np.einsum("prv,rcv->pc", cast, np.log(rates)) + np.log([prior, 1 - prior])
        good = 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -500, 500)))
        weight = np.stack([good * n, (1 - good) * n], 1)
        prior = float((weight[:, 0].sum() + 1) / (n.sum() + 2))
        rates = np.einsum("pc,prv->rcv", weight, cast) + [[0.2, 0.64, 0.16], [0.2, 0.16, 0.64]]
        rates /= rates.sum(2, keepdims=True)
    return good


def _measured(docs: DataFrame, keep: list[str], more: str, result) -> DataFrame:
    """Add columns that `result` makes from the counts of each text, in one pass over the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "__text"):
            yield result(batch, counts(batch.column("__text")))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col("text").cast("string").alias("__text")).mapInArrow(run, ", ".join(filter(None, [fields, more])))


def fitted(docs: DataFrame) -> dict[int, float]:
    """Posterior quality of each vote pattern; there are at most 3 ** len(RULES) patterns, whatever the corpus."""
    seen = _measured(docs, [], "votes bigint", lambda _, c: pa.record_batch({"votes": votes(c)})).groupBy("votes").count().collect()
    if not seen:
        return {}
    patterns, n = (np.array(x, np.int64) for x in zip(*sorted(map(tuple, seen))))
    return dict(zip(patterns.tolist(), posterior(patterns, n).tolist()))


def judged(docs: DataFrame, keep: list[str], least: float = 0.5) -> DataFrame:
    """The columns named by `keep`, the counts, `base_failed`, `quality` (0 to 1) and `kept` for each document.

    Texts under 50 words and texts of which more than half the words are repeated
    phrases fail whatever the votes. A null text counts as empty and fails.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    quality = fitted(docs)

    def result(batch: pa.RecordBatch, c: dict[str, np.ndarray]) -> pa.RecordBatch:
        failed = (c["n_words"] < LEAST_WORDS) | (100 * c["n_repeat_words"] > MOST_REPEATED_PERCENT * c["n_words"])
        good = np.array([quality.get(v, 0.5) for v in votes(c).tolist()], float)
        columns = [batch.column(k) for k in range(len(keep))] + [c[name] for name in COUNTS] + [failed, good, ~failed & (good >= least)]
        return pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], [*keep, *COUNTS, "base_failed", "quality", "kept"])

    return _measured(docs, keep, ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, quality double, kept boolean", result)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows whose text is kept, with all their columns."""
    names = [f"column_{k}" for k in range(len(docs.columns))]
    kept = judged(docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")])), names).where("kept")
    return kept.select(*names).toDF(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judged(table(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
