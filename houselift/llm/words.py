"""Words, lines and their hashes for whole Arrow batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes are Rabin-Karp polynomials modulo 2**64,
so the hash of any stretch of bytes or words comes from two prefix sums, and
no Python string is built per word. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
WORDS_AT_ONCE = 1 << 14

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: ASCII letters and digits, and every byte of a character beyond ASCII
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_rng = np.random.default_rng(20240229)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table so far is kept."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def stretches(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal stretches hash alike wherever they lie."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n), out=sums[1:])
    back = powers(pow(base, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


class Texts:
    """The texts of one block of rows: bytes, row borders and word borders."""

    def __init__(self, texts: pa.Array, inside: np.ndarray = ~SPACE):
        """inside: marks the bytes that words are made of."""
        texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
        if texts.null_count:
            texts = texts.fill_null("")
        _, borders, data = texts.buffers()
        borders = np.frombuffer(borders, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.bytes = np.frombuffer(data, np.uint8)[borders[0]:borders[-1]] if data else np.zeros(0, np.uint8)
        self.borders = borders - borders[0]
        self.starts, self.ends = self.runs(inside[self.bytes])
        #: first word of each row, then the number of words
        self.rows = np.searchsorted(self.starts, self.borders)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Borders of the runs of marked bytes; a run ends where its row ends."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.borders] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | cut[1:-1]
        last[:-1] &= ~inside[1:] | cut[1:-1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each row."""
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return np.diff(sums[self.borders])

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Code points before a byte, counted from the beginning of all texts."""
        sums = np.zeros(len(self.bytes) + 1, np.int64)
        np.cumsum((self.bytes & 0xC0) != 0x80, out=sums[1:])
        return sums[at]

    def word_hashes(self, folded: bool = False) -> np.ndarray:
        """One hash for each word; folded: A-Z count as a-z.

        A run of words at a time, since hashing takes about forty bytes of memory for each byte of text.
        """
        values = FOLDED_VALUES if folded else BYTE_VALUES
        out = np.empty(len(self.starts), np.uint64)
        for at in range(0, len(out), WORDS_AT_ONCE):
            starts, ends = self.starts[at:at + WORDS_AT_ONCE], self.ends[at:at + WORDS_AT_ONCE]
            out[at:at + WORDS_AT_ONCE] = stretches(values[self.bytes[starts[0]:ends[-1]]], BYTE_BASE, starts - starts[0], ends - starts[0])
        return out

    def windows(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of so many words within one row."""
        room = np.zeros(len(words), bool)
        for_each = np.maximum(np.diff(self.rows) - length + 1, 0)
        step = np.zeros(len(words) + 1, np.int64)
        some = for_each > 0
        np.add.at(step, self.rows[:-1][some], 1)
        np.add.at(step, self.rows[:-1][some] + for_each[some], -1)
        room = np.cumsum(step[:-1]) > 0
        first = np.flatnonzero(room)
        return first, stretches(words, WORD_BASE, first, first + length)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def covered(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Marks the words that lie in a window beginning at one of the given words."""
    step = np.zeros(n + 1, np.int64)
    step[first] += 1
    np.subtract.at(step, np.minimum(first + length, n), 1)
    return np.cumsum(step[:-1]) > 0


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about so many bytes of text; a longer text stays whole, alone."""
    for batch in batches:
        texts = batch.column(column)
        if not batch.num_rows:
            continue
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0), np.int64)
        block = np.cumsum(sizes) // most_bytes
        edges = np.flatnonzero(np.diff(block, prepend=-1)).tolist() + [batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)
