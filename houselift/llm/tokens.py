"""Token ids of whole texts by a published tokenizer file, with a memory of words already seen.

The tokenizer drops white space, ignores the case of letters and never joins
characters across white space, so a text's ids are the ids of its words, one
after the other. Each Python worker keeps the ids of the words it has met, by
their hash; only new ones reach the tokenizer. The memory is emptied when it
holds a fixed number of words.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from houselift.llm.words import BYTE_BASE, FOLDED_VALUES, Texts, stretches

END_OF_TEXT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    names = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


class Encoder:
    """Ids of blocks of texts."""

    #: letters that normalisation only lower-cases; such a word is one unit of the vocabulary's merges
    PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-į]+")

    def __init__(self, path: str, most: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.merges, self.characters = self.tokenizer.model, _byte_characters()
        mark = np.zeros(256, bool)
        mark[list(b".,;:!?")] = True
        letter = np.zeros(256, bool)
        letter[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
        self.mark, self.letter = mark, letter
        self.forget()

    def forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # hashes of words in order, and the place of each
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.first, self.length = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int64)

    def word(self, text: str) -> list[int]:
        if self.PLAIN.fullmatch(text):
            text = text.lower()
            if not text.isascii():
                text = "".join([self.characters[b] for b in text.encode()])
            return [t.id for t in self.merges.tokenize(text)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Remember new words, given in the order of their hashes."""
        n = len(self.known)
        for k, w in enumerate(words, n):
            ids = self.word(w.decode())
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), np.uint32)])
            if k == len(self.first):
                self.first, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.first, self.length))
            self.ids[self.used:self.used + len(ids)] = ids
            self.first[k], self.length[k] = self.used, len(ids)
            self.used += len(ids)
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, np.arange(n, n + len(words)))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows in order, and the border of each row's ids."""
        block = Texts(texts)
        data, starts, ends = block.bytes, block.starts, block.ends
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(block.borders), np.int64)
        # one mark after a letter is a unit of its own: "word," is "word" and ","
        tail = self.mark[data[ends - 1]] & (ends - starts > 1)
        tail[tail] = self.letter[data[ends[tail] - 2]]
        at = np.arange(len(starts)) + np.cumsum(tail) - tail
        first, last = (np.empty(len(starts) + int(tail.sum()), np.int64) for _ in range(2))
        first[at], last[at] = starts, ends - tail
        first[at[tail] + 1], last[at[tail] + 1] = ends[tail] - 1, ends[tail]
        rows = np.append(at, len(first))[block.rows]

        hashes = stretches(FOLDED_VALUES[data], BYTE_BASE, first, last)
        unique, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(unique) > self.most:
            self.forget()
        new = ~np.isin(unique, self.known, assume_unique=True)
        if new.any():
            self._learn(unique[new], [data[first[e]:last[e]].tobytes() for e in example[new].tolist()])
        place = self.place[np.searchsorted(self.known, unique)][which]

        length = self.length[place]
        border = np.zeros(len(length) + 1, np.int64)
        np.cumsum(length, out=border[1:])
        source = np.repeat(self.first[place] - border[:-1], length) + np.arange(border[-1])
        return self.ids[source], border[rows]


@lru_cache(maxsize=1)
def encoder(path: str, most: int = 800_000) -> Encoder:
    """The encoder of this Python process; `most`: the words that it remembers."""
    return Encoder(path, most)
