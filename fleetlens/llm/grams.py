"""Hashed word and character n-grams of text batches, and models over them.

The grams of a text are its words, its pairs of neighbouring words and, for each
word, the runs of three to five characters inside it. Every gram is hashed to a
row of a table of numbers. A word counts as the mean of its own row and those of
its character runs; a text is the mean over its words and word pairs. The hash of
a pair is made from the difference of the two words, so all immediate repeats of
a word share one row and repetition can be learned as such.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.words import Words, distinct, mix, split

ROWS = 1 << 18
CHARACTERS = (3, 4, 5)


class Grams:
    """The grams of a batch of texts, ready to be looked up in a table."""

    def __init__(self, texts: pa.Array):
        words = split(texts)
        hashes = words.hashes()
        self.docs = words.docs
        self.first, self.numbers = distinct(hashes)
        owner, runs = _character_runs(words, self.first)
        self.word_rows = _row(np.concatenate([hashes[self.first], runs]))
        self.owner = np.concatenate([np.arange(len(self.first)), owner])
        self.share = 1 / np.bincount(self.owner, minlength=len(self.first))
        self.doc = words.doc_index()
        paired = np.flatnonzero(self.doc[1:] == self.doc[:-1])
        self.pair_rows = _row(mix(hashes[paired] ^ hashes[paired + 1]))
        self.pair_doc = self.doc[paired]
        self.sizes = np.maximum(words.counts + np.bincount(self.pair_doc, minlength=len(texts)), 1)

    def means(self, table: np.ndarray) -> np.ndarray:
        """Per text, the mean of its rows of ``table``; zero without words."""
        out = np.empty((len(self.sizes), table.shape[1]))
        for d in range(table.shape[1]):
            column = table[:, d]
            word = np.bincount(self.owner, column[self.word_rows], len(self.first)) * self.share
            out[:, d] = (np.bincount(self.doc, word[self.numbers], len(self.sizes))
                         + np.bincount(self.pair_doc, column[self.pair_rows], len(self.sizes))) / self.sizes
        return out

    def gradient(self, of_means: np.ndarray) -> np.ndarray:
        """What a gradient by :meth:`means` is by the table."""
        out = np.empty((ROWS, of_means.shape[1]))
        each = of_means / self.sizes[:, None]
        for d in range(of_means.shape[1]):
            word = np.bincount(self.numbers, each[self.doc, d], len(self.first)) * self.share
            out[:, d] = (np.bincount(self.word_rows, word[self.owner], ROWS)
                         + np.bincount(self.pair_rows, each[self.pair_doc, d], ROWS))
        return out


def _row(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) & (ROWS - 1)


def _character_runs(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character runs in the chosen words, and which word has each."""
    characters = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    begin = np.searchsorted(characters, words.starts[chosen])
    end = np.searchsorted(characters, words.ends[chosen])
    owners, hashes = [], []
    for size in CHARACTERS:
        runs = np.maximum(end - begin - size + 1, 0)
        owner = np.repeat(np.arange(len(chosen)), runs)
        at = begin[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
        owners.append(owner)
        hashes.append(words.span_hashes(characters[at], characters[at + size]) + np.uint64(size))
    return np.concatenate(owners), mix(np.concatenate(hashes))


class Adagrad:
    """Gradient steps whose length shrinks where gradients have been large."""

    def __init__(self, shape: tuple[int, ...], rate: float):
        self.rate, self.seen = rate, np.zeros(shape)

    def step(self, values: np.ndarray, gradient: np.ndarray) -> None:
        self.seen += gradient * gradient
        values -= self.rate * gradient / np.sqrt(self.seen + 1e-12)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents, the same every time.

    The rows with the least hash of their id are taken. Rows without a label or
    an id do not count; an id that is repeated counts as often as it is found.
    """
    order = F.xxhash64(F.lit("sample"), "doc_id")
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
              .orderBy(order, "doc_id", "label").limit(rows))
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "text", "label").limit(rows).toArrow().combine_chunks())
    found = found.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    texts = found.column("text").combine_chunks()
    order = np.random.default_rng(7).permutation(len(texts))
    return texts.take(pa.array(order)), found.column("label").to_numpy()[order]
