"""Quality rules: fixed counts, and a learned rule with a fixed threshold.

The learned rule is a logistic regression on hashed word and character n-grams,
trained on labelled rows. Its output is calibrated to a probability on rows kept
back from training, so that the threshold keeps its meaning when it is trained anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.grams import ROWS, Adagrad, Grams, labelled_sample, sigmoid
from fleetlens.llm.words import Words, distinct, mix, per_doc, slices, split

#: Labelled rows that are learned from, at most.
TRAINING_ROWS = 6000
#: Least probability of good quality that is kept.
LEAST_QUALITY = 0.3
#: Fewer words than this fail, and so do texts with a larger share of repeated words.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Words in a row that count as repeated when they are found again.
WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


@dataclass
class LearnedRule:
    """Weight per gram, and the line that turns their mean into log odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def quality(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * Grams(texts).means(self.weights)[:, 0] + self.shift)


def train(texts: pa.Array, labels: np.ndarray, passes: int = 4, batch: int = 100,
          rate: float = 1.0) -> LearnedRule:
    """Fit the weights on four fifths of the rows and calibrate on the others.

    Without both labels among the rows, the rule gives the share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights, bias = np.zeros((ROWS, 1)), np.array([np.log(share / (1 - share))])
    if len(set(labels.tolist())) < 2:
        return LearnedRule(weights, 1.0, float(bias[0]))
    fitted = len(labels) - len(labels) // 5
    steps = Adagrad(weights.shape, rate), Adagrad(bias.shape, rate / 10)
    for _ in range(passes):
        for start in range(0, fitted, batch):
            end = min(start + batch, fitted)
            grams = Grams(texts.slice(start, end - start))
            error = (sigmoid(grams.means(weights)[:, 0] + bias[0]) - labels[start:end]) / (end - start)
            steps[0].step(weights, grams.gradient(error[:, None]))
            steps[1].step(bias, error.sum(keepdims=True))
    slope, shift = _calibrate(Grams(texts.slice(fitted)).means(weights)[:, 0], labels[fitted:], float(bias[0]))
    return LearnedRule(weights, slope, shift)


def _calibrate(values: np.ndarray, labels: np.ndarray, bias: float) -> tuple[float, float]:
    """Logistic fit of the labels on one value, by Newton's method.

    Two made-up rows, one of either label at the middle, keep it finite.
    """
    if not len(values):
        return 1.0, bias
    spread = values.std() or 1.0
    x = np.stack([np.append(values, [values.mean()] * 2) / spread, np.ones(len(values) + 2)], 1)
    y = np.append(labels, [0, 1])
    line = np.array([spread, bias])
    for _ in range(30):
        p = sigmoid(x @ line)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        line = line - np.linalg.solve(curve, x.T @ (p - y) + 0.01 * (line - [spread, bias]))
        line = np.clip(line, -50, 50)
    return float(line[0] / spread), float(line[1])


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words in a window that the text has twice or more."""
    hashes, doc = words.hashes(), words.doc_index()
    windows = len(words) - WINDOW + 1
    if windows <= 0:
        return np.zeros(len(words.counts), np.int64)
    value = np.zeros(windows, np.uint64)
    for i in range(WINDOW):
        value = value * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + windows]
    at = np.flatnonzero(doc[:windows] == doc[WINDOW - 1:])
    _, numbers = distinct(mix(value[at] + mix(doc[at].astype(np.uint64) + np.uint64(1))))
    at = at[np.bincount(numbers)[numbers] > 1] if len(at) else at
    change = np.zeros(len(words) + 1, np.int64)
    change[at] += 1
    change[at + WINDOW] -= 1
    return per_doc(np.cumsum(change[:-1]) > 0, words.docs)


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([words.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, words.bounds[1:]]))
    lines = 1 + np.diff(np.searchsorted(breaks, words.bounds))
    doc = np.repeat(np.arange(len(lines)), lines)
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends, doc = starts[filled], ends[filled], doc[filled]
    first, numbers = distinct(mix(words.span_hashes(starts, ends) + mix(doc.astype(np.uint64) + np.uint64(1))))
    again = first[numbers] != np.arange(len(doc)) if len(doc) else np.zeros(0, bool)
    return np.bincount(doc[again], minlength=len(lines))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The fixed counts of each text."""
    words = split(texts)
    spans = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=spans[1:])
    return {
        "n_words": words.counts,
        "word_chars": per_doc(spans[words.ends] - spans[words.starts], words.docs),
        "n_symbols": per_doc(_SYMBOL[words.data], words.bounds),
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": _repeated_words(words),
    }


def apply_rules(docs: DataFrame, rule: LearnedRule, least_quality: float = LEAST_QUALITY) -> DataFrame:
    """Counts, ``base_failed``, ``quality`` and ``kept`` for every document.

    A text without words (null, empty, blank) has zero counts and fails. One row
    comes back per input row; columns other than ``doc_id`` and ``text`` are ignored.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    shared = docs.sparkSession.sparkContext.broadcast(rule)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = text_counts(part.column("text"))
                failed = (found["n_words"] < LEAST_WORDS) | (
                    100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])
                quality = shared.value.quality(part.column("text"))
                yield pa.record_batch(
                    [part.column("doc_id"), *[pa.array(found[c], pa.int64()) for c in counts],
                     pa.array(failed), pa.array(~failed & (quality >= least_quality)), pa.array(quality)],
                    ["doc_id", *counts, "base_failed", "kept", "quality"])

    columns = ", ".join(f"{c} long" for c in ("doc_id", *counts))
    return docs.select("doc_id", "text").mapInArrow(
        run, f"{columns}, base_failed boolean, kept boolean, quality double")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents, learned from the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return apply_rules(docs, train(*labelled_sample(docs, labels, "quality", TRAINING_ROWS)))
