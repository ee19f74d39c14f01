"""Stages of the corpus pipeline on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long"


def _text(seed: int, words: int = 40) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=words))


def test_mixing_cuts_no_text(spark):
    rows = [(i, _text(i, 20 + 7 * i), "abc"[i % 3], 0) for i in range(60)]
    found = Counter(r.text for r in corpus_pipeline.mixed(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    assert found and set(found) <= {text for _, text, _, _ in rows}
    words = sum(len(text.split()) * times for text, times in found.items())
    assert abs(words - 1.5 * sum(len(text.split()) for _, text, _, _ in rows)) < 3 * (20 + 7 * 59)


def test_one_row_of_near_duplicates_stays_whatever_the_ids(spark):
    rows = [(None, _text(1), "s", 0), (2, _text(2), "s", 0), (2, _text(2), "s", 0), (1, _text(3), "s", 0),
            (3, _text(2), "s", 0), (None, _text(3), "s", 0), (2, _text(4), "s", 0)]
    found = corpus_pipeline.one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(
        [(None, _text(1)), (2, _text(2)), (1, _text(3)), (2, _text(4))])
