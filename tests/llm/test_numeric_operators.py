"""Search, mixing, scoring and classifiers against brute force and held-out rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import embeddings_classifier, language_model, mixing, quality_rules, vector_search


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 150)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    rng = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in rng.normal(0, 1, (400, 5)).round(1)]
    vectors += [vectors[0]] * 40 + [None, [1.0, None], [float("nan")], [float("inf")], [], [2.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    usable = {i: [math.floor(1024 * x) for x in v] + [0] * (5 - len(v)) for i, v in enumerate(vectors)
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for i in (i for i in usable if i % 20 == 0):
        scores = sorted((-sum(map(int.__mul__, usable[i], v)), j) for j, v in usable.items() if j != i)[:10]
        want |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)}
    assert set(map(tuple, vector_search.top_products(table, F.col("vec_id") % 20 == 0).collect())) == want
    assert vector_search.top_products(table.limit(0), F.lit(True)).count() == 0


def test_search_leaves_out_far_clusters_and_tells_repeated_ids_apart(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 40)
    rng = np.random.default_rng(4)
    centres = np.linalg.qr(rng.normal(0, 1, (12, 12)))[0]
    rows = [(i if i % 50 else 0, [float(x) for x in centres[i % 12] + rng.normal(0, 0.01, 12)]) for i in range(480)]
    rows.append((None, rows[0][1]))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    sent = []
    worth = vector_search._worth_searching
    monkeypatch.setattr(vector_search, "_worth_searching", lambda *args: sent.append(worth(*args)) or sent[-1])
    found = vector_search.top_products(table, F.col("vec_id") == 0).collect()
    whole = np.floor(np.array([v for _, v in rows[:-1]]) * 1024)
    want = Counter()
    for a in range(0, 480, 50):
        best = sorted((-int(whole[a] @ whole[b]), rows[b][0]) for b in range(480) if b != a)[:10]
        want.update((0, rank, i, -score) for rank, (score, i) in enumerate(best, 1))
    assert Counter(map(tuple, found)) == want
    assert sent[0].count() < 20  # of 10 queries times 11 other clusters


def test_sources_come_out_at_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.choice([0, 1, 7, 30, 900]), 1.0) for i in range(700)]
    rows += [(1000 + i, "hot", 50, 1.0) for i in range(400)] + [(5000, "lone", 3, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target double").repartition(5)
    found = mixing.mix_sources(docs).collect()
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(2)).collect()}
    assert {r.doc_id: r.taken for r in found} == again and len(found) == len(rows)
    taken, partly = Counter(), Counter()
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        partly[r.source] += bool(r.size and r.taken % r.size)
    targets = {r.source: (r.target, r.source_size) for r in found}
    assert all(abs(taken[s] - target) <= 1 for s, (target, _) in targets.items()) and max(partly.values()) <= 1
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(size for _, size in targets.values()))
    units = [targets[s][0] / w for s, w in zip(["a", "b", "c", "d", "hot", "lone", None], [3, 1, 2, 3, 1, 2, 3], strict=True)
             if targets[s][0] < 2 * targets[s][1] - 1e-6]
    assert max(units) == pytest.approx(min(units))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_part_of_a_document_is_its_first_words(spark):
    rows = [(1, " a  b\nc ", 3, 5), (2, "x y", 2, 0), (3, "one", 1, 1)]
    mixed = spark.createDataFrame(rows, "doc_id long, text string, size long, taken long")
    assert sorted((r.doc_id, r.text) for r in mixing.take_words(mixed).collect()) == [
        (1, " a  b"), (1, " a  b\nc "), (3, "one")]


def test_scores_start_from_counts_and_learn_order(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):  # every word of one kind is followed by one of the other
        kind = [[f"w{k}x", f"w{k}y"] for k in range(30)]
        rows.append((i, " ".join(rng.choice(kind)[j % 2] for j in range(60)), "s"))
    rows += [(400, None, "s"), (405, "Never seen", "s")]
    no_id = (None, "Never seen", "s")  # neither learned from nor left out
    docs = spark.createDataFrame([*rows, no_id], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 5 != 0).collect()}
    assert len(found) == len(rows) + 1 and found.pop(None).base_score == pytest.approx(found[405].base_score)
    found = list(found.values())
    tokens = {i: [*(text or "").lower().split(), None] for i, text, _ in rows}
    counts = Counter(t for i, own in tokens.items() if i % 5 for t in own)
    total = sum(counts.values())
    for r in found:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
    held_out = [r for r in found if r.doc_id % 5 == 0 and r.doc_id < 400]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_scores_learn_order_within_a_class(spark):
    rng = random.Random(7)
    pairs = [[f"{k}left", f"{k}soft"] for k in range(10)]  # all end alike and so share a class
    filler = [f"{k}and" for k in range(15)]  # more frequent, so that each is a class of its own
    rows = [(i, " ".join(w for _ in range(20) for w in [
        *rng.choice(pairs)[::-1 if i % 10 == 0 else 1], rng.choice(filler), rng.choice(filler)])) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    scored = language_model.score_documents(docs, F.col("doc_id") % 5 != 0).collect()
    gains = {r.doc_id: r.score - r.base_score for r in scored}
    kept, turned = ([gains[i] for i in range(start, 2000, 10)] for start in (5, 0))
    assert min(kept) > max(turned) and min(kept) > 10


@pytest.mark.parametrize("learn", [
    lambda texts, labels: embeddings_classifier.train(texts, labels).scores,
    lambda texts, labels: quality_rules.train(texts, labels).quality])
def test_classifiers_tell_held_out_texts_apart(learn):
    rng = random.Random(8)
    good = [" ".join(rng.choices(["plain", "words", "of", "prose", "the", "reader"], k=50)) for _ in range(300)]
    bad = [" ".join(rng.choices(["WIN!!", "BUY!!", "of", "the", "$$$"], k=50)) for _ in range(300)]
    texts = pa.array([x for pair in zip(good, bad, strict=True) for x in pair])
    labels = np.array([1, 0] * 300)
    score = learn(texts.slice(0, 500), labels[:500])
    assert ((score(texts.slice(500)) >= 0.3) == labels[500:]).mean() > 0.95
    empty = score(pa.array([None, "", " "], pa.string()))
    assert ((0 <= empty) & (empty <= 1)).all()
    assert learn(pa.array([], pa.string()), np.zeros(0, np.int64))(pa.array(["x"])).tolist() == [0.5]


def test_classifier_keeps_rows_and_columns(spark):
    model = embeddings_classifier.QualityModel(np.zeros((embeddings_classifier.ROWS, 1)), 0.0)
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, None, None)], "doc_id long, text string, score string")
    found = defaultdict(int)
    for r in embeddings_classifier.score(docs, model).collect():
        found[(r.doc_id, r.text, r.score)] += 1
    assert found == {(1, "a", 0.5): 2, (2, None, 0.5): 1}
    rules = quality_rules.apply_rules(docs, quality_rules.LearnedRule(model.odds, 1.0, 0.0))
    assert rules.count() == 3 and rules.filter("kept").count() == 0
