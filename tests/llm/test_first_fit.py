"""First-fit packing against the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import first_fit
from fleetlens.llm.tokens import byte_tokenizer


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_those_of_the_tokenizer(path):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    parts = ["word", "Été", "don't", "we'll", "naïve", "x1,2", "ª", "'s", "?!", "日本", "　", " ", " ", "\x1c", "\x85", " ",
             " ", " ", "\n", "\n", "\t", "\r\n", "<|endoftext|>", "🙂", "Ж", "a.b", "...", "42", "́", "µm"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(6000)]
    ids, bounds = byte_tokenizer(path).encode(pa.array(texts), 0)
    plain = Tokenizer.from_file(path)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0], repr(text)


def test_rooms_find_the_first_fit():
    rng = random.Random(5)
    for count in (1, 2, 7, 40):
        lengths = sorted((rng.randrange(1, 60) for _ in range(count)), reverse=True)
        rooms, left = first_fit.Rooms(count, 64), [64] * count
        for length in lengths:
            want = next(i for i, room in enumerate(left) if room >= length)
            left[want] -= length
            assert rooms.place(length) == want


def test_sequences_hold_every_id_once_and_need_no_padding():
    rng = random.Random(6)
    for count in [0, 1, 2, 3, *range(5, 120, 7)]:
        lengths = [rng.choice([rng.randrange(1, 64), 40, 1]) for _ in range(count)]
        sequences = first_fit.fill_sequences(lengths, 64)
        sizes = [sum(length for _, _, length in sequence) for sequence in sequences]
        assert all(size in (1, 2, 4, 8, 16, 32, 64) for size in sizes)
        assert sizes.count(64) == sum(lengths) // 64
        covered = Counter((piece, i) for sequence in sequences for piece, start, length in sequence
                          for i in range(start, start + length))
        assert covered == Counter((piece, i) for piece, length in enumerate(lengths) for i in range(length))


def test_documents_that_fit_are_not_cut():
    sequences = first_fit.fill_sequences([40, 34, 30, 24], 64)
    assert sorted(sorted(piece for piece, _, _ in s) for s in sequences) == [[0, 3], [1, 2]]


def test_packed_documents_come_back_whole(spark, monkeypatch, path):
    from tokenizers import Tokenizer

    monkeypatch.setattr(first_fit, "GROUP", 20)
    rng = random.Random(7)
    texts = [None, "", " ", "a " * 5000, *(" ".join(rng.choices(["one", "two", "Größe", "4"], k=rng.randrange(90))) for _ in range(90))]
    rows = [(i, text, "kept out") for i, text in enumerate(texts)] + [(None, "no id", ""), (4, texts[4], "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    found = first_fit.pack_first_fit(docs, path, 64, keep_ids=True).collect()
    plain, pieces, ends = Tokenizer.from_file(path), defaultdict(list), Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and len(r.ids) == r.length > 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ends[r.sequence_id] += r.length
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    assert set(ends.values()) <= {1, 2, 4, 8, 16, 32, 64}
    for i, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[i])
        assert sum((x for _, x, _ in own), []) == ids if i != 4 else sum(len(x) for _, x, _ in own) == 2 * len(ids)
        assert {n for _, _, n in own} == {len(ids)}
    assert {r.doc_id: r.length for r in first_fit.pack_first_fit(docs.filter("doc_id = 1"), path).collect()} == {1: 1}
    assert first_fit.pack_first_fit(docs.limit(0), path).count() == 0
