"""Near duplicates, packing, line dedup, licences and quality rules against plain Python.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fleetlens.llm import archives, licenses, line_dedup, packing, quality_rules, simhash
from fleetlens.llm.words import split
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, component string"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Été", "don't", "a,b", "K x", "<|endoftext|>"]
    long = " ".join(rng.choices(words, k=30_000))
    base = rng.choices(words, k=400)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 20)]
    return [None, "", " \n\t", "one", "Two words", "a b c", "a b c", long, *near, near[0],
            *(" ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(40))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "s", "c") for i, text in enumerate(_texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _fingerprint(text: str | None) -> int:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_near_duplicates_equal_all_pairs(docs, no_docs, bits):
    prints = [_fingerprint(text) for text in _texts()]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = simhash.near_duplicates(docs, 3, bits).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    assert simhash.near_duplicates(no_docs, 3, bits).count() == 0


def test_packing_gives_the_tokenizers_ids_without_gaps(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, want = Tokenizer.from_file(path), {}
    for i, text in enumerate(_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want |= {(i, n): ids[a:a + 256] for n, a in enumerate(range(0, len(ids), 256))}
    rows = packing.pack_documents(docs, path, 256, keep_ids=True).collect()
    assert {(r.doc_id, r.piece): r.ids for r in rows} == want
    assert all(r.start == 256 * r.piece and r.length == len(r.ids)
               and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    ends: Counter[int] = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert packing.pack_documents(no_docs, path).count() == 0


def test_bins_are_nearly_full():
    rng = random.Random(9)
    counts = Counter(min(2048, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(20_000))
    plan = packing.plan_bins(counts, 2048)
    used = Counter({length: sum(bins * held.get(length, 0) for bins, held in plan) for length in counts})
    assert used == counts and all(sum(k * v for k, v in held.items()) <= 2048 for _, held in plan)
    assert sum(bins for bins, _ in plan) <= -(-sum(k * v for k, v in counts.items()) // 2048) + 3


def test_two_pieces_replace_the_smallest_where_they_fit_tighter():
    assert packing.plan_bins({6: 1, 3: 1, 2: 2}, 10) == [(1, {6: 1, 2: 2}), (1, {3: 1})]


def test_repeated_passages_go_from_the_later_document(spark, no_docs):
    passage = "\n".join(" ".join(f"p{line}{i}" for i in range(12)) for line in range(3))
    texts = [f"only here\n{passage}\nend", f"{passage}", f"new start\n{passage}\nshort", "short\nnew text", None, "",
             f"{passage}\nbetween\n{passage}"]
    rows = [(i, text, "s", "c") for i, text in enumerate(texts)]
    found = line_dedup.delete_repeated_passages(spark.createDataFrame([*rows, rows[0]], SCHEMA)).collect()
    assert {(r.doc_id, r.text, r.deleted_lines, tuple(r.repeats_of or ())) for r in found} == {
        (0, texts[0], 0, ()), (1, "", 3, (0,)), (2, "new start\nshort", 3, (0,)), (3, texts[3], 0, ()),
        (4, None, 0, ()), (5, "", 0, ()), (6, "between", 6, (0,))}
    assert len(found) == len(rows) + 1
    assert line_dedup.delete_repeated_passages(no_docs).count() == 0


def test_repeated_passages_go_from_inside_longer_lines(spark):
    first = [" ".join(f"s{line}w{i}" for i in range(7)) + "." for line in range(12)]
    edited = [*first[:4], "Another sentence stands here.", *first[5:9], "A last one."]
    texts = [" ".join(first), "Own start. " + " ".join(first[2:9]) + " Own end.\n\nNext line.\n", " ".join(edited),
             "Own words. " + first[0] + " More words.", "Short. " + " ".join(edited), "Short. " + " ".join(edited)]
    rows = [(i, text, "s", "c") for i, text in enumerate(texts)]
    found = line_dedup.delete_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in found} == {
        0: texts[0], 1: "Own start. Own end.\n\nNext line.", 2: "Another sentence stands here. A last one.", 3: texts[3],
        4: "Short.", 5: ""}


def test_repeated_passages_of_short_lines_go_wherever_each_line_stood_first(spark):
    menu = [f"item {i} here" for i in range(9)] + ["one line that is long enough to be a block itself", "back"]
    alone = [f"text {i}\n{line}\nother {i}" for i, line in enumerate(menu)]
    texts = [*alone, "\n".join(["first", *menu, "end"]), "\n".join(["second", *menu[:4], " ", *menu[4:], "stop"]),
             "\n".join(["third", *menu[3:5], "stop here"])]
    rows = [(i, text, "s", "c") for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in line_dedup.delete_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[12].text == "second\nstop" and 11 in found[12].repeats_of
    assert found[13].text == texts[13] and all(found[i].text == texts[i] for i in range(11))


def test_documents_without_an_id_do_not_keep_others_from_dedup(spark):
    text = " ".join(f"n{i}" for i in range(12))
    rows = [(None, text, "s", "c"), (1, text, "s", "c"), (2, text, "s", "c")]
    found = line_dedup.delete_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.text) for r in found} == {(None, text), (1, text), (2, "")}


def test_aligned_lines_go_where_single_lines_between_them_changed(monkeypatch):
    other, own, words = [1, 2, 3, 4, 5], [11, 2, 12, 3, 13, 4, 14], [4] * 7
    assert line_dedup.repeated_lines(own, words, other, [4] * 5, 10) == [(1, 2), (3, 4), (5, 6)]
    assert line_dedup.repeated_lines(own[::-1], words, other, [4] * 5, 10) == []
    monkeypatch.setattr(line_dedup, "_in_order", lambda pairs: [])
    assert line_dedup.repeated_lines(own, words, other, [4] * 5, 10) == []


def test_patience_diff_puts_equal_lines_side_by_side():
    rng = random.Random(3)
    for _ in range(300):
        own, other = (rng.choices(range(rng.choice([4, 40])), k=rng.randrange(30)) for _ in range(2))
        found = line_dedup.aligned_lines(own, other)
        assert all(own[i] == other[j] for i, j in found)
        assert all(a < c and b < d for (a, b), (c, d) in zip(found, found[1:], strict=False))
        assert line_dedup.aligned_lines(own, own) == [(i, i) for i in range(len(own))]


def test_every_long_enough_stretch_of_an_earlier_document_goes(spark):
    rng = random.Random(12)
    lines = [" ".join(f"r{i}x{j}" for j in range(rng.choice([1, 3, 6, 11]))) for i in range(25)]
    texts = []
    for i in range(60):
        text = [f"own {i} {j}" if rng.random() < 0.3 else rng.choice(lines) for j in range(rng.randrange(1, 14))]
        if texts and rng.random() < 0.7:
            start = rng.randrange(len(texts[-1]))
            text[2:2] = texts[rng.randrange(len(texts))][start:start + 6]
        texts.append(text)
    rows = [(i, "\n".join(text), "s", "c") for i, text in enumerate(texts)]
    found = {r.doc_id: r.text for r in line_dedup.delete_repeated_passages(
        spark.createDataFrame(rows, SCHEMA).withColumn("of", F.lit("an extra column"))).collect()}
    earlier: set[tuple[str, ...]] = set()
    for i, text in enumerate(texts):
        runs = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1) if len(" ".join(text[a:b]).split()) >= 10]
        gone = {line for a, b in runs if tuple(text[a:b]) in earlier for line in range(a, b)}
        left = found[i].split("\n") if found[i] else []
        kept = iter(line for at, line in enumerate(text) if at not in gone)
        assert all(line in kept for line in left), "a repeated stretch is left"
        new = f"own {i} "
        assert [line for line in left if line.startswith(new)] == [line for line in text if line.startswith(new)]
        earlier |= {tuple(text[a:b]) for a, b in runs}


def test_runs_cover_every_line_of_a_long_enough_passage():
    rng = random.Random(7)
    for _ in range(200):
        words = np.array(rng.choices([1, 2, 3, 5, 9, 12], k=rng.randrange(1, 12)))
        docs = np.sort(rng.choices(range(2), k=len(words)))
        runs = list(zip(*map(np.ndarray.tolist, line_dedup.line_runs(words, docs, 10)), strict=True))
        assert all(words[a:b].sum() >= 10 and docs[a] == docs[b - 1] for a, b in runs)
        runs += [(i, i + 1) for i in range(len(words)) if words[i] >= 10]
        for a in range(len(words)):
            for b in range(a + 1, len(words) + 1):
                if words[a:b].sum() >= 10 and docs[a] == docs[b - 1]:
                    inside = [range(x, y) for x, y in runs if a <= x and y <= b]
                    assert set(range(a, b)) == set().union(*inside)


def test_lines_start_where_texts_are_cut(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a", "é", ".", "!", " ", " ", "\n", "\r"], k=rng.randrange(12))) for _ in range(3000)]
    words = split(pa.array(texts))
    starts = line_dedup.line_starts(words)
    found = [x.tolist() for x in np.split(starts, np.searchsorted(starts, words.bounds[1:-1]))]
    cut = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", F.split("text", line_dedup._CUT).alias("parts")).orderBy("id").collect()
    for row, own, begin in zip(cut, found, words.bounds.tolist(), strict=False):
        sizes = [len(part.encode()) for part in row.parts if part]
        assert own == [begin + sum(sizes[:i]) for i in range(len(sizes))], texts[row.id]


def test_phrases_and_notices(spark, no_docs):
    mit = next(iter(licenses.NOTICES))
    changed = mit.replace("free of charge", "free of any charge")
    texts = ["Under the MIT license, under the mit-license!", changed, "apache license version", None,
             "x CC-BY-NC\n" * 2, "under the mit"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame([(i, t, "s", "c") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [(rows[i].n_words, rows[i].n_base, rows[i].first_word, rows[i].last_word, rows[i].base_labels)
            for i in range(6)] == [(8, 2, 0, 4, "mit"), (21, 0, None, None, ""), (3, 0, None, None, ""),
                                   (0, 0, None, None, ""), (8, 2, 1, 5, "cc-by-nc"), (3, 0, None, None, "")]
    assert [rows[i].labels for i in range(6)] == ["mit", "mit", "", "", "cc-by-nc", ""]
    assert rows[1].score > licenses.COVERED and rows[3].score == 0
    assert licenses.scan_licenses(no_docs).count() == 0


def test_longer_licence_names_win_over_those_inside_them(spark):
    texts = {"GNU Lesser General Public License, version 3": "lgpl,lgpl-3", "GNU Lesser General Public License, version 2.1": "lgpl",
             "GNU Affero General Public License, version 3": "agpl,agpl-3", "GNU General Public License, version 3": "gpl,gpl-3",
             "Creative Commons Attribution 4.0": "cc-by", "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
             "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc", "CC0 1.0 Universal": "cc0",
             "This is free and unencumbered software released into the public domain.": "unlicense",
             "in no event shall the authors or copyright holders be liable for any claim": "mit"}
    rows = [(i, text, "s", "c") for i, text in enumerate(texts)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {rows[r.doc_id][1]: r.labels for r in found} == texts


def test_rule_counts():
    window = " ".join(f"r{i}" for i in range(9))
    texts = [None, "", "a\na\n b\n\n\na", f"{window} x {window}", "é# |<\n é# |<"]
    found = quality_rules.text_counts(pa.array(texts))
    assert np.stack(list(found.values()), 1).tolist() == [
        [0, 0, 0, 0, 0], [0, 0, 0, 0, 0], [4, 4, 0, 2, 0], [19, 37, 0, 0, 18], [4, 8, 6, 0, 0]]


def test_archives_round_trip_and_merge(spark, scratch):
    same, odd = "<p>é</p>" * 200, "x\r\n\r\nWARC/1.1\r\n" * 200
    rows = [(1, "http://b.org/1", same, 5), (2, "http://www.a.org/z?y&x", same, 4), (3, "http://a.org/z?x&y", odd, 3),
            (4, None, None, 2), (5, "http://b.org/1", "short", 1), (6, "http://[bad", "short", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, archive int")
    index = archives.archive_pages(pages, f"{scratch}/warc", F.col("archive").cast("string")).collect()
    want = {1: (1800, "revisit", 2), 2: (1800, "response", None), 3: (len(odd), "response", None),
            4: (0, "response", None), 5: (5, "response", None), 6: (5, "response", None)}
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in index} == want
    ordered = [(r.url_key, r.captured_at) for r in sorted(index, key=lambda r: (r.part, r.place))]
    assert ordered == sorted(ordered) and ordered.count(("org,a)/z?x&y", "3")) == 1


def test_losers_merge_any_number_of_runs():
    rng = random.Random(1)
    for runs in range(12):
        lists = [sorted(rng.choices(range(50), k=rng.randrange(9))) for _ in range(runs)]
        assert list(archives.merge_runs(lists, lambda x: x)) == sorted(x for one in lists for x in one)


def test_archives_take_less_room_than_their_pages(spark, scratch):
    rows = [(i, f"http://a.org/{i}", f"<p>page {i}</p>" * 500) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(pages, f"{scratch}/warc", F.lit("2026-03-01T00:00:00Z"))
    files = spark.read.format("binaryFile").load(f"{scratch}/warc").agg(F.sum("length")).first()[0]
    assert 0 < files < sum(len(html) for _, _, html in rows) / 2
    assert archives.read_archives(spark, f"{scratch}/warc").count() == len(rows)
