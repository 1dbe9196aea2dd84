"""Near copies and repeated passages against plain searches through all documents."""

from __future__ import annotations

import hashlib
import itertools
import re
import tracemalloc

import numpy as np
import pytest

from series_catalog.llm import components, jaccard_join, repeated_bytes, repeated_windows
from series_catalog.llm.text_arrays import Texts, parts_of

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingle_set(text: str | None, width: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("rule", [jaccard_join.Rule(4, 85), jaccard_join.Rule(5, 80)])
def test_groups_are_those_of_all_pairs(documents, texts, rule):
    sets = {i: shingle_set(text, rule.width) for i, text in texts.items()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= rule.percent * max(1, len(sets[a] | sets[b])):
            group = {i: min(group[a], group[b]) if g in (group[a], group[b]) else g for i, g in group.items()}
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_join.similar_documents(documents, rule).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_no_pair_is_lost_in_large_groups():
    rng = np.random.default_rng(1)
    rows = {"doc": np.arange(200), "part": np.arange(200) // 3, "size": rng.integers(90, 110, 200), "at": rng.integers(0, 9, 200), "level": np.ones(200, int)}
    large = {(a, b) for x in jaccard_join._group_pairs(np.zeros(200, np.uint64), rows, 85) for a, b in zip(x["a"].tolist(), x["b"].tolist(), strict=True)}
    for a in range(200):
        for b in range(a):
            shared = min(rows["size"][a] - rows["at"][a], rows["size"][b] - rows["at"][b])
            if rows["part"][a] != rows["part"][b] and 185 * shared >= 85 * (rows["size"][a] + rows["size"][b]):
                assert (b, a) in large


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 90), (100, 95), (7, 7)], "a long, b long")
    found = dict(components.components(links).collect())
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((90, 95, 100), 90)


def test_repeated_strings_are_those_that_start_earlier(documents, texts):
    seen: set[bytes] = set()
    expected = {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(window)
        kept = bytes(c for c, x in zip(data, gone, strict=True) if not x)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\x01+", gone)), hashlib.sha256(kept).hexdigest())
    assert {row[0]: tuple(row[1:]) for row in repeated_bytes.string_report(documents).collect()} == expected


def test_cut_texts_keep_their_columns(documents):
    marked = documents.selectExpr("*", "doc_id as cut_text", "'a' as span_doc", "1 as row", "2 as copy", "3 as doc_key")
    cut = repeated_bytes.without_repeated_strings(marked)
    assert cut.columns == marked.columns
    assert {row.doc_id: (row.text, row.cut_text, row.span_doc, row.row) for row in cut.collect()}[130] == ("", 130, "a", 1)


def test_rows_that_share_a_doc_id_keep_one_copy_of_every_text(spark, texts):
    # Made-up rows: one row twice, two different texts and two equal ones without a doc_id, one doc_id with two texts.
    one, two, three, four = (texts[i][:900] for i in (132, 131, 12, 20))
    rows = [(1, one), (1, one), (None, two[:500]), (None, three), (None, four), (None, four), (5, one), (5, "short"), (5, "short"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    left = [(row.doc_id, row.text) for row in repeated_bytes.without_repeated_strings(docs).collect()]
    assert len(left) == len(rows)
    assert sorted(text for i, text in left if i == 1) == ["", one]
    assert sorted(text for i, text in left if i is None) == sorted(["", two[:3], three, four])
    assert sorted(text for i, text in left if i == 5) == ["", "short", "short"]
    passages = {(row.doc_id, row.n_words, row.n_removed) for row in repeated_windows.without_repeated_passages(docs).collect()}
    words = len(one.split())
    assert {(1, words, 0), (5, words, words), (5, 1, 0), (6, 0, 0), (None, len(four.split()), 0)} <= passages


def test_long_texts_are_dealt_in_bounded_memory():
    rng = np.random.default_rng(3)
    alphabet = np.frombuffer(b"etaoinshrdlu \n", np.uint8)
    text = alphabet[rng.integers(0, len(alphabet), 50_000_000)]
    one = Texts(range(1), text, np.array([0, len(text)]))
    for strings_of, width in ((repeated_bytes._byte_strings, 100), (repeated_windows._word_strings, 13)):
        tracemalloc.start()
        windows = 0
        for _, strings in strings_of(one):
            windows += int((strings.units - width + 1).sum())
        assert tracemalloc.get_traced_memory()[1] < 150_000_000
        tracemalloc.stop()
        units = len(text) if width == 100 else len(text.tobytes().split())
        assert windows == units - width + 1


def test_parts_of_a_long_text_hold_every_window():
    text = b" ".join([b"w%d" % k for k in range(3000)] + [b"x" * 5000] + [b"v%d" % k for k in range(50)])
    one = Texts(range(1), np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    seen = set()
    for part, found, number in parts_of(one, 1000, 12):
        own = [part.data[a:b].tobytes() for a, b in zip(found.starts, found.ends, strict=True)]
        assert own == text.split()[number : number + len(own)]
        seen |= set(range(number, number + len(own) - 12))
    assert seen == set(range(3051 - 12))


def test_suffix_family_knows_all_earlier_batches():
    rng = np.random.default_rng(2)
    family, seen = repeated_bytes.SuffixFamily(), set()
    for size in (5, 50, 400, 3, 90, 700, 1):
        batch = rng.integers(0, 900, size).astype(np.uint64)
        expected = []
        for x in batch.tolist():
            expected.append(x in seen)
            seen.add(x)
        assert family.add(batch).tolist() == expected


def test_repeated_passages_are_those_of_smaller_ids(documents, texts):
    words = {i: WORD.findall(text or "") for i, text in sorted(texts.items())}
    first: dict[tuple, int] = {}
    for i, own in words.items():
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at : at + 13]), i)
    expected = {}
    for i, own in words.items():
        gone = [False] * len(own)
        for at in range(len(own) - 12):
            if first[tuple(own[at : at + 13])] < i:
                gone[at : at + 13] = [True] * 13
        kept = " ".join(word for word, x in zip(own, gone, strict=True) if not x)
        expected[i] = (len(own), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {row[0]: tuple(row[1:]) for row in repeated_windows.without_repeated_passages(documents).collect()} == expected


def test_empty_tables(no_documents):
    assert jaccard_join.similar_documents(no_documents, jaccard_join.Rule(4, 85)).count() == 0
    assert repeated_bytes.string_report(no_documents).count() == 0
    assert repeated_windows.without_repeated_passages(no_documents).count() == 0
