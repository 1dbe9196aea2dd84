"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import collections
import random
import re

from series_catalog.llm import queries, spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected_groups(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def test_groups_match_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(700)} | {"x" * 400, "x" * 401, "𝒳abc", "abc"}
    counts = {word: 2 ** rng.randint(0, 12) for word in sorted(words)}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = spelling.group_spellings(frame).collect()
    assert {row.word: tuple(row[1:]) for row in found} == expected_groups(counts) and len(found) == len(counts)
    assert spelling.group_spellings(frame.limit(0)).count() == 0


def test_variants_in_whole_texts(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(spelling, "PART_CHARACTERS", 50)
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts.values() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = {word: n for word, n in collections.Counter(runs).items() if len(word) >= 5 and n >= 3}
    found = {row.word: tuple(row[1:]) for row in queries.spelling_variants(documents).collect()}
    assert found == expected_groups(counts) and found


def test_parts_cut_no_word():
    text = "ab  cdé " * 40 + "x" * 90 + " y"
    parts = list(spelling.parts_at_gaps(text, 16))
    assert "".join(parts) == text and len(parts) > 15
    assert [run for part in parts for run in spelling.RUN.findall(part)] == spelling.RUN.findall(text)
