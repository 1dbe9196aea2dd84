"""The corpus pipeline, stage by stage against plain Python, on made-up documents and on odd tables."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from series_catalog.session import scratch_dir

STAGES = dict(corpus_pipeline.STAGES)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def good_and_bad() -> list[tuple[int, str, int]]:
    """Made-up sentences and made-up junk, with their label."""
    rng = random.Random(8)
    words = "the river town people walked slowly through green valley while morning light fell over old stone houses and quiet gardens near water".split()
    rows = []
    for i in range(120):
        sentences = [" ".join(rng.choices(words, k=rng.randint(6, 14))).capitalize() + "." for _ in range(12)]
        rows.append((2 * i, " ".join(sentences), 1))
        rows.append((2 * i + 1, " ".join(f"{rng.choice(['BUY', 'click', '$$$', '>>', '###'])}{rng.randint(0, 99999)}" for _ in range(90)), 0))
    return rows


@pytest.fixture(scope="module")
def folder(spark):
    """A folder with the tables that the pipeline reads."""
    path = scratch_dir(spark, "pipeline-test")
    rows = good_and_bad()
    texts = {i: text for i, text, _ in rows}
    item = " ".join(texts[10].split()[20:50])
    passage = texts[20][:400]
    extra = [(1000, texts[4]), (1001, f"{texts[6]} More."), (1002, f"{texts[12][:300]} {item} {texts[14][:300]}"), (1003, f"{' '.join(texts[16].split()[:80][::-1])} {passage}"), (1004, None), (1005, "")]
    docs = [(i, text) for i, text, _ in rows] + extra
    frame = spark.createDataFrame([(i, text, "en", "made up", len(text or "")) for i, text in docs], "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, label, 0) for i, _, label in rows], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_do_what_plain_python_does(spark, folder, definition):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {row.doc_id: row.text for row in docs.collect()}

    kept = STAGES["quality classifier"](spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {row.doc_id for row in kept.collect()}
    labels = {i: label for i, _, label in good_and_bad()}
    assert {i for i, label in labels.items() if label} | {1000, 1001, 1002, 1003} <= ids
    assert not ids & {i for i, label in labels.items() if not label}

    single = STAGES["near duplicates"](spark, kept, folder)
    sets = {i: shingles(before[i]) for i in sorted(ids)}
    copies = {b for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert {1000, 1001} <= copies
    assert single.columns == docs.columns and {row.doc_id for row in single.collect()} == ids - copies

    cut = {row.doc_id: row for row in STAGES["repeated strings"](spark, single, folder).collect()}
    seen: set[bytes] = set()
    for i in sorted(ids - copies):
        data = (before[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(data[at : at + 100])
        left = bytes(c for c, x in zip(data, gone, strict=True) if not x).decode()
        assert (cut[i].text, cut[i].n_chars) == (left, len(left)) if re.search(r"\S", left) else i not in cut
    assert 0 < len(cut[1003].text) < len(before[1003]) - 350

    clean = STAGES["benchmark decontamination"](spark, kept, folder)
    item = shingles(spark.read.parquet(f"{folder}/benchmark.parquet").first().text)
    assert {row.doc_id for row in clean.collect()} == {i for i in ids if 100 * len(item & sets[i]) < 80 * len(item)}

    library = Tokenizer.from_str(definition)
    for row in STAGES["token ids"](spark, docs, folder).collect():
        assert row.token_ids == library.encode(before[row.doc_id] or "", add_special_tokens=False).ids


def test_the_whole_run_keeps_clean_documents(spark, folder):
    kept = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    labels = {i: label for i, _, label in good_and_bad()}
    assert kept >= {i for i, label in labels.items() if label} - {10}
    assert not kept & {10, 1000, 1001, 1002, *(i for i, label in labels.items() if not label)}


def test_odd_and_empty_tables_run_through(spark, data_root):
    odd = f"{data_root}/odd"
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert 0 < corpus_pipeline.run(spark, odd).count() <= docs.count()
    named = docs.withColumns({name: F.lit("extra") for name in ("spans", "span_doc", "cut_text", "row", "component_id", "quality_score")})
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).count() == 0
        out = stage(spark, named, odd)
        assert out.count() > 0 and (name == "token ids" or out.columns == named.columns)
