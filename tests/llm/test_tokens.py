"""Token ids against the tokenizers library, and the id files against what was written."""

from __future__ import annotations

import io
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from series_catalog.llm import id_files, merge_automaton
from series_catalog.llm.token_ids import TextEncoder, library_encoder
from series_catalog.session import scratch_dir

PIECES = ["a", "b", " ", "  ", "\n", "the", "ing", "é", "ß", "😀", "<|endoftext|>", "'s", "12", "\t", "aaaa", "!!", "漢", "\x00", " \n", "|", "\xa0"]


def test_both_encoders_match_the_library_on_random_texts(definition):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(4000)]
    library, automaton = Tokenizer.from_str(definition), merge_automaton.shared_automaton(definition)
    for make in (library_encoder, merge_automaton.automaton_encoder):
        for text, ids in zip(texts, TextEncoder(make(definition), limit=500)(texts), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
            assert automaton.decode(ids).decode() == text


def test_units_used_often_stay_known_when_rare_ones_are_forgotten(definition):
    encode_many, asked = library_encoder(definition), []

    def noted(units):
        asked.extend(units)
        return encode_many(units)

    encoder, library = TextEncoder(noted, limit=20), Tokenizer.from_str(definition)
    texts = [" ".join(["start", *(["often"] * 9 if k % 4 == 0 else []), *(f"rare{k}x{i}" for i in range(30))]) for k in range(12)]
    for text in texts:
        (ids,) = encoder([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert asked.count(" often") == 1


def test_documents_survive_encoding_and_decoding(documents, texts, definition, no_documents):
    def describe(automaton, ids):
        return (automaton.decode(ids).decode(),)

    found = merge_automaton.encode_documents(documents, definition, describe, "decoded string")
    assert {row.doc_id: row.decoded for row in found.collect()} == {i: text or "" for i, text in texts.items()}
    assert merge_automaton.encode_documents(no_documents, definition, describe, "decoded string").count() == 0


@pytest.mark.parametrize("bits", [1, 5, 8, 16, 17, 23, 32])
def test_files_give_back_any_range(monkeypatch, bits):
    monkeypatch.setattr(id_files, "BLOCK_IDS", 100)
    rng = np.random.default_rng(bits)
    docs = [rng.integers(0, 1 << bits, n).astype("<u4") for n in (0, 1, 7, 250, 100, 0, 43)]
    out = io.BytesIO()
    writer = id_files.IdFileWriter(pa.PythonFile(out, mode="w"), bits)
    for i, ids in enumerate(docs):
        writer.add(i or None, ids)
    writer.close()
    file, whole = id_files.IdFile(pa.BufferReader(out.getvalue())), np.concatenate(docs)
    assert file.ends.tolist() == np.cumsum([len(x) for x in docs]).tolist()
    for start, stop in [(0, len(whole)), (99, 101), (100, 200), (5, 5), (150, 399), (400, 401)]:
        assert file.read(start, stop).tolist() == whole[start:stop].tolist()


def test_id_files_list_documents_in_order(spark, documents, texts, definition, no_documents):
    def written(docs):
        folder = scratch_dir(spark, "token-ids")
        files = id_files.write_id_files(docs, folder, library_encoder, definition, 50_257, end_id=0)
        return sorted(id_files.read_id_files(files, lambda ids: (ids.tolist(),), "ids array<long>").collect())

    library, start = Tokenizer.from_str(definition), 0
    for row, (i, text) in zip(written(documents), sorted(texts.items()), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (i, start, len(ids), ids)
        start += len(ids)
    assert written(no_documents) == []


def test_every_id_file_is_read_by_its_own_task(spark, documents, definition):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = id_files.write_id_files(documents, scratch_dir(spark, "token-ids"), library_encoder, definition, 50_257, end_id=0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    read = id_files.read_id_files(files, lambda ids: (len(ids),), "size long").groupBy(F.spark_partition_id()).count()
    assert read.count() == files.count() > 2
