"""Passages of 13 words that an earlier document has already: found by sorting the windows of each minimiser's bucket."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from series_catalog.llm.text_arrays import SpanHasher, Texts, map_batches, parts_of, sequence_hashes, slices, words
from series_catalog.llm.window_runs import SLICE_BYTES, Runs, Strings, batches_of, flagged_spans, keyed_texts, merged, repeated_spans, sliding_minimum, with_spans

WINDOW_WORDS = 13
GRAM_WORDS = 3


def _word_strings(texts: Texts) -> Iterator[tuple[np.ndarray, Strings]]:
    """Packed strings of the texts; a long text comes in parts that overlap by one window less one word."""
    for part, found, number in parts_of(texts, SLICE_BYTES, WINDOW_WORDS - 1):
        total = len(found.starts) - WINDOW_WORDS + 1
        if total <= 0:
            continue
        grams = sequence_hashes(SpanHasher(part)(found.starts, found.ends), GRAM_WORDS)
        minima = sliding_minimum(grams, WINDOW_WORDS - GRAM_WORDS + 1)
        valid = np.ones(total, bool)
        for end in found.first[1:-1].tolist():
            valid[max(0, end - WINDOW_WORDS + 1) : end] = False
        same = np.zeros(total + 1, bool)
        same[1:-1] = (minima[1:] == minima[:-1]) & valid[1:] & valid[:-1]
        begins = np.flatnonzero(valid & ~same[:-1])
        stops = np.flatnonzero(valid & ~same[1:]) + WINDOW_WORDS
        owner = np.searchsorted(found.first, begins, "right") - 1
        at = begins - found.first[owner] + number
        yield part.data, Strings(minima[begins], owner, at, stops - begins, found.starts[begins], found.ends[stops - 1])


def _windows_of_earlier_documents(runs: Runs) -> Iterator[np.ndarray]:
    """Sort all windows of a bucket; a window repeats if an equal one lies in a document before its own."""
    parts = []
    for begin, batch in batches_of(runs):
        found = words(batch.texts)
        hashes = sequence_hashes(SpanHasher(batch.texts)(found.starts, found.ends), WINDOW_WORDS)
        run = found.owner()[: len(hashes)]
        inside = np.arange(len(hashes)) + WINDOW_WORDS <= found.first[run + 1]
        parts.append((hashes[inside], begin + run[inside], (np.arange(len(hashes)) - found.first[run])[inside]))
    if not parts:
        return
    windows, owner, offset = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(windows)
    groups = np.flatnonzero(np.append(True, np.diff(windows[order]) != 0))
    first = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    flags = np.zeros(len(windows), bool)
    flags[order] = runs.docs[owner[order]] > runs.docs[owner[first]]
    yield flagged_spans(flags, owner, offset, runs, WINDOW_WORDS)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """For every document its number of words, how many were removed, and the checksum of the kept ones joined by spaces.

    Removed are passages whose 13-word windows also start in a smaller doc_id.  `docs` has doc_id and text; other
    columns are ignored.  Null, empty and short texts lose nothing.  Windows are judged on the input, so the first
    document with a passage keeps it, as do all rows that share its doc_id.  A null doc_id is smaller than all others.
    """

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        spans = batch.column("spans")
        ids, column = (pc.struct_field(batch.column("row"), [k]) for k in (0, 1))
        for texts in slices(column):
            found = words(texts)
            removed, digests = [], []
            for i, row in enumerate(texts.rows):
                low, high = int(found.first[i]), int(found.first[i + 1])
                kept = np.ones(high - low, bool)
                for start, stop in merged(spans[row].as_py()):
                    kept[start:stop] = False
                parts = texts.text(i).split()
                removed.append(int(len(kept) - kept.sum()))
                digests.append(hashlib.sha256(b" ".join(word for word, keep in zip(parts, kept.tolist(), strict=True) if keep)).hexdigest())
            yield {
                "doc_id": ids.slice(texts.rows.start, len(texts.rows)),
                "n_words": np.diff(found.first),
                "n_removed": removed,
                "kept_sha256": digests,
            }

    keyed, total = keyed_texts(docs.selectExpr("cast(doc_id as long) doc_id", "text"))
    found = repeated_spans(keyed, total, _word_strings, _windows_of_earlier_documents, earlier_in_document=False)
    return map_batches(with_spans(keyed, found), cut, "doc_id long, n_words long, n_removed long, kept_sha256 string")
