"""Strings of 100 bytes that start earlier in the corpus too, found with a logarithmic family of suffix arrays.

In each bucket of packed strings, suffixes arrive in document order and in batches.  A batch
gets its suffix array: its suffixes, sorted.  Merging a scan of it with the existing arrays
shows which suffixes share 100 bytes or more with an earlier one.  What is new becomes a level
of its own, and levels of about equal size are merged, so that a family of n suffixes has about
log n levels and each suffix is merged about log n times.

Only matches of the full length count, so suffixes are sorted by a 64-bit hash of their first
100 bytes, which puts those that match side by side as the alphabet would.

Working memory follows the size of a slice, a bucket or a block, never that of a text: long
texts are gone through block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_catalog.llm.text_arrays import Texts, map_batches, slices
from series_catalog.llm.window_runs import Runs, Strings, batches_of, flagged_spans, keyed_texts, merged, repeated_spans, sliding_minimum, with_spans

MATCH_BYTES = 100
GRAM_BYTES = 16
BATCH_SUFFIXES = 1 << 19
BLOCK_WINDOWS = 1 << 16
PART_WINDOWS = 1 << 23
SLICE_BYTES = 1 << 23


class SuffixFamily:
    """Suffix arrays of all batches so far, as levels of falling size without common entries."""

    def __init__(self) -> None:
        self._levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Take in a batch of suffix keys in text order; tells for each whether it matches an earlier one."""
        order = np.argsort(suffixes)
        ordered = suffixes[order]
        groups = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        first = np.minimum.reduceat(order, groups)
        keys = ordered[groups]
        known = np.zeros(len(keys), bool)
        for level in self._levels:
            at = np.searchsorted(level, keys)
            known |= level[np.minimum(at, len(level) - 1)] == keys
        matches = np.ones(len(suffixes), bool)
        matches[first[~known]] = False
        new = keys[~known]
        while self._levels and len(self._levels[-1]) <= 2 * len(new):
            new = np.concatenate([self._levels.pop(), new])
            new.sort(kind="stable")
        if len(new):
            self._levels.append(new)
        return matches


def span_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the `width` bytes (16 at least) from each position on, where so many are left.

    Hashes of 8 bytes are joined to ones of 16, 32 and so on; the last two joined overlap.
    """
    count = len(data) - 7
    if len(data) < width:
        return np.zeros(0, np.uint64)
    hashes = np.empty(count, np.uint64)
    for k in range(min(8, count)):
        hashes[k::8] = np.frombuffer(data, "<u8", (count - k + 7) // 8, k)
    reach = 8
    while reach < width:
        step = min(reach, width - reach)
        joined = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        joined += hashes[step:]
        joined ^= joined >> np.uint64(32)
        joined *= np.uint64(0xD6E8FEB86659FD93)
        joined ^= joined >> np.uint64(29)
        hashes, reach = joined, reach + step
    return hashes


def _byte_strings(texts: Texts) -> Iterator[tuple[np.ndarray, Strings]]:
    """Packed strings of the texts, block by block; a part covers at most `PART_WINDOWS` positions."""
    total = len(texts.data) - MATCH_BYTES + 1
    for part in range(0, total, PART_WINDOWS):
        begins, minima = [], []
        stop = min(total, part + PART_WINDOWS)
        for block in range(part, stop, BLOCK_WINDOWS):
            end = min(stop, block + BLOCK_WINDOWS)
            smallest = sliding_minimum(span_hashes(texts.data[block : end + MATCH_BYTES - 1], GRAM_BYTES), MATCH_BYTES - GRAM_BYTES + 1)
            changes = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
            begins.append(block + changes)
            minima.append(smallest[changes])
        starts, minimiser = np.concatenate(begins), np.concatenate(minima)
        # A string begins where the minimiser changes or a text begins, and ends before any window that would leave its text.
        firsts = texts.offsets[:-1][(texts.offsets[:-1] > part) & (texts.offsets[:-1] < stop)]
        order = np.append(starts, firsts).argsort(kind="stable")
        minimiser = np.append(minimiser, minimiser[np.searchsorted(starts, firsts, "right") - 1])[order]
        starts = np.append(starts, firsts)[order]
        ends = np.append(starts[1:], stop)
        owner = np.searchsorted(texts.offsets, starts, "right") - 1
        ends = np.minimum(ends, texts.offsets[owner + 1] - MATCH_BYTES + 1)
        real = ends > starts
        starts, ends, owner = starts[real], ends[real] + MATCH_BYTES - 1, owner[real]
        yield texts.data, Strings(minimiser[real], owner, starts - texts.offsets[owner], ends - starts, starts, ends)


def _earlier_matches(runs: Runs) -> Iterator[np.ndarray]:
    family = SuffixFamily()
    for _, batch in batches_of(runs, BATCH_SUFFIXES):
        counts = np.diff(batch.texts.offsets) - MATCH_BYTES + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = batch.texts.offsets[owner] + offset
        matches = family.add(span_hashes(batch.texts.data, MATCH_BYTES)[starts])
        yield flagged_spans(matches, owner, offset, batch, MATCH_BYTES)


def cut_texts(docs: DataFrame, describe: Callable[[bytes, list[tuple[int, int]]], tuple], columns: str) -> DataFrame:
    """The rows of `docs`, each as struct `row`, and the `columns` (a DDL list) that `describe` makes of a text's bytes and its repeated stretches.

    These are made of 100-byte strings that also start in a smaller doc_id, or further up in the same
    document.  A null text counts as empty, a null doc_id as smaller than all others.  Rows that share a doc_id
    are documents of their own, in the order of a checksum of their texts; of rows that share the text as well,
    one is the first and the others repeat it.
    """
    names = [part.split()[0] for part in columns.split(",")]
    text_at = [name.lower() for name in docs.columns].index("text")
    keyed, total = keyed_texts(docs)

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        row, spans, copy = (batch.column(name) for name in ("row", "spans", "copy"))
        rows = []
        for texts in slices(pc.struct_field(row, [text_at])):
            for i, at in enumerate(texts.rows):
                text = texts.text(i)
                again = copy[at].as_py() > 1 and len(text) >= MATCH_BYTES
                rows.append(describe(text, [(0, len(text))] if again else merged(spans[at].as_py())))
        yield {"row": row} | {name: [row[k] for row in rows] for k, name in enumerate(names)}

    found = repeated_spans(keyed, total, _byte_strings, _earlier_matches, earlier_in_document=True, slice_bytes=SLICE_BYTES)
    return map_batches(with_spans(keyed, found), cut, f"row {docs.schema.simpleString()}, {columns}")


def remaining(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside the spans."""
    ends = [0, *(stop for _, stop in spans)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)], strict=True))


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with their texts cut as `cut_texts` says, so that one copy of each string stays.

    Characters that lose some of their bytes go whole.  A null text becomes empty.
    """
    cut = cut_texts(docs, lambda text, spans: (remaining(text, spans).decode("utf-8", "ignore"),), "cut_text string")
    own = [F.col("cut_text").alias(name) if name.lower() == "text" else F.col("row").getField(name).alias(name) for name in docs.columns]
    return cut.select(own)


def string_report(docs: DataFrame) -> DataFrame:
    """For every document its bytes, the removed ones, the removed stretches, and the checksum of what is left.

    One row for each row of `docs`, cut as `cut_texts` says: repeated and null doc_ids give several rows.
    """
    return cut_texts(
        docs.select("doc_id", "text"),
        lambda text, spans: (len(text), sum(b - a for a, b in spans), len(spans), hashlib.sha256(remaining(text, spans)).hexdigest()),
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    ).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
