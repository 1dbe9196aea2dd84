"""Windows of a fixed number of units (bytes or words), dealt to buckets by their minimiser.

Equal windows have equal minimisers (the smallest hash among the grams in them), so
each bucket can find its repeated windows alone.  Consecutive windows of a document that
share a minimiser travel together as one packed string, which holds each unit once and
not once for every window.  Of equal packed strings in one slice of input only the
first is sent: all windows of the others are known to repeat, so a passage that very many
documents share costs a bucket one string per slice and not one per document.

A document is known by its doc_id and, where doc_ids repeat or are null, by a checksum of
its text as well, so that what one row loses is never taken from another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_catalog.llm.text_arrays import Texts, give_back_memory, map_batches, mix, slices

SLICE_BYTES = 1 << 21
BUCKET_TEXT = 4 << 20
NO_ID = -(1 << 63)
KEY = ("doc_key", "text_key")


class Strings(NamedTuple):
    """Stretches of windows with one minimiser: text that each lies in, first unit in its document, number of units, byte span."""

    minimiser: np.ndarray
    owner: np.ndarray
    at: np.ndarray
    units: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Runs(NamedTuple):
    """Packed strings of one bucket in document order: doc_id, text checksum, number of the first unit in its document, and the texts."""

    docs: np.ndarray
    marks: np.ndarray
    at: np.ndarray
    texts: Texts


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes)
    at += np.arange(len(at))
    return data[at]


def _checksums(data: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    return np.fromiter((hash(view[a:b].tobytes()) for a, b in zip(low.tolist(), high.tolist(), strict=True)), np.int64, len(low))


def _pack(data: np.ndarray, found: Strings, docs: np.ndarray, marks: np.ndarray, buckets: int, earlier_in_document: bool) -> Iterator[tuple[int, bytes, bytes]]:
    """(bucket, packed strings, spans known to repeat) of one slice of texts."""
    if not len(found.at):
        return
    docs, marks, at = docs[found.owner], marks[found.owner], found.at
    content = _checksums(data, found.low, found.high)
    order = np.lexsort((at, marks, docs, content))
    leader = np.ones(len(order), bool)
    leader[1:] = content[order[1:]] != content[order[:-1]]
    leads = order[np.maximum.accumulate(np.where(leader, np.arange(len(order)), 0))]
    known = np.zeros(len(order), bool)
    known[order] = ~leader & (earlier_in_document | (docs[order] > docs[leads]))
    bucket = (mix(found.minimiser) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    compress = zstandard.ZstdCompressor(level=3).compress
    for runs in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        repeated, left = runs[known[runs]], runs[~known[runs]]
        spans = np.stack([docs[repeated], marks[repeated], at[repeated], at[repeated] + found.units[repeated]])
        sizes = (found.high - found.low)[left]
        packed = b"".join((
            np.int64(len(left)).tobytes(),
            np.diff(docs[left], prepend=0).astype("<i8").tobytes(),
            marks[left].astype("<i8").tobytes(),
            at[left].astype("<u4").tobytes(),
            sizes.astype("<u4").tobytes(),
            _gather(data, found.low[left], sizes).tobytes(),
        ))
        yield int(bucket[runs[0]]), compress(packed), compress(spans.astype("<i8").tobytes())


def _unpack(packed: Iterator[bytes]) -> Runs:
    """All packed strings of a bucket in document order."""
    expand = zstandard.ZstdDecompressor().decompress
    heads, views = [np.zeros((4, 0), np.int64)], []
    for data in map(expand, packed):
        n = int(np.frombuffer(data, "<i8", 1)[0])
        docs, marks = np.frombuffer(data, "<i8", 2 * n, 8).reshape(2, n)
        at, sizes = np.frombuffer(data, "<u4", 2 * n, 8 + 16 * n).reshape(2, n).astype(np.int64)
        heads.append(np.stack([np.cumsum(docs), marks, at, sizes]))
        ends = 8 + 24 * n + np.cumsum(sizes)
        view = memoryview(data)
        views += [view[b - size : b] for b, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
    docs, marks, at, sizes = np.concatenate(heads, axis=1)
    order = np.lexsort((at, marks, docs))
    texts = b"".join([views[i] for i in order.tolist()])
    offsets = np.append(0, np.cumsum(sizes[order]))
    return Runs(docs[order], marks[order], at[order], Texts(range(len(order)), np.frombuffer(texts, np.uint8), offsets))


def batches_of(runs: Runs, limit: int = 1 << 20) -> Iterator[tuple[int, Runs]]:
    """The runs in parts of about `limit` bytes, each with the number of its first run."""
    offsets, begin = runs.texts.offsets, 0
    while begin < len(runs.docs):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        low = offsets[begin]
        texts = Texts(range(begin, end), runs.texts.data[low : offsets[end]], offsets[begin : end + 1] - low)
        yield begin, Runs(runs.docs[begin:end], runs.marks[begin:end], runs.at[begin:end], texts)
        begin = end


def flagged_spans(flags: np.ndarray, owner: np.ndarray, offset: np.ndarray, runs: Runs, width: int) -> np.ndarray:
    """Document, first and last + 1 unit of every stretch of flagged windows; owner and offset place each window in its run."""
    joined = flags[1:] & flags[:-1] & (owner[1:] == owner[:-1])
    begins = np.flatnonzero(flags & ~np.append(False, joined))
    ends = np.flatnonzero(flags & ~np.append(joined, False))
    run = owner[begins]
    at = runs.at[run]
    return np.stack([runs.docs[run], runs.marks[run], at + offset[begins], at + offset[ends] + width])


def keyed_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Every row of `docs` as `row`, with its document's key and its `copy` number among equal rows, and the bytes of all texts.

    A null doc_id counts as smaller than all others.  The key holds a checksum of the text where any doc_id
    repeats; rows that share both have one key and are numbered from 1.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    sizes = docs.groupBy(doc_key.alias("k")).agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    most, total = sizes.agg(F.max("n"), F.sum("bytes")).first()
    repeats = (most or 0) > 1
    text_key = F.xxhash64("text") if repeats else F.lit(0).cast("long")
    keyed = docs.select(F.struct("*").alias("row"), doc_key.alias(KEY[0]), text_key.alias(KEY[1]))
    copy = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY)) if repeats else F.lit(1)
    return keyed.withColumn("copy", copy), total or 0


def repeated_spans(
    keyed: DataFrame,
    total: int,
    strings_of: Callable[[Texts], Iterator[tuple[np.ndarray, Strings]]],
    find: Callable[[Runs], Iterator[np.ndarray]],
    earlier_in_document: bool,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Document key, start and stop (in units) of the stretches of each document that repeat earlier windows.

    `keyed` and `total` come from `keyed_texts`.  `strings_of` cuts a slice of texts into packed strings, each part
    with the bytes that it refers to.  `find` yields the stretches for the packed strings of one bucket, which hold
    about `BUCKET_TEXT` bytes of the corpus's text.  With `earlier_in_document` a window also repeats an equal one
    further up in its own document.  Larger slices of `slice_bytes` make fewer, better compressed strings.
    """
    plain = keyed.where("copy = 1").select(*KEY, F.col("row.text").alias("text")).where(F.length("text") > 0)
    buckets = max(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_TEXT)

    def deal(batch: pa.RecordBatch) -> Iterator[dict]:
        keys = [batch.column(name).to_numpy() for name in KEY]
        for texts in slices(batch.column("text"), slice_bytes):
            docs, marks = (key[texts.rows.start : texts.rows.stop] for key in keys)
            for data, strings in strings_of(texts):
                for bucket, packed, spans in _pack(data, strings, docs, marks, buckets, earlier_in_document):
                    yield {"bucket": [bucket], "packed": [packed], "spans": [spans]}

    def repeats(table: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        spans = [np.frombuffer(expand(x.as_py()), "<i8").reshape(4, -1) for x in table["spans"]]
        spans += find(_unpack(x.as_py() for x in table["packed"]))
        found = np.concatenate(spans, axis=1).astype(np.int64)
        give_back_memory()
        return pa.table(dict(zip((*KEY, "start", "stop"), found, strict=True)))

    dealt = map_batches(plain, deal, "bucket int, packed binary, spans binary")
    return dealt.groupBy("bucket").applyInArrow(repeats, f"{KEY[0]} long, {KEY[1]} long, start long, stop long")


def with_spans(keyed: DataFrame, spans: DataFrame) -> DataFrame:
    """`row` and `copy` of every keyed row with `spans`: the stretches of its document in order."""
    by_doc = spans.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    return keyed.join(by_doc, list(KEY), "left").select("row", "copy", "spans")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal stretches that sorted spans cover."""
    out: list[tuple[int, int]] = []
    for span in spans or ():
        start, stop = span["start"], span["stop"]
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out
