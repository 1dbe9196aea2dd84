"""Words and hashes of many texts at once, as numpy arrays over an Arrow string column.

A column's texts lie back to back in one UTF-8 buffer.  Words, windows and their
64-bit hashes are computed over slices of that buffer, so cost and memory follow
the number of bytes and not the number of texts.  A word is a maximal run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; no multi-byte character contains such a byte.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Texts(NamedTuple):
    """Consecutive texts of a column: their row numbers and their bytes, back to back."""

    rows: range
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Byte span of every word, and where each text's words begin in those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES, most: int = 4095) -> Iterator[Texts]:
    """The column's texts in slices of about `limit` bytes and at most `most` texts.

    A longer text is one slice; null counts as empty.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        _, offset_buffer, data_buffer = chunk.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            end = min(at + most, max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1))
            yield Texts(range(row + at, row + end), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            at = end
        row += len(chunk)


def words(texts: Texts) -> Words:
    """Byte spans of all words, text by text."""
    inside = ~_SPACE[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(texts.data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets))


def parts_of(texts: Texts, limit: int, overlap: int) -> Iterator[tuple[Texts, Words, int]]:
    """The texts with their words; one text of more than `limit` bytes comes in parts that share `overlap` words.

    The number is that of the part's first word in its text.
    """
    size = len(texts.data)
    if size <= limit or len(texts.rows) > 1:
        yield texts, words(texts), 0
        return
    begin = number = 0
    reach = limit
    while begin < size:
        end = min(size, begin + reach)
        while end < size and not _SPACE[texts.data[end]]:
            gaps = np.flatnonzero(_SPACE[texts.data[end : end + limit]])
            end = end + int(gaps[0]) if len(gaps) else min(size, end + limit)
        part = Texts(texts.rows, texts.data[begin:end], np.array([0, end - begin]))
        found = words(part)
        if end < size and len(found.starts) <= overlap:
            reach *= 2
            continue
        yield part, found, number
        if end == size:
            return
        skip = len(found.starts) - overlap
        begin, number, reach = begin + int(found.starts[skip]), number + skip, limit


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least `n` of each."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


class SpanHasher:
    """64-bit hashes of any byte spans of the texts, from one running sum."""

    def __init__(self, texts: Texts, ignore_case: bool = False):
        values = (_LOWER_VALUES if ignore_case else _BYTE_VALUES)[texts.data]
        powers, self._inverse = _power_tables(len(values) + 1)
        values *= powers[: len(values)]
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = self._sums[ends]
        out -= self._sums[starts]
        out *= self._inverse[starts]
        return mix(out)


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` consecutive values (none if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)


def shingles(found: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of `width` words and the first shingle of each text in them.

    A text with fewer words than that, but at least one, has its whole sequence as its only shingle.
    """
    counts = np.diff(found.first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(sizes, out=first[1:])
    runs = sequence_hashes(hashes, width)
    owner = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(first[-1]) - first[owner] + found.first[owner]
    short = counts[owner] < width
    out = np.zeros(len(at), np.uint64)
    out[~short] = runs[at[~short]]
    for k in np.flatnonzero(short):
        i = owner[k]
        out[k] = sequence_hashes(hashes[found.first[i] : found.first[i + 1]], int(counts[i]))[0] ^ np.uint64(counts[i])
    return out, first


def _array(values: object, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


def give_back_memory() -> None:
    """Return freed memory to the system: a worker stays after its task, beside those of other stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU library
    if trim:
        trim(0)


def map_batches(df: DataFrame, compute: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """Rows of `schema` that `compute` yields, as dicts of columns, for each Arrow batch of `df`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in compute(batch):
                yield pa.RecordBatch.from_arrays([_array(columns[field.name], field.type) for field in arrow_schema], names=arrow_schema.names)
            give_back_memory()

    return df.mapInArrow(run, spark_schema)
