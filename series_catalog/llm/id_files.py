"""Token-id files: every id in as few bits as its vocabulary needs, readable from any position.

One file holds the ids of consecutive documents.  Layout, all little-endian:

* blocks of packed ids, each starting on a byte, the first id in the lowest bits;
* index: position of each block (u64), then each document's id (i64, null as the
  smallest value) and the number of ids up to its end (u64).

Any range of ids is read by seeking to its blocks and unpacking these at once.
Files go through Arrow's file systems, so a folder may lie on any store these reach.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from series_catalog.llm.text_arrays import map_batches, slices
from series_catalog.llm.token_ids import EncodeMany, shared_encoder

_FOOTER = struct.Struct("<4sIIQQQ")
BLOCK_IDS = 1 << 16
NO_DOCUMENT_ID = -(1 << 63)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits, back to back in `bits` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(each, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first `count` ids of packed data, as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    padded = data + bytes(8)
    at = np.arange(count, dtype=np.int64) * bits
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[at >> 3]
    return ((words >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


class IdFileWriter:
    """Writes one file document by document; memory holds one block and the index."""

    def __init__(self, out: pa.NativeFile, bits: int):
        self._out, self._bits = out, bits
        self._waiting: list[np.ndarray] = []
        self._count, self._written = 0, 0
        self._blocks, self._docs, self._ends = [], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._docs.append(NO_DOCUMENT_ID if doc_id is None else doc_id)
        self._waiting.append(ids)
        self._count += len(ids)
        self._ends.append(self._count)
        if self._count - self._written >= BLOCK_IDS:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate([np.zeros(0, "<u4"), *self._waiting])
        stop = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, stop, BLOCK_IDS):
            self._blocks.append(self._out.tell())
            self._out.write(pack(ids[at : min(at + BLOCK_IDS, stop)], self._bits))
        self._written += stop
        self._waiting = [ids[stop:]]

    def close(self) -> None:
        """Write the rest, the index and the footer."""
        self._flush(True)
        index = self._out.tell()
        for values, kind in ((self._blocks, "<u8"), (self._docs, "<i8"), (self._ends, "<u8")):
            self._out.write(np.array(values, kind).tobytes())
        self._out.write(_FOOTER.pack(b"IDPK", self._bits, BLOCK_IDS, len(self._docs), self._count, index))


class IdFile:
    """Random access to the ids of one file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        source.seek(source.size() - _FOOTER.size)
        magic, self.bits, self._block, self.n_docs, self.n_ids, index = _FOOTER.unpack(source.read(_FOOTER.size))
        if magic != b"IDPK":
            raise ValueError("not a token-id file")
        n_blocks = -(-self.n_ids // self._block)
        source.seek(index)
        self._starts = np.append(np.frombuffer(source.read(8 * n_blocks), "<u8").astype(np.int64), index)
        self.doc_ids = np.frombuffer(source.read(8 * self.n_docs), "<i8")
        self.ends = np.frombuffer(source.read(8 * self.n_docs), "<u8").astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids number `start` up to `stop`, from the blocks that hold them."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = start // self._block, (stop - 1) // self._block
        self._source.seek(int(self._starts[first]))
        data = self._source.read(int(self._starts[last + 1] - self._starts[first]))
        size = int(self._starts[first + 1] - self._starts[first]) if last > first else len(data)
        parts = [
            unpack(data[k * size : (k + 1) * size], self.bits, min(self._block, self.n_ids - (first + k) * self._block))
            for k in range(last - first + 1)
        ]
        return np.concatenate(parts)[start - first * self._block : stop - first * self._block]


def write_id_files(
    docs: DataFrame, folder: str, make: Callable[[str], EncodeMany], definition: str, vocabulary_size: int, end_id: int
) -> DataFrame:
    """Encode every text and write the ids, each document followed by `end_id`, in ascending doc_id order.

    `docs` has doc_id (long) and text; other columns are ignored.  A null or empty text
    has the end id alone; documents of one doc_id stay together, those without one come first.
    `make` turns the tokenizer's `definition` into its encoding function in each worker.  Each range of doc_ids becomes one
    file of `folder`; a task that is run again replaces its own file.  Returns one row per file
    in order: part (int), path, n_docs, n_ids and start, the ids in the files before it.
    """
    bits = max(1, (vocabulary_size - 1).bit_length())
    schema = "part int, path string, n_docs long, n_ids long"
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"ids-{part:06d}.bin"
        writing = f"{root}/_writing-{uuid.uuid4().hex}"
        encode, end = shared_encoder(make, definition), np.array([end_id], "<u4")
        writer, n_docs, n_ids = None, 0, 0
        with store.open_output_stream(writing) as out:
            for batch in batches:
                ids_of_batch = batch.column("doc_id").to_pylist()
                for texts in slices(batch.column("text")):
                    found = encode([texts.text(i).decode() for i in range(len(texts.rows))])
                    writer = writer or IdFileWriter(out, bits)
                    for row, ids in zip(texts.rows, found, strict=True):
                        writer.add(ids_of_batch[row], np.concatenate([ids, end]))
                        n_docs, n_ids = n_docs + 1, n_ids + len(ids) + 1
            if writer:
                writer.close()
        if writer is None:
            store.delete_file(writing)
            return
        store.move(writing, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = sorted(ordered.mapInArrow(write, schema).collect())
    rows, start = [], 0
    for file in files:
        rows.append((*file, start))
        start += file.n_ids
    return docs.sparkSession.createDataFrame(rows, schema + ", start long")


def read_id_files(files: DataFrame, describe: Callable[[np.ndarray], tuple], columns: str) -> DataFrame:
    """One row per document of the files that `write_id_files` lists, read back from them.

    Gives doc_id, start (the ids of all documents before it), n_tokens and the `columns` (a DDL
    list) that `describe` makes of the document's ids.  Every file is read by a task of its own, in groups of about a block.
    """
    schema = f"doc_id long, start long, n_tokens long, {columns}"
    names = [field.name for field in StructType.fromDDL(columns)]

    def read(batch: pa.RecordBatch) -> Iterator[dict]:
        for path, before in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as source:
                file = IdFile(source)
                starts = np.append(0, file.ends)
                at = 0
                while at < file.n_docs:
                    stop = max(at + 1, int(np.searchsorted(file.ends, starts[at] + BLOCK_IDS, "right")))
                    ids = np.split(file.read(int(starts[at]), int(starts[stop])), starts[at + 1 : stop] - starts[at])
                    made = [describe(x) for x in ids]
                    yield {
                        "doc_id": [None if x == NO_DOCUMENT_ID else x for x in file.doc_ids[at:stop].tolist()],
                        "start": before + starts[at:stop],
                        "n_tokens": np.diff(starts[at : stop + 1]),
                        **{name: [row[k] for row in made] for k, name in enumerate(names)},
                    }
                    at = stop

    # A given number of ranges is kept; ranges by key alone would be merged, as the list itself is tiny.
    return map_batches(files.select("path", "start").repartitionByRange(max(1, files.count()), "start"), read, schema)
