"""Benchmark decontamination: short test items inside long documents.

Items are partitioned by size.  For a class of items with up to B shingles, documents are
read as overlapping windows of 2 B shingles, of which one holds the item wherever it
stands; beside a window that is hardly longer than the item, even few minimum hashes
find it, which they would not beside a whole long document.  Every pair found that way is
then checked exactly: the share of the item's distinct five-word shingles that the whole
document has.  Very short and very repetitive items have too few distinct shingles for
that, as other words of the window nearly always have the smaller hashes; these items are
looked up by each of their shingles.  Words are compared in lower case.

Documents are only scanned, never shuffled.  Items go to the tasks in blocks of bounded
size, each with its own scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_catalog.llm.text_arrays import SpanHasher, Texts, give_back_memory, map_batches, sequence_hashes, shingles, slices, words

WIDTH = 5
HASHES = 32
BLOCK_ITEMS = 20_000
_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemClass(NamedTuple):
    """Items of up to `size` shingles: for each hash function their minimum hashes, sorted, and whose they are."""

    size: int
    minima: list[np.ndarray]
    owners: list[np.ndarray]


class ItemBlock(NamedTuple):
    """A bounded number of items: ids, distinct shingles, size classes, and those too short for a shingle by word count.

    `sparse` has all shingles, sorted, of the items with few distinct ones for their size, and whose they are.
    """

    ids: list[int]
    shingles: list[np.ndarray]
    classes: list[ItemClass]
    sparse: tuple[np.ndarray, np.ndarray]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(rows: list[tuple[int, str]]) -> ItemBlock:
    """The index of items (id, text); items without a word are in no class and so never found."""
    ids, sets, short, sparse = [], [], {}, []
    by_size: dict[int, list[int]] = {}
    texts = pc.utf8_lower(pa.array([text for _, text in rows], pa.string()))
    for part in slices(texts):
        found = words(part)
        hashes = SpanHasher(part)(found.starts, found.ends)
        runs, first = shingles(found, hashes, WIDTH)
        for i, row in enumerate(part.rows):
            count = int(found.first[i + 1] - found.first[i])
            own = np.unique(runs[first[i] : first[i + 1]])
            size = 1 << max(4, (count - WIDTH).bit_length()) if count >= WIDTH else 0
            if 0 < count < WIDTH:
                whole = sequence_hashes(hashes[found.first[i] : found.first[i + 1]], count)
                short.setdefault(count, []).append((int(whole[0]), len(ids)))
            elif 2 * len(own) < size:
                sparse.append(len(ids))
            elif count:
                by_size.setdefault(size, []).append(len(ids))
            ids.append(rows[row][0])
            sets.append(own)
    classes = []
    for size, members in sorted(by_size.items()):
        minima = [np.array([(sets[i] * k).min() for i in members]) for k in _MULTIPLIERS]
        orders = [np.argsort(x) for x in minima]
        classes.append(ItemClass(size, [x[o] for x, o in zip(minima, orders, strict=True)], [np.array(members)[o] for o in orders]))
    values = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in sparse)])
    owners = np.repeat(np.array(sparse, np.int64), [len(sets[i]) for i in sparse])
    order = np.argsort(values)
    return ItemBlock(ids, sets, classes, (values[order], owners[order]), {n: tuple(np.array(x) for x in zip(*sorted(pairs), strict=True)) for n, pairs in short.items()})


def _equal_pairs(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (position in keys, position in the sorted table) with equal values."""
    low = np.searchsorted(table, keys)
    hit = np.flatnonzero(table[np.minimum(low, len(table) - 1)] == keys)
    sizes = np.searchsorted(table, keys[hit], "right") - low[hit]
    at = np.repeat(low[hit] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return np.repeat(hit, sizes), at


def _find_sparse(runs: np.ndarray, first: np.ndarray, items: ItemBlock, least: float) -> Iterator[tuple[int, int, int]]:
    """What `find_items` gives, for the items that are looked up by each of their shingles."""
    table, owners = items.sparse
    if not len(table):
        return
    hits = np.flatnonzero(table[np.minimum(np.searchsorted(table, runs), len(table) - 1)] == runs)
    if not len(hits):
        return
    docs, begins = np.unique(np.searchsorted(first, hits, "right") - 1, return_index=True)
    for doc, begin, end in zip(docs.tolist(), begins, np.append(begins[1:], len(hits)), strict=True):
        _, at = _equal_pairs(np.unique(runs[hits[begin:end]]), table)
        for item, shared in zip(*(x.tolist() for x in np.unique(owners[at], return_counts=True)), strict=True):
            if shared >= least * len(items.shingles[item]):
                yield doc, item, shared


def find_items(texts: Texts, items: ItemBlock, least: float) -> list[tuple[int, int, int]]:
    """(index of text, index of item, shared shingles) for every item of which a text has the share `least`."""
    found = words(texts)
    hashes = SpanHasher(texts)(found.starts, found.ends)
    out: list[tuple[int, int, int]] = []
    for count, (table, owners) in items.short.items():
        runs = sequence_hashes(hashes, count)
        at, hit = _equal_pairs(runs, table.astype(np.uint64))
        doc = np.searchsorted(found.first, at, "right") - 1
        inside = at + count <= found.first[doc + 1]
        out += [(d, i, 1) for d, i in sorted(set(zip(doc[inside].tolist(), owners[hit[inside]].tolist(), strict=True)))]
    runs, first = shingles(found, hashes, WIDTH)
    out += _find_sparse(runs, first, items, least)
    if not len(runs) or not items.classes:
        return out
    candidates: set[tuple[int, int]] = set()
    base = items.classes[0].size
    starts = np.arange(0, len(runs), base)
    for k, multiplier in enumerate(_MULTIPLIERS):
        minima, size = np.minimum.reduceat(runs * multiplier, starts), base
        for group in items.classes:
            while size < group.size:
                minima, size = np.minimum.reduceat(minima, np.arange(0, len(minima), 2)), size * 2
            windows = np.minimum(minima, np.append(minima[1:], minima[-1]))
            window, at = _equal_pairs(windows, group.minima[k])
            if len(window):
                low = np.searchsorted(first, window * size, "right") - 1
                high = np.searchsorted(first, np.minimum((window + 2) * size, len(runs)) - 1, "right") - 1
                for a, b, item in zip(low.tolist(), high.tolist(), group.owners[k][at].tolist(), strict=True):
                    candidates.update((doc, item) for doc in range(a, b + 1))
    own, last = np.zeros(0, np.uint64), -1
    for doc, item in sorted(candidates):
        if doc != last:
            own, last = np.unique(runs[first[doc] : first[doc + 1]]), doc
        wanted = items.shingles[item]
        shared = int(len(wanted) - len(np.setdiff1d(wanted, own, assume_unique=True)))
        if shared and shared >= least * len(wanted):
            out.append((doc, item, shared))
    return out


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """Indexes of all items (item_id and text; rows without text are left out), about 20,000 in each."""
    usable = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").isNotNull())
    blocks = -(-usable.count() // BLOCK_ITEMS)
    for k in range(blocks):
        yield index_items([tuple(row) for row in usable.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).sort("item_id", "text").collect()])


def contained_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """One row for each document and item of which the document has at least `least` of the shingles.

    Gives doc_id, item_id, n_shared, n_shingles (the item's distinct ones) and containment.  Null
    and empty texts contain nothing; an item of one to four words counts as one shingle; repeated rows
    on either side give repeated rows; columns other than ids and texts are ignored.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, n_shared long, n_shingles long, containment double"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def find(batch: pa.RecordBatch, shared=shared) -> Iterator[dict]:
            block, ids = shared.value, batch.column("doc_id").to_pylist()
            rows = [
                (ids[texts.rows[doc]], block.ids[item], n, max(1, len(block.shingles[item])))
                for texts in slices(pc.utf8_lower(batch.column("text")))
                for doc, item, n in find_items(texts, block, least)
            ]
            columns = [list(x) for x in zip(*rows, strict=True)] or [[]] * 4
            yield dict(zip(("doc_id", "item_id", "n_shared", "n_shingles"), columns, strict=True)) | {"containment": [n / size for _, _, n, size in rows]}

        out = out.unionAll(map_batches(plain, find, schema))
    return out


def without_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text contains no item."""
    for block in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for texts in slices(pc.utf8_lower(batch.column("text"))):
                    clean[[texts.rows[doc] for doc, _, _ in find_items(texts, shared.value, least)]] = False
                yield batch.filter(pa.array(clean))
                give_back_memory()

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
