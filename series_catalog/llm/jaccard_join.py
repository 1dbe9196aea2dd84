"""Groups of documents whose shingle sets overlap, by a prefix-filtered join.

Two sets that overlap enough must share shingles among the first few of each, in any one
order of all shingles.  Here long shingles come first, since few texts share them by chance, and
shingles that crowds of documents have come last.

* Documents with equal sets are joined by their sets' checksums, and one stands for all.
* Each document's prefix is lengthened, by up to three shingles, with the size of its set, as
  longer prefixes meet more chance partners, and partners have to share as many more of the prefix
  before their whole sets are compared.
* Where a crowd shares a shingle, each document is first compared with one of them only.
  What that joins need not be compared again, and a later comparison takes in only pairs
  that are still apart and whose sizes and positions leave a chance.

Every link found is checked on the whole sets, and no pair that could link is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_catalog.llm.components import components
from series_catalog.llm.text_arrays import SpanHasher, Texts, map_batches, mix, shingles, slices, words
from series_catalog.session import freeze

MOST_LEVELS = 4
CROWD, MOST_CROWDED = 8, 1 << 20
LARGE_GROUP = 32
PAIR_BLOCK = 1 << 20
_HASH_BITS = np.uint64(46)


class Rule(NamedTuple):
    """Shingles of `width` words; sets link if their intersection is at least `percent` hundredths of their union."""

    width: int
    percent: int


class ShingleSets(NamedTuple):
    """Distinct shingles of several texts, each text's in prefix order, and where each text's begin."""

    values: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.values[self.first[i] : self.first[i + 1]]


def packed(values: np.ndarray) -> bytes:
    """Shingles in their order, as compressed differences."""
    return zstandard.ZstdCompressor(level=1).compress(np.diff(values, prepend=np.uint64(0)).tobytes())


def unpacked(data: pa.BinaryScalar) -> np.ndarray:
    """The shingles of a packed column's value."""
    return np.cumsum(np.frombuffer(zstandard.ZstdDecompressor().decompress(data.as_buffer()), "<u8"), dtype=np.uint64)


def shingle_sets(texts: Texts, width: int) -> ShingleSets:
    """A shingle is a 52-bit number: 63 less its length in steps of two bytes, then 46 bits of hash."""
    found = words(texts)
    runs, first = shingles(found, SpanHasher(texts, ignore_case=True)(found.starts, found.ends), width)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    begin = found.first[owner] + np.arange(len(runs)) - first[owner]
    last = np.minimum(begin + width, found.first[owner + 1]) - 1
    letters = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
    length = np.minimum((letters[last + 1] - letters[begin]) // 2, 63)
    values = (owner.astype(np.uint64) << np.uint64(52)) | ((63 - length).astype(np.uint64) << _HASH_BITS) | (runs >> np.uint64(18))
    values.sort()
    values = values[np.append(True, values[1:] != values[:-1])] if len(values) else values
    return ShingleSets(values & np.uint64((1 << 52) - 1), np.searchsorted(values, np.arange(len(sizes) + 1, dtype=np.uint64) << np.uint64(52)))


def crowded_shingles(docs: DataFrame, width: int) -> dict[int, int]:
    """Shingles that crowds of documents share, with a count: at most a million, the most frequent ones.

    All documents are counted.  A shingle is noticed where two documents of one Arrow batch have it, which
    the shingles of large crowds cannot avoid; the choice affects the join's cost and not its result.
    """

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        parts = [shingle_sets(texts, width).values for texts in slices(batch.column("text"))]
        values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
        yield {"shingle": values[counts > 1].astype(np.int64), "n": counts[counts > 1]}

    counted = map_batches(docs.select("text"), count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return dict(counted.where(F.col("n") >= CROWD).orderBy(F.desc("n"), "shingle").limit(MOST_CROWDED).toPandas().itertuples(index=False, name=None))


def prefix_length(size: int, level: int, percent: int) -> int:
    """How many first shingles of a set are sure to hold `level` of those it shares with any set it links with."""
    return size - -(-percent * size // 100) + level


def sign_documents(docs: DataFrame, rule: Rule) -> DataFrame:
    """Per document doc_id, size and checksums of its set, its level and its prefix; whole sets of those in crowds too."""
    crowd = crowded_shingles(docs, rule.width)
    names = np.array(sorted(crowd), np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast((names, np.array([crowd[int(x)] for x in names], np.int64)))
    schema = "doc_id long, size long, sum long, mark long, level int, n_crowded int, prefix binary, shingles binary"

    def sign(batch: pa.RecordBatch) -> Iterator[dict]:
        names, counts = shared.value
        for texts in slices(batch.column("text")):
            sets = shingle_sets(texts, rule.width)
            sizes = np.diff(sets.first)
            at = np.minimum(np.searchsorted(names, sets.values), max(0, len(names) - 1))
            crowded = names[at] == sets.values if len(names) else np.zeros(len(sets.values), bool)
            n_crowded = np.diff(np.append(0, np.cumsum(crowded))[sets.first])
            rows: list[tuple] = []
            for i, (size, some) in enumerate(zip(sizes.tolist(), n_crowded.tolist(), strict=True)):
                own = sets.of(i)
                if some:
                    low, high = sets.first[i], sets.first[i + 1]
                    own = own[np.lexsort((own, np.where(crowded[low:high], counts[at[low:high]], 0)))]
                needed = -(-rule.percent * size // 100)
                level = max(1, min(MOST_LEVELS, ((size - needed) // 16).bit_length() + 1, needed))
                prefix = own[: prefix_length(size, level, rule.percent)]
                tail = max(0, len(prefix) - (size - some))
                rows.append((level, tail, packed(prefix), packed(sets.of(i)) if tail else None))
            spread = mix(sets.values)
            total, mark = (np.append(np.uint64(0), np.cumsum(x)) for x in (spread, mix(spread ^ np.uint64(0x5555))))
            level, tail, prefix, whole = (list(x) for x in zip(*rows, strict=True))
            yield {
                "doc_id": batch.column("doc_id").slice(texts.rows.start, len(texts.rows)),
                "size": sizes,
                "sum": (total[sets.first[1:]] - total[sets.first[:-1]]).view(np.int64),
                "mark": (mark[sets.first[1:]] - mark[sets.first[:-1]]).view(np.int64),
                "level": level, "n_crowded": tail, "prefix": prefix, "shingles": whole,
            }

    return map_batches(docs, sign, schema)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets link; `sets` has doc_id and shingles."""
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")

    def check(batch: pa.RecordBatch) -> Iterator[dict]:
        keep = []
        for one, other in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = unpacked(one), unpacked(other)
            common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
            keep.append(100 * common >= percent * (len(x) + len(y) - common))
        both = batch.filter(pa.array(keep, pa.bool_()))
        yield {"a": both.column("a"), "b": both.column("b")}

    return map_batches(pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b"), check, "a long, b long")


def _crowd_leads(signed: DataFrame) -> DataFrame:
    """Pairs of each document in a crowd with the first document of the crowd that it shares most with."""

    def tails(batch: pa.RecordBatch) -> Iterator[dict]:
        parts = [unpacked(x)[-n:].astype(np.int64) for x, n in zip(batch.column("prefix"), batch.column("n_crowded").to_pylist(), strict=True)]
        yield {
            "shingle": np.concatenate([np.zeros(0, np.int64), *parts]),
            "b": np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in parts]),
        }

    rows = map_batches(signed.where("n_crowded > 0").select("doc_id", "prefix", "n_crowded"), tails, "shingle long, b long")
    leads = rows.groupBy("shingle").agg(F.min("b").alias("a"))
    votes = rows.join(leads, "shingle").where("a < b").groupBy("a", "b").count()
    return votes.groupBy("b").agg(F.max(F.struct("count", "a"))["a"].alias("a"))


def _group_pairs(shingle: np.ndarray, rows: dict[str, np.ndarray], percent: int) -> Iterator[dict]:
    """Pairs of one bucket's documents that share a shingle, are not joined yet and may link; a match in a large group suffices."""
    if not len(shingle):
        return
    order = np.lexsort((rows["doc"], rows["size"], shingle))
    shingle, rows = shingle[order], {k: v[order] for k, v in rows.items()}
    starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    stops = np.append(starts[1:], len(shingle))
    apart = np.minimum.reduceat(rows["part"], starts) != np.maximum.reduceat(rows["part"], starts)
    starts, stops = starts[apart], stops[apart]
    size, part = rows["size"], rows["part"]
    # With fewer matches before this one than its level asks for, a set shares at most so many shingles.
    most_shared = size - rows["at"] + rows["level"] - 1
    left, low, high, large = [], [], [], []
    for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
        own = np.arange(start, stop)
        is_large = stop - start > LARGE_GROUP
        if is_large:
            parts, counts = np.unique(part[start:stop], return_counts=True)
            own = own[part[start:stop] != parts[np.argmax(counts)]]
            most = (100 + percent) * most_shared[own] // percent - size[own]
        else:
            most = 100 * size[own] // percent
        least = -(-percent * size[own] // 100)
        left.append(own)
        low.append(start + np.searchsorted(size[start:stop], least) if is_large else own + 1)
        high.append(start + np.searchsorted(size[start:stop], np.minimum(most, 100 * size[own] // percent), "right"))
        large.append(np.full(len(own), is_large))
    if not left:
        return
    left, low, high, large = (np.concatenate(x) for x in (left, low, high, large))
    counts = np.maximum(0, high - low)
    ends = np.cumsum(counts)
    begin = 0
    while begin < len(left):
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] - counts[begin] + PAIR_BLOCK, "right")))
        n = counts[begin:end]
        one = np.repeat(left[begin:end], n)
        other = np.arange(len(one)) + np.repeat(low[begin:end] - np.cumsum(n) + n, n)
        big = np.repeat(large[begin:end], n)
        fits = (part[one] != part[other]) & (
            ~big | ((100 + percent) * np.minimum(most_shared[one], most_shared[other]) >= percent * (size[one] + size[other]))
        )
        one, other, big = one[fits], other[fits], big[fits]
        doc, level = rows["doc"], rows["level"]
        yield {
            "a": np.minimum(doc[one], doc[other]),
            "b": np.maximum(doc[one], doc[other]),
            "missing": np.where(big, 0, np.minimum(level[one], level[other])),
        }
        begin = end


def candidate_pairs(signed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents in different parts that share as much of their prefixes as their levels ask for.

    `signed` has doc_id, part, size, level and prefix.
    """
    buckets = 4 * int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = {"doc": "<i8", "part": "<i8", "size": "<i8", "at": "<i8", "level": "<i8"}

    def deal(batch: pa.RecordBatch) -> Iterator[dict]:
        parts = [unpacked(x) for x in batch.column("prefix")]
        counts = np.array([len(x) for x in parts], np.int64)
        shingle = np.concatenate([np.zeros(0, np.uint64), *parts])
        owner = np.repeat(np.arange(len(parts)), counts)
        at = np.arange(len(shingle)) - np.repeat(np.cumsum(counts) - counts, counts)
        bucket = (mix(shingle) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((shingle, bucket))
        own = {name: batch.column(column).to_numpy().astype(np.int64) for name, column in (("doc", "doc_id"), ("part", "part"), ("size", "size"), ("level", "level"))}
        compress = zstandard.ZstdCompressor(level=1).compress
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        for rows in np.split(order, cuts) if len(order) else ():
            docs, row_doc = np.unique(owner[rows], return_inverse=True)
            table = np.stack([own[name][docs] for name in ("doc", "part", "size", "level")])
            yield {
                "bucket": [int(bucket[rows[0]])],
                "docs": [compress(table.astype("<i8").tobytes())],
                "rows": [compress(np.diff(shingle[rows], prepend=np.uint64(0)).tobytes())],
                "owners": [compress(row_doc.astype("<u4").tobytes() + at[rows].astype("<u4").tobytes())],
            }

    def pairs(table: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        shingle, rows = [], {name: [] for name in columns}
        for docs, deltas, owners in zip(*(table[name].to_pylist() for name in ("docs", "rows", "owners")), strict=True):
            own = np.frombuffer(expand(docs), "<i8").reshape(4, -1)
            owner, at = np.frombuffer(expand(owners), "<u4").reshape(2, -1)
            shingle.append(np.cumsum(np.frombuffer(expand(deltas), "<u8"), dtype=np.uint64))
            for name, values in zip(("doc", "part", "size", "level"), own, strict=True):
                rows[name].append(values[owner])
            rows["at"].append(at.astype(np.int64))
        found = list(_group_pairs(np.concatenate(shingle), {k: np.concatenate(v) for k, v in rows.items()}, percent))
        out = {k: np.concatenate([np.zeros(0, np.int64), *(x[k] for x in found)]) for k in ("a", "b", "missing")}
        return pa.table(out)

    dealt = map_batches(signed.select("doc_id", "part", "size", "level", "prefix"), deal, "bucket int, docs binary, rows binary, owners binary")
    shared = dealt.groupBy("bucket").applyInArrow(pairs, "a long, b long, missing long")
    return shared.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("missing").alias("missing")).where("n >= missing").select("a", "b")


def similar_documents(docs: DataFrame, rule: Rule) -> DataFrame:
    """For every document doc_id, n_shingles (size of its set) and component_id, the smallest doc_id that links lead to.

    `docs` has doc_id, one per text, and text; other columns are ignored.  Words are compared with
    A-Z in lower case.  A text with fewer words than a shingle has its whole sequence as the only one; null
    and empty texts have none and link with nothing.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = freeze(sign_documents(plain, rule))
    same = ["size", "sum", "mark"]
    full = signed.where("size > 0")
    groups = full.groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), *(F.first(name).alias(name) for name in ("level", "n_crowded", "prefix", "shingles"))
    )
    groups = freeze(groups)
    links = freeze(linked(_crowd_leads(groups), groups.select("doc_id", "shingles").where("shingles is not null"), rule.percent))
    parts = components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    joined = groups.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    pairs = freeze(candidate_pairs(joined, rule.percent))
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    def sets(batch: pa.RecordBatch) -> Iterator[dict]:
        for texts in slices(batch.column("text")):
            own = shingle_sets(texts, rule.width)
            yield {"doc_id": batch.column("doc_id").slice(texts.rows.start, len(texts.rows)), "shingles": [packed(own.of(i)) for i in range(len(texts.rows))]}

    whole = map_batches(plain.join(wanted, "doc_id", "left_semi"), sets, "doc_id long, shingles binary")
    found = components(links.unionAll(linked(pairs, whole, rule.percent)))
    of_group = groups.join(found, F.col("doc_id") == F.col("node"), "left").select(*same, F.coalesce("component", "doc_id").alias("component_id"))
    return (
        signed.select("doc_id", *same)
        .join(of_group, same, "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )
