"""Allow and block rules for URLs, looked up in a memory-mapped array of sorted digests.

A rule is a host with a path prefix, such as `example.org/en/`; it covers the host and
all its subdomains, and of several rules that fit a URL the longest decides.  Rules are
stored as three files: the sorted 64-bit xxhash digests of their strings, the strings
in the same order, and where each string begins.  Spark copies the files to every
executor, whose tasks map them into memory and share the pages, so a list may be
larger than a task's memory.  A digest is only a hint: a match counts once the stored
string itself is equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from series_catalog.llm.text_arrays import map_batches
from series_catalog.session import scratch_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; empty without `://` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleIndex:
    """Sorted digests of all rules, mapped from the files that `publish_rules` wrote."""

    def __init__(self, name: str):
        self._digests, self._begins, self._texts = (
            np.load(SparkFiles.get(f"{name}-{part}.npy"), mmap_mode="r") for part in ("digests", "begins", "texts")
        )
        self.lengths = np.load(SparkFiles.get(f"{name}-lengths.npy")).tolist()

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The verdict byte stored for each key, or 0 where no rule is equal to it."""
        out = np.zeros(len(keys), np.uint8)
        if not keys or not len(self._digests):
            return out
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self._digests, wanted)
        waiting = np.flatnonzero((at < len(self._digests)) & (self._digests[np.minimum(at, len(self._digests) - 1)] == wanted))
        while len(waiting):  # once, unless different rules share a digest
            for i in waiting:
                stored = self._texts[self._begins[at[i]] : self._begins[at[i] + 1]].tobytes()
                if stored[1:] == keys[i]:
                    out[i] = stored[0]
            at[waiting] += 1
            waiting = waiting[(out[waiting] == 0) & (at[waiting] < len(self._digests))]
            waiting = waiting[self._digests[at[waiting]] == wanted[waiting]]
        return out


def publish_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the index of (rule, verdict) pairs to the shared folder and have Spark send it to the executors.

    Rules are `host/path` strings, verdicts `allow` or `block`; of a rule given twice the last counts.
    Returns the name by which tasks open the index.
    """
    verdicts = {rule.encode(): verdict[0].encode() for rule, verdict in rules}
    entries = sorted((xxhash.xxh64_intdigest(rule), rule, verdict) for rule, verdict in verdicts.items())
    texts = [verdict + rule for _, rule, verdict in entries]
    arrays = {
        "digests": np.array([x[0] for x in entries], np.uint64),
        "begins": np.cumsum([0, *map(len, texts)]),
        "texts": np.frombuffer(b"".join(texts), np.uint8),
        "lengths": np.array(sorted({len(rule) - rule.index(b"/") for rule in verdicts}, reverse=True), np.int64),
    }
    folder = scratch_dir(spark, "url-rules")
    name = folder.rsplit("/", 1)[1]
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    for part, values in arrays.items():
        with store.open_output_stream(f"{root}/{name}-{part}.npy") as out:
            np.save(out, values)
        spark.sparkContext.addFile(f"{folder}/{name}-{part}.npy")
    return name


def _fitting(host: bytes, path: bytes, lengths: list[int]) -> list[bytes]:
    """Every string that a rule for this host and path could have, the longest first."""
    suffixes = [host]
    while (dot := suffixes[-1].find(b".")) >= 0:
        suffixes.append(suffixes[-1][dot + 1 :])
    return sorted((suffix + path[:n] for suffix in suffixes for n in lengths if n <= len(path)), key=len, reverse=True)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    `pages` has page_id and url; other columns are ignored and every row is kept, repeated
    ones too.  A URL that no rule covers has a null rule and the verdict `otherwise`; so has
    a null URL or one without `://`.
    """
    name = publish_rules(pages.sparkSession, rules)

    def judge(batch: pa.RecordBatch) -> Iterator[dict]:
        index = RuleIndex(name)
        hosts, paths = (batch.column(column).to_pylist() for column in ("host", "path"))
        keys: list[bytes] = []
        ends = []
        for host, path in zip(hosts, paths, strict=True):
            if host:
                keys += _fitting(host.encode(), path.encode(), index.lengths)
            ends.append(len(keys))
        found = index.find(keys)
        hits = np.flatnonzero(found)
        first = np.searchsorted(hits, [0, *ends][:-1])
        rule, verdict = [], []
        for k, end in zip(first.tolist(), ends, strict=True):
            at = hits[k] if k < len(hits) and hits[k] < end else None
            rule.append(None if at is None else keys[at].decode("utf-8", "replace"))
            verdict.append(otherwise if at is None else {ord("a"): "allow", ord("b"): "block"}[found[at]])
        yield {"page_id": batch.column("page_id"), "host": batch.column("host"), "path": batch.column("path"), "rule": rule, "verdict": verdict}

    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return map_batches(parts, judge, "page_id long, host string, path string, rule string, verdict string")
