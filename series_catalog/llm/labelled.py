"""Bounded samples of labelled texts to fit small models on, and the logistic curve that turns features into scores."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_catalog.llm.text_arrays import SpanHasher, mix, shingles, slices, words

ROWS_PER_CLASS = 2000
BYTES_PER_CLASS = 1 << 26


class LabelledText(NamedTuple):
    """A text with its label 0 or 1; weight makes the classes' shares those of all labelled rows."""

    text: str
    label: int
    weight: float


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int = ROWS_PER_CLASS, most_bytes: int = BYTES_PER_CLASS
) -> list[LabelledText]:
    """At most `per_class` whole texts of either class in a fixed order, and no further ones once a class has `most_bytes`.

    Only rows of `labels` that meet `usable` take part; rows without doc_id, label or text do not.
    The sample's doc_ids are picked by hash from the labels, so of the texts only these leave the scan.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(usable & F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    totals = dict(rows.groupBy("label").count().collect())
    picked = None
    for value in (0, 1):
        part = rows.where(F.col("label") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionAll(part)
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    sizes = texts.select("doc_id", F.octet_length("text").alias("size")).join(F.broadcast(picked), "doc_id")
    chosen, taken = set(), [0, 0]
    for row in sorted(sizes.withColumn("place", F.xxhash64("doc_id")).collect(), key=lambda row: (row.place, row.doc_id, row.size)):
        if taken[row.label] < most_bytes:
            chosen.add((row.doc_id, row.label))
            taken[row.label] += row.size
    found = texts.join(F.broadcast(docs.sparkSession.createDataFrame(sorted(chosen), picked.schema)), "doc_id").collect()
    found.sort(key=lambda row: (row.doc_id, row.text))
    sizes = np.bincount([row.label for row in found], minlength=2)
    return [LabelledText(row.text, row.label, totals[row.label] / int(sizes[row.label])) for row in found]


def without_copies(sample: list[LabelledText], sketches: int = 8) -> list[LabelledText]:
    """The sample with one text of each group of near copies, so that a copied text's words count once.

    Texts are taken for copies if any of `sketches` minimum hashes over their three-word shingles is equal.
    """
    seen: set[tuple[int, int]] = set()
    out = []
    keys = np.random.default_rng(3).integers(1, 2**63, sketches, dtype=np.uint64)
    texts = [row.text for row in sample]
    for part in slices(pa.array(texts, pa.string())):
        found = words(part)
        hashes, first = shingles(found, SpanHasher(part)(found.starts, found.ends), 3)
        for i, row in enumerate(part.rows):
            own = hashes[first[i] : first[i + 1]]
            if not len(own):
                continue
            marks = {(k, int(mix(own ^ key).min())) for k, key in enumerate(keys)}
            if not marks & seen:
                out.append(sample[row])
            seen |= marks
    return out


class Logistic(NamedTuple):
    """A logistic curve over scaled features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((features - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1e-3) -> Logistic:
    """The curve that fits the labels best, by Newton's method; without rows it gives 0.5 everywhere."""
    width = features.shape[1]
    if not len(features):
        return Logistic(np.zeros(width), np.ones(width), np.zeros(width + 1))
    centre, scale = features.mean(0), features.std(0) + 1e-9
    rows = np.column_stack([(features - centre) / scale, np.ones(len(features))])
    share, w = weights / weights.sum(), np.zeros(width + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (share * (p - labels)) + penalty * w
        bend = (rows * (share * p * (1 - p))[:, None]).T @ rows + penalty * np.eye(width + 1)
        w -= np.linalg.solve(bend, slope)
    return Logistic(centre, scale, w)
