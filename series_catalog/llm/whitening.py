"""Whitening of embeddings: shifted Cholesky QR over distributed Gram matrices.

The centred rows A are never gathered.  A pass sums the Gram matrix of their blocks, its Cholesky factor R
makes the rows nearly orthogonal (Q = A R^-1, one triangular solve for each factor so far), and the next pass
repeats this with Q.  The Gram matrix is shifted a little first, so that its factor exists for dependent columns
too; later shifts are as small as rounding errors.  The factors' product has the singular values of A, and its right singular vectors are the
principal components, to double precision: A's Gram matrix itself is never decomposed, which would lose half the digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_catalog.llm.text_arrays import map_batches

PASSES = 3
BLOCK_ROWS = 4096
LEAST_SHARE = 1e-13


class Whitening(NamedTuple):
    """Number and per-dimension sums of the fitted rows, components as columns, their variances and the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean; of whole numbers the difference is exact before it is divided."""
        return _centred(rows, self.n, self.sums)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """The whitened rows: centred, projected on the components and scaled to variance 1."""
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    if rows.dtype.kind == "i" and n * np.abs(rows).max(initial=0) < 1 << 62:
        return (rows * n - sums) / n
    return rows - sums / n


def _blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The vectors of the first column as matrices of at most `BLOCK_ROWS` rows."""
    for begin in range(0, len(batch), BLOCK_ROWS):
        column = batch.column(0).slice(begin, BLOCK_ROWS)
        yield column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `compute` over all blocks of rows: one matrix for each task, added up entry by entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in _blocks(batch):
                part = compute(block).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    entries = vectors.mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(entries.collect())])  # one for each pair of dimensions


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Components of the vectors in the only column of `vectors`, by falling variance.

    The vectors have one length and hold no nulls; long entries are centred exactly.  `vectors` is read once
    for each pass, so it should be a stored table.  Directions without variance give no component; without any
    row the result is None.
    """
    n = vectors.count()
    if not n:
        return None
    whole = vectors.schema[0].dataType.elementType.typeName() in ("long", "integer")
    sums = _summed(vectors, lambda rows: rows.sum(axis=0), "long" if whole else "double")
    width = len(sums)
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        columns = _centred(rows, n, sums).T / np.sqrt(n)
        for factor in factors:
            columns = np.linalg.solve(factor.T, columns)
        return columns @ columns.T

    for number in range(PASSES):
        found = _summed(vectors, gram, "double").reshape(width, width)
        size = np.trace(found)
        if not size > 0:
            break
        shift = (width if number else 11 * width * (width + 1)) * np.finfo(float).eps * size / (width if number else 1)
        factors.append(np.linalg.cholesky((found + found.T) / 2 + shift * np.eye(width)).T)
    product = np.zeros((width, width)) if not factors else np.linalg.multi_dot([*factors[::-1], np.eye(width)])
    _, sizes, directions = np.linalg.svd(product)
    variances = sizes**2
    kept = min(components, int((variances > LEAST_SHARE * variances.sum()).sum()))
    directions = directions[:kept]
    largest = np.abs(directions).argmax(axis=1)
    directions = directions * np.sign(directions[np.arange(kept), largest])[:, None]
    return Whitening(n, sums, directions.T, variances[:kept], float(variances.sum()))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    kept = model.components.shape[1]
    if not kept:
        return 0.0

    def gram(rows: np.ndarray) -> np.ndarray:
        white = model(rows)
        return white.T @ white / model.n

    return float(np.abs(_summed(vectors, gram, "double").reshape(kept, kept) - np.eye(kept)).max())


def whitened_rows(rows: DataFrame, model: Whitening, describe: Callable[[np.ndarray], list[int | None]] | None = None) -> DataFrame:
    """`vec_id` and `whitened` (array) of all rows, and `described`, a whole number that `describe` makes of each vector.

    The vectors stand in the first column of `rows`, beside vec_id.
    """

    def whiten(batch: pa.RecordBatch) -> Iterator[dict]:
        at = 0
        for block in _blocks(batch):
            yield {
                "vec_id": batch.column("vec_id").slice(at, len(block)),
                "whitened": list(model(block)),
                "described": describe(block) if describe else [None] * len(block),
            }
            at += len(block)

    return map_batches(rows, whiten, "vec_id long, whitened array<double>, described long")
