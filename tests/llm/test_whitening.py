"""Whitening against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from series_catalog.llm import queries, whitening


def dense(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centred = vectors - vectors.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(vectors))
    return values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("case", ["spread", "nearly dependent", "dependent", "constant", "one row"])
def test_components_are_those_of_the_covariance(spark, case):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 8)) * 2.0 ** np.arange(8)
    if case == "nearly dependent":
        vectors[:, 3] = vectors[:, 2] * (1 + 1e-7 * rng.normal(size=700))
    elif case == "dependent":
        vectors[:, 3:5] = vectors[:, 1:3] - 5
    elif case == "constant":
        vectors[:] = 3.0
    elif case == "one row":
        vectors = vectors[:1]
    frame = spark.createDataFrame([(row.tolist(),) for row in vectors], "vector array<double>").repartition(5)
    model = whitening.fit_whitening(frame)
    if case in ("constant", "one row"):
        assert model.components.shape == (8, 0) and whitening.identity_error(frame, model) == 0
        return
    values, directions = dense(vectors)
    kept = 6 if case == "dependent" else 8
    assert len(model.variances) == kept or case == "nearly dependent"
    sure = min(kept, 7)
    assert np.allclose(model.variances[:sure], values[:sure], rtol=1e-9)
    assert np.allclose(np.abs((directions[:, :sure] * model.components[:, :sure]).sum(axis=0)), 1, atol=1e-9)
    assert whitening.identity_error(frame, model) < 1e-6
    white = model(vectors)[:, :sure]
    assert np.allclose(white.T @ white / len(vectors), np.eye(sure), atol=1e-9)


def test_embeddings_with_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    good = rng.normal(size=(90, 5)).astype("f4")
    good[60:] = good[:30]  # copies count once in the fit
    odd = [None, [], [1.0] * 4, [1.0, None, 0.0, 0.0, 0.0], [1.0, float("nan"), 0.0, 0.0, 0.0], [float("inf")] + [0.0] * 4, [3e38] + [0.0] * 4]
    rows = [(i, row.tolist(), "a") for i, row in enumerate(good)] + [(100 + i, row, None) for i, row in enumerate(odd)] + [(None, good[1].tolist(), "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string")
    table.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    found = queries.whitened_embeddings(spark, f"{tmp_path}/some").toPandas()
    assert len(found) == 91 * 5 and found.vec_id.isna().sum() == 5

    x = np.floor(good.astype(float) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = dense(fitted.astype(float))
    white = ((n * x - sums) / n) @ directions / np.sqrt(values)
    for i in range(90):
        own = found[found.vec_id == i].sort_values("component")
        assert (own.n == n).all() and (own.deviation == int(((n * x[i] - sums) ** 2).sum())).all()
        assert np.allclose(np.abs(own.whitened), np.abs(white[i]), atol=1e-8)
        assert np.allclose(own.explained, values / values.sum(), rtol=1e-8)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    empty = queries.whitened_embeddings(spark, f"{tmp_path}/none")
    assert empty.count() == 0 and empty.columns == list(found.columns)
