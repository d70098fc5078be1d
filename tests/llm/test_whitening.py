"""Whitening against covariances that numpy computes directly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import jobs, whitening


def test_axes_and_places_equal_numpys(spark):
    rng = np.random.default_rng(4)
    points = np.floor(rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 1000) + 100_000
    rows = spark.createDataFrame([(i, [int(x) for x in p]) for i, p in enumerate(points)] + [(-1, None)], "id long, v array<long>").repartition(5)
    model = whitening.learn_whitening(rows, "v", 3)
    centred = points - points.mean(axis=0)
    expected = centred.T @ centred / 300
    assert model.n == 300 and np.allclose(model.covariance, expected, rtol=1e-12, atol=1e-6)
    widths, axes = np.linalg.eigh(expected)
    assert np.allclose(model.variances, widths[::-1][:3]) and np.allclose(model.explained, widths[::-1][:3] / widths.sum())
    white = whitening.with_whitened(rows, "v", model)
    got = np.array([r.whitened for r in white.orderBy("id").collect()])
    assert np.allclose(np.abs(got), np.abs(centred @ axes[:, ::-1][:, :3] / np.sqrt(widths[::-1][:3])))
    assert whitening.identity_error(white, "whitened", 3) < 1e-9


def test_sums_stay_exact_beyond_64_bits(spark):
    vectors = [[2**49, 1], [-(2**49), 3], [2**49 - 1, 8]]
    model = whitening.learn_whitening(spark.createDataFrame([(v,) for v in vectors], "v array<long>"), "v", 2)
    assert model.sums == [2**49 - 1, 12]
    assert model.covariance[1, 1] == pytest.approx(26 / 3, rel=1e-15)
    first = [v[0] for v in vectors]
    assert model.covariance[0, 1] == pytest.approx((3 * sum(a * b for a, b in vectors) - sum(first) * 12) / 9, rel=1e-15)


def test_tables_without_spread_have_no_axes(spark):
    rows = spark.createDataFrame([([7, 7],), ([7, 7],), (None,)], "v array<long>")
    assert whitening.learn_whitening(rows, "v", 2).explained == []
    assert whitening.learn_whitening(rows.limit(0), "v", 2) is None
    assert whitening.learn_whitening(spark.createDataFrame([([],)], "v array<long>"), "v", 2) is None
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.learn_whitening(spark.createDataFrame([([1],), ([1, 2],)], "v array<long>"), "v", 2)


def test_unsound_vectors_are_left_out(spark, tmp_path):
    # Made-up vectors, some of them broken.
    vectors = [[0.5, 1.0], [0.25, -1.0], [-1.0, 0.0], None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [0.5, 1.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n string")
    rows.write.parquet(str(tmp_path / "a/embeddings.parquet"))
    got = jobs.whitened_embeddings(spark, str(tmp_path / "a")).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in (0, 1, 2, 7) for c in (1, 2)]
    x = np.array([[100_512, 101_024], [100_256, 98_976], [98_976, 100_000], [100_512, 101_024]])
    assert {r.vec_id: r.deviation for r in got} == dict(zip((0, 1, 2, 7), ((4 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    assert {r.n for r in got} == {4} and all(r.identity_error < 1e-9 for r in got)
    rows.where(F.col("embedding").isNull()).write.parquet(str(tmp_path / "b/embeddings.parquet"))
    nothing = jobs.whitened_embeddings(spark, str(tmp_path / "b"))
    assert nothing.collect() == [] and nothing.dtypes == jobs.whitened_embeddings(spark, str(tmp_path / "a")).dtypes
