"""Clustering, validation and projection on eight points with known optima."""

import numpy as np
import pytest
from segmint.operators import kmeans as km
from segmint.operators import pca as pca_ops

X = [0, 1, 3, 2, 14, 15, 18, 17]
Y = [0, 5, 1, 7, 0, 6, 2, 9]
Z = [1, 0, 2, 4, 3, 1, 0, 5]
COLS = ["x", "y", "z"]
POINTS = np.array([X, Y, Z], dtype=float).T


@pytest.fixture(scope="module")
def points(spark):
    rows = [(f"p{i}", float(X[i]), float(Y[i]), float(Z[i]), 0 if i < 4 else 1) for i in range(8)]
    return spark.createDataFrame(rows, "customer_id string, x double, y double, z double, segment int")


def fit(points, k, starts=50, seed=7):
    runs = km.random_starts(POINTS, k, starts, seed)
    km.run_lloyd(points, COLS, runs)
    return km.best_run(runs)


def test_kmeans_two_groups(points):
    best = fit(points, 2)
    centres = sorted(map(tuple, np.round(best.centres, 6)))
    assert centres == [(1.5, 3.25, 1.75), (16.0, 4.25, 2.25)]
    assert best.wss == pytest.approx(120.0)


def test_wss_optimum_per_k(points):
    assert [fit(points, k).wss for k in (1, 2, 3, 4)] == pytest.approx([543, 120, 75.5, 45])


def test_refine_reaches_fixed_point(points):
    centres, _ = km.refine(points, COLS, np.array([[0.0, 0.0, 1.0], [1.0, 5.0, 0.0]]), [0, 1])
    lab = {r["customer_id"]: r["segment"] for r in km.label(points, COLS, centres, [0, 1]).collect()}
    assert {c for c, s in lab.items() if s == lab["p0"]} == {"p0", "p1", "p2", "p3"}


def test_pca(points):
    mean, cov = pca_ops.covariance(points, COLS)
    axes, explained = pca_ops.principal_axes(cov, 2)
    assert explained == pytest.approx([81.1153, 15.6984], abs=1e-4)
    p0 = {r["customer_id"]: (r["pc1"], r["pc2"]) for r in pca_ops.project(points, COLS, mean, axes).collect()}["p0"]
    assert p0 == pytest.approx((-9.143767, -2.821069), abs=1e-6)


def test_k_above_distinct_points_is_an_error():
    with pytest.raises(ValueError):
        km.random_starts(POINTS, 9, 1, 0)
