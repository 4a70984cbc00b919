"""Starting points of k-means, and feature tables that outlive later calls."""

import numpy as np

from segmint.operators import kmeans as km
from segmint.plans import clustering
from tests.conftest import scale_dir


def test_rare_points_can_start_a_run(spark):
    # 20,000 customers on 7 distinct points, 6 of them held by one customer each.
    rows = [(str(i), float(max(0, i - 19_993))) for i in range(20_000)]
    points = spark.createDataFrame(rows, "customer_id string, z double").cache()
    assert len(km.candidate_pool(points, ["z"], 1)) == 7
    centres = clustering.fit_multistart(points, 5, 200, 1, z_cols=["z"], mask=np.ones(1))
    assert len(np.unique(centres)) == 5


def test_micro_clusters_converge(spark):
    # k-means takes 67 steps for these points on a line.
    line = np.random.default_rng(5).random(600) * 6
    rows = [(str(i), float(x), *[0.0] * (len(clustering.Z) - 1)) for i, x in enumerate(line)]
    points = spark.createDataFrame(rows, ["customer_id", *clustering.Z]).coalesce(1).cache()
    centres = clustering.hierarchical_fit(points, 3, micro=8)[0][:, 0]
    nearest = np.abs(line[:, None] - centres).argmin(axis=1)
    assert np.allclose(centres, [line[nearest == j].mean() for j in range(8)])


def made_up_points(spark, n):
    """Two features with three far groups and many points between them, made up for the test."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 2)) + rng.integers(0, 3, (n, 1)) * [4.0, 1.0]
    return x, spark.createDataFrame([(str(i), *map(float, p)) for i, p in enumerate(x)], "customer_id string, a double, b double").cache()


def test_starts_that_meet_take_their_steps_on_all_points_together(spark, monkeypatch):
    x, points = made_up_points(spark, 3000)
    steps, iteration = [], km.lloyd_iteration
    monkeypatch.setattr(km, "lloyd_iteration", lambda p, z, runs: steps.append(len(runs)) or iteration(p, z, runs))
    centres = clustering.fit_multistart(points, 4, 300, 1, z_cols=["a", "b"], mask=np.ones(2))
    assert max(steps) < 100
    near = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose(centres, [x[near == j].mean(axis=0) for j in range(4)])


def test_rows_set_aside_change_no_result(spark, monkeypatch):
    _, points = made_up_points(spark, 3000)
    results, looked_at, undecided = [], [], km.undecided
    monkeypatch.setattr(km, "undecided", lambda *args: looked_at.append(undecided(*args)) or looked_at[-1])
    for little in (0.0, km.LITTLE):
        monkeypatch.setattr(km, "LITTLE", little)
        runs = km.random_starts(km.candidate_pool(points, ["a", "b"], 1), 4, 3, 1)
        km.converge(points, ["a", "b"], runs)
        results.append(runs)
    assert min(rows.count() for rows in looked_at) < 1500
    for plain, quick in zip(*results):
        assert np.allclose(plain.centres, quick.centres) and np.array_equal(plain.sizes, quick.sizes)
        assert np.isclose(plain.wss, quick.wss)


def test_a_later_fit_leaves_earlier_results_readable(spark):
    data_dir = scale_dir("sf0.001")
    centres = clustering.segment_centres(spark, data_dir)
    clustering.segment_wss(spark, data_dir)
    assert centres.count() > 0
