"""The segmentation jobs themselves, against NumPy on the whole feature table."""

import numpy as np
import pytest

from segmint.plans import clustering, enrich, ledger_jobs, publish
from segmint.plans.features import features_table
from segmint.schema import Z_COLUMNS
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def study(spark):
    """Folder, features by customer and the latest run's labels."""
    data = scale_dir("sf0.001")
    features = {r["customer_id"]: np.array([r[c] for c in Z_COLUMNS]) for r in features_table(spark, data).collect()}
    labels = {r["customer_id"]: r["segment"] for r in enrich.labels_for(spark, data).collect()}
    return data, features, labels


def centres_by_hand(features, labels):
    members = {s: [features[c] for c, own in labels.items() if own == s and c in features] for s in set(labels.values())}
    return {s: np.mean(rows, axis=0) for s, rows in members.items() if rows}


def test_assign_segments(spark, study):
    data, features, labels = study
    centres = centres_by_hand(features, labels)
    rows = clustering.assign_segments(spark, data).collect()
    assert sorted(r["customer_id"] for r in rows) == sorted(features)
    for r in rows:
        away = {s: np.linalg.norm(features[r["customer_id"]] - centre) for s, centre in centres.items()}
        assert r["distance"] == pytest.approx(min(away.values())) == pytest.approx(away[r["segment"]])
        before = labels.get(r["customer_id"])
        assert r["changed"] == (None if before is None else before != r["segment"])


def test_projection_and_map(spark, study):
    data, features, labels = study
    ids = sorted(features)
    x = np.array([features[c] for c in ids])
    values, axes = np.linalg.eigh(np.cov(x.T))
    rows = {r["customer_id"]: r for r in clustering.pca_projection(spark, data).collect()}
    for name, part, axis in (("pc1", "var1_pct", -1), ("pc2", "var2_pct", -2)):
        found, wanted = np.array([rows[c][name] for c in ids]), (x - x.mean(axis=0)) @ axes[:, axis]
        assert np.allclose(found, wanted, atol=1e-6) or np.allclose(found, -wanted, atol=1e-6)
        assert rows[ids[0]][part] == pytest.approx(100 * values[axis] / values.sum())
    for r in clustering.segment_map(spark, data).collect():
        members = [rows[c] for c, s in labels.items() if s == r["segment"] and c in rows]
        assert r["customers"] == len(members)
        assert (r["x"], r["y"]) == pytest.approx((np.mean([m["pc1"] for m in members]), np.mean([m["pc2"] for m in members])))


def test_fitted_run_is_published_and_stable(spark, study):
    data, features, _ = study
    labels = {r["customer_id"]: r["segment"] for r in clustering.kmeans_segment_run(spark, data, starts=20).collect()}
    sizes = [list(labels.values()).count(s) for s in range(1, 6)]
    assert labels.keys() == features.keys() and sizes == sorted(sizes, reverse=True) and min(sizes) > 0 and sum(sizes) == len(labels)
    centres = centres_by_hand(features, labels)
    for customer, own in labels.items():
        away = {s: np.linalg.norm(features[customer] - centre) for s, centre in centres.items()}
        assert away[own] <= min(away.values()) + 1e-9
    curve = {r["k"]: r["wss"] for r in clustering.wss_curve(spark, data, k_max=5).collect()}
    wss = sum(np.sum((features[c] - centres[s]) ** 2) for c, s in labels.items())
    assert curve[1] == pytest.approx((len(features) - 1) * len(Z_COLUMNS)) and wss <= 1.02 * curve[5]
    assert [curve[k] for k in range(1, 6)] == sorted(curve.values(), reverse=True)


@pytest.mark.parametrize("job", [enrich.enrich_ledger, ledger_jobs.ledger_ingest])
def test_a_later_call_leaves_earlier_results_readable(spark, study, job):
    first = job(spark, study[0])
    again = job(spark, study[0])
    assert first.exceptAll(again).count() == 0 and first.count() == again.count() > 0


def test_whole_study(spark, study):
    data, features, _ = study
    manifest = {r["report"]: r for r in publish.segmentation_study(spark, data, starts=5, exclude=()).collect()}
    labels = {r["customer_id"]: r["segment"] for r in spark.read.parquet(manifest["segment_labels"]["path"]).collect()}
    assert labels.keys() == features.keys() and set(labels.values()) == {1, 2, 3, 4, 5}
    shares = spark.read.parquet(manifest["segment_financial_shares"]["path"]).groupBy("metric").sum("pct").collect()
    assert len(shares) == 3 and all(r[1] == pytest.approx(100) for r in shares)
