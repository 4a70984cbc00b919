"""Laws the jobs must satisfy on the real tables, including the odd copy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from segmint.operators import kmeans as km
from segmint.plans import reports
from segmint.plans.enrich import enriched_ledger
from segmint.plans.features import feature_frame
from segmint.schema import Z_COLUMNS

from .conftest import scale_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return scale_dir(request.param)


def test_zscores_are_standard(spark, data_dir):
    feats = feature_frame(spark, data_dir)
    stats = feats.agg(*[F.avg(c).alias(f"m_{c}") for c in Z_COLUMNS], *[F.stddev_samp(c).alias(f"s_{c}") for c in Z_COLUMNS]).first()
    for c in Z_COLUMNS:
        assert stats[f"m_{c}"] == pytest.approx(0.0, abs=1e-9)
        assert stats[f"s_{c}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s_{c}"] == pytest.approx(0.0)


def test_wss_at_one_segment(spark, data_dir):
    feats = feature_frame(spark, data_dir).cache()
    n = feats.count()
    runs = km.random_starts(km.candidate_pool(feats, Z_COLUMNS, 1), 1, 1, 1)
    km.run_lloyd(feats, Z_COLUMNS, runs)
    assert runs[0].wss == pytest.approx((n - 1) * len(Z_COLUMNS), rel=1e-9)


def test_active_counts_add_up(spark, data_dir):
    e = enriched_ledger(spark, data_dir)
    for r in reports.monthly_active_customers_of(e, ()).collect():
        assert r["active"] + r["inactive"] + r["unknown"] == r["customers"]


def test_sizes_add_to_distinct_customers(spark, data_dir):
    e = enriched_ledger(spark, data_dir)
    total = sum(r["customers"] for r in reports.segment_sizes_of(e).collect())
    assert total == e.select("customer_id").distinct().count()
