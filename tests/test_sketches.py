"""Sketch-based sizes agree with exact distinct counts within the sketch's error."""

import pytest
from pyspark.sql import functions as F

from segmint.plans import reports
from segmint.plans.enrich import enriched_ledger

from .conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_approx_segment_sizes_near_exact(spark, scale):
    data_dir = scale_dir(scale)
    e = enriched_ledger(spark, data_dir)
    exact = {
        (r["segment"], r["period"]): r["n"]
        for r in e.groupBy("segment", "period").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    exact.update(
        {
            (r["segment"], None): r["n"]
            for r in e.groupBy("segment").agg(F.count_distinct("customer_id").alias("n")).collect()
        }
    )
    got = {(r["segment"], r["period"]): r["customers"] for r in reports.approx_segment_sizes(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.02 * n), key
