"""Published report tables equal the standalone reports, and versions replace each other whole."""

import math

import pytest

from segmint.plans import publish, reports
from segmint.plans.enrich import latest_runs
from segmint.sources import tables
from segmint.sources.workspace import table_location

from .conftest import scale_dir

SAME_AS_JOB = {
    "segment_sizes": reports.segment_sizes,
    "monthly_churn": reports.monthly_churn,
    "mean_lifetime": reports.mean_lifetime,
    "segment_financial_shares": reports.segment_financial_shares,
    "category_mix": reports.category_mix,
    "churn_by_ticket_band": reports.churn_by_ticket_band,
    "ticket_profile_by_segment": reports.ticket_profile_by_segment,
}


def _rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def published(spark):
    data_dir = scale_dir("sf0.001")
    manifest = publish.report_tables_publish(spark, data_dir)
    run_id = latest_runs(tables.segment_assignments(spark, data_dir), 1)[0]
    root = table_location(spark, data_dir, f"reports/run_id={run_id}")
    return data_dir, root, {r["report"]: r for r in manifest.collect()}


def test_every_report_is_published(published):
    _, _, manifest = published
    assert set(SAME_AS_JOB) <= set(manifest)
    assert "status_transitions" in manifest


@pytest.mark.parametrize("name", sorted(SAME_AS_JOB))
def test_published_table_equals_job(spark, published, name):
    data_dir, root, manifest = published
    table = publish.read_published_report(spark, root, name)
    job = SAME_AS_JOB[name](spark, data_dir)
    assert table.columns == job.columns
    assert table.count() == manifest[name]["rows"]
    assert _rows(table) == _rows(job)


def test_newer_version_wins(spark, published):
    data_dir, root, _ = published
    before = publish.published_version(spark, root)
    publish.report_tables_publish(spark, data_dir)
    after = publish.published_version(spark, root)
    assert after is not None and after != before and after > before
