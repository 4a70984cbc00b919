"""Publishing every segment report, and the whole study from ledger to reports.

The enriched ledger is written once and every report is computed from that
table, so nine-plus reports share one scan instead of rebuilding the joins.
Reports of a run are written into a fresh version folder; a marker file
written last publishes the whole set at once, and readers take the newest
marked version, so a reader never sees a half-replaced set.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators import churn as churn_ops
from segmint.operators import financials as fin
from segmint.operators.mix import attribute_mix, top_values
from segmint.plans import reports as rp
from segmint.plans.clustering import fit_multistart, number_by_size, _points
from segmint.plans.enrich import ENRICHED_COLUMNS, enrich, labels_for, latest_runs
from segmint.plans.features import features_table
from segmint.operators import kmeans as km
from segmint.schema import Z_COLUMNS
from segmint.sources import tables
from segmint.sources.ledger import current_ledger
from segmint.sources.workspace import new_version, table_location

MARKER = "_PUBLISHED"


def report_set(e: DataFrame, exclude=rp.DEFAULT_EXCLUDE) -> dict[str, DataFrame]:
    """Every segment report over the enriched ledger ``e``, a written table."""
    return {
        "segment_sizes": rp.segment_sizes_of(e),
        "monthly_financials": fin.monthly_financials(e, exclude),
        "monthly_financial_shares": fin.monthly_financial_shares(e, exclude),
        "segment_financial_shares": fin.segment_financial_shares(e, exclude),
        "segment_category_financials": fin.segment_category_financials(e, exclude),
        "financials_rollup": fin.financials_rollup(e),
        "monthly_churn": churn_ops.monthly_churn(e, exclude),
        "mean_lifetime": rp.mean_lifetime_of(e, exclude),
        "monthly_profit_per_active": rp.monthly_profit_per_active_of(e, exclude),
        "mean_profit_per_active": rp.mean_profit_per_active_of(e, exclude),
        "customer_value_by_segment": rp.customer_value_of(e, exclude),
        "segment_profitability_summary": rp.profitability_summary_of(e, exclude),
        "category_mix": attribute_mix(e, "category_group", exclude, 5.0),
        "channel_mix": attribute_mix(e, "channel", exclude, None, nulls_first=True),
        "city_mix": rp.city_mix_of(e, exclude),
        "top_categories_per_segment": top_values(e, "category_group", 3, exclude),
        "status_transitions": churn_ops.status_transitions(e, write_input=False),
        "monthly_active_customers": rp.monthly_active_customers_of(e, exclude),
        "reactivations": rp.reactivations_of(e, exclude),
        "channel_churn": rp.channel_churn_of(e, exclude),
        "cohort_churn": rp.cohort_churn_of(e),
        "churn_by_ticket_band": rp.ticket_band_churn_of(e, exclude),
        "ticket_profile_by_segment": rp.ticket_profile_of(e, exclude),
    }


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each report as its own table in a new version folder, then mark it published.

    Returns the manifest (report, rows, path) of the published version.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{root.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"
    manifest = []
    for name, df in reports.items():
        path = f"{version}/{name}"
        df.write.mode("overwrite").parquet(path)
        manifest.append((name, spark.read.parquet(path).count(), path))
    marker, fs = _fs(spark, f"{version}/{MARKER}")
    fs.create(marker, True).close()
    schema = T.StructType(
        [
            T.StructField("report", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("path", T.StringType()),
        ]
    )
    return spark.createDataFrame(manifest, schema)


def published_version(spark: SparkSession, root: str) -> str | None:
    """Newest version folder of ``root`` that carries the published marker."""
    base, fs = _fs(spark, root)
    if not fs.exists(base):
        return None
    versions = sorted((s.getPath().toString() for s in fs.listStatus(base) if s.isDirectory()), reverse=True)
    for v in versions:
        marker, _ = _fs(spark, f"{v}/{MARKER}")
        if fs.exists(marker):
            return v
    return None


def read_published_report(spark: SparkSession, root: str, report: str) -> DataFrame:
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published reports under {root}")
    return spark.read.parquet(f"{version}/{report}")


def report_tables_publish(spark: SparkSession, data_dir: str, run_id=None, exclude=rp.DEFAULT_EXCLUDE):
    """Publish every report of one run as its own table; returns the manifest."""
    if run_id is None:
        run_id = latest_runs(tables.segment_assignments(spark, data_dir), 1)[0]
    ledger = current_ledger(tables.merchant_months(spark, data_dir))
    e = enrich(ledger, labels_for(spark, data_dir, run_id), tables.category_groups(spark, data_dir))
    e = new_version(e, data_dir, f"enriched_run={run_id}", ["period"])
    root = table_location(spark, data_dir, f"reports/run_id={run_id}")
    return publish_reports(spark, report_set(e.select(*ENRICHED_COLUMNS), exclude), root)


def segmentation_study(
    spark: SparkSession, data_dir: str, k: int = 5, starts: int = 1000, seed: int = 1234, exclude=rp.DEFAULT_EXCLUDE
):
    """Ledger -> features -> k-means -> enriched ledger -> every report, published as tables."""
    points = _points(features_table(spark, data_dir))
    centres = fit_multistart(points, k, starts, seed)
    labels = number_by_size(km.label(points, Z_COLUMNS, centres, range(k))).select("customer_id", "segment")
    labels = new_version(labels, data_dir, "study_labels")
    ledger = current_ledger(tables.merchant_months(spark, data_dir))
    e = enrich(ledger, labels, tables.category_groups(spark, data_dir))
    e = new_version(e, data_dir, "study_enriched", ["period"])
    reports = {"segment_labels": labels, **report_set(e.select(*ENRICHED_COLUMNS), exclude)}
    return publish_reports(spark, reports, table_location(spark, data_dir, "study_reports"))
