"""Ledger maintenance and data-quality jobs.

These read the delivered ledger as it arrived - repeats, late files and
corrections included - and either resolve it into the current ledger or
report on the delivery process itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.functions.columns import strict_sum
from segmint.plans.enrich import category_lookup, latest_runs, run_labels
from segmint.schema import LEDGER_COLUMNS, MEASURES
from segmint.sources import tables
from segmint.sources.ledger import current_ledger, validated_rows, with_trimmed_ids
from segmint.sources.sinks import overwrite_partitions, upsert_current_ledger
from segmint.sources.workspace import new_version, table_location

MICROS_PER_DAY = 86_400_000_000


def ledger_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivery into the kept current-ledger table and return it.

    One row per trimmed customer id and period: the version with the latest
    ``loaded_at`` (ties: greater source_file, then greater source_row).  The
    table is upserted, so a replayed delivery changes nothing.
    """
    raw = tables.merchant_months(spark, data_dir)
    path = table_location(spark, data_dir, "ledger_current")
    return upsert_current_ledger(spark, raw, path).select(*LEDGER_COLUMNS)


def ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct delivered file row; publish accepted rows, quarantine the rest.

    Accepted rows go to a table partitioned by period, rejected rows with their
    ``problem`` to a quarantine table.  Both are rewritten whole, so a rerun
    after a stop leaves the same tables.
    """
    checked = validated_rows(tables.merchant_months(spark, data_dir))
    out = new_version(checked, data_dir, "ledger_validated")
    accepted = out.where(F.col("problem").isNull()).select(*LEDGER_COLUMNS)
    accepted.write.mode("overwrite").partitionBy("period").parquet(
        table_location(spark, data_dir, "ledger_accepted")
    )
    out.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(
        table_location(spark, data_dir, "ledger_quarantine")
    )
    return out.select("source_file", "source_row", "customer_id", "period", "loaded_at", "problem")


def latest_period(raw: DataFrame):
    return raw.agg(F.max("period")).first()[0]


def ledger_period_restate(
    spark: SparkSession, data_dir: str, period: dt.date | str | None = None
) -> DataFrame:
    """Rebuild one month of the published ledger, replacing only that month's partition.

    ``period`` defaults to the latest month of the deliveries.  Rows of other
    months are neither read nor rewritten (the filter reaches the Parquet scan).
    """
    raw = tables.merchant_months(spark, data_dir)
    if period is None:
        period = latest_period(raw)
    if isinstance(period, str):
        period = dt.date.fromisoformat(period)
    month = current_ledger(raw.where(F.col("period") == F.lit(period)))
    path = table_location(spark, data_dir, "ledger_published")
    overwrite_partitions(month.select(*LEDGER_COLUMNS), path, ["period"])
    published = spark.read.parquet(path).where(F.col("period") == F.lit(period))
    return published.select(
        "customer_id", "period", "source_file", "source_row", "loaded_at", "margin"
    )


def duplicate_versions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-months delivered more than once: copies, versions and disagreement."""
    raw = with_trimmed_ids(tables.merchant_months(spark, data_dir))
    return (
        raw.groupBy("customer_id", "period")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file", "source_row").alias("versions"),
            F.count_distinct(F.struct(*MEASURES)).alias("_values"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("copies") > 1)
        .select(
            "customer_id",
            "period",
            "copies",
            "versions",
            (F.col("_values") > 1).alias("conflicting"),
            "first_loaded",
            "last_loaded",
        )
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest vs loaded rows per source file: mismatches, missing and unlisted files."""
    w = Window.partitionBy("source_file").orderBy(F.desc("delivered_at"))
    manifest = (
        tables.ledger_deliveries(spark, data_dir)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("source_file", "declared_rows", F.lit(True).alias("_listed"))
    )
    loaded = (
        tables.merchant_months(spark, data_dir)
        .groupBy("source_file")
        .agg(F.count_distinct("source_row").alias("loaded_rows"))
    )
    both = manifest.join(loaded, "source_file", "full_outer")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted_file")
        .when(loaded_rows == 0, "missing_file")
        .when(F.col("declared_rows") != loaded_rows, "count_mismatch")
        .otherwise("ok")
    )
    return both.select(
        "source_file", F.col("declared_rows").cast("bigint"), loaded_rows.alias("loaded_rows"), status.alias("status")
    )


def late_delivery_report(spark: SparkSession, data_dir: str, allowed_days: int = 35) -> DataFrame:
    """Rows loaded more than ``allowed_days`` after the end of their month, per month.

    The delay is counted in whole days from the first instant (UTC) of the
    month after ``period`` to ``loaded_at``; with a watermark of
    ``allowed_days`` a windowed stream would drop exactly the late rows.
    """
    rows = tables.merchant_months(spark, data_dir).dropDuplicates(["source_file", "source_row"])
    month_end = F.unix_date(F.add_months(F.col("period"), 1)).cast("bigint") * F.lit(MICROS_PER_DAY)
    delay = F.floor((F.unix_micros("loaded_at") - month_end) / F.lit(float(MICROS_PER_DAY)))
    return (
        rows.withColumn("delay_days", delay.cast("bigint"))
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("delay_days") > allowed_days).alias("late_rows"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )


def unknown_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-ledger rows the category join loses, per code (NULL is one code)."""
    ledger = current_ledger(tables.merchant_months(spark, data_dir))
    lost = ledger.join(category_lookup(tables.category_groups(spark, data_dir)), "category_code", "left_anti")
    return lost.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("customer_id").alias("customers"),
        strict_sum("margin").alias("margin"),
    )


def run_labels_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published run: repeats, labels of unknown customers, unlabelled customers, numbering."""
    assignments = tables.segment_assignments(spark, data_dir)
    ledger_ids = with_trimmed_ids(tables.merchant_months(spark, data_dir)).select("customer_id").distinct()
    n_ledger = ledger_ids.count()
    per_run = assignments.groupBy("run_id").agg(
        F.max("assigned_at").alias("assigned_at"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("customer_id", "segment").alias("labels"),
        F.count_distinct("segment").cast("int").alias("k"),
        F.min("segment").alias("_lo"),
        F.max("segment").alias("_hi"),
    )
    ids = assignments.select("run_id", "customer_id").distinct()
    # One left join against the distinct ledger ids gives both counts.
    in_ledger = ledger_ids.select("customer_id", F.lit(True).alias("_in_ledger"))
    coverage = ids.join(in_ledger, "customer_id", "left").groupBy("run_id").agg(
        F.count_if(F.col("_in_ledger").isNotNull()).alias("_known"),
        F.count_if(F.col("_in_ledger").isNull()).alias("unknown_customers"),
    )
    out = per_run.join(coverage, "run_id", "left")
    gaps = ~((F.col("_lo") == 1) & (F.col("_hi") == F.col("k")))
    return out.select(
        "run_id",
        "assigned_at",
        "labels",
        (F.col("_rows") - F.col("labels")).alias("repeats"),
        F.coalesce(F.col("unknown_customers"), F.lit(0)).cast("bigint").alias("unknown_customers"),
        (F.lit(n_ledger) - F.coalesce(F.col("_known"), F.lit(0))).cast("bigint").alias("unlabelled_customers"),
        "k",
        gaps.alias("gaps"),
    )


def segment_run_migration(
    spark: SparkSession, data_dir: str, from_run: int | None = None, to_run: int | None = None
) -> DataFrame:
    """Contingency table of customers' segments between two runs, with % of the earlier segment."""
    assignments = tables.segment_assignments(spark, data_dir)
    if from_run is None or to_run is None:
        newest = latest_runs(assignments, 2)
        if len(newest) < 2:
            raise ValueError("two runs are needed to compare segmentations")
        to_run, from_run = newest[0], newest[1]
    a = run_labels(assignments, from_run).withColumnRenamed("segment", "from_segment")
    b = run_labels(assignments, to_run).withColumnRenamed("segment", "to_segment")
    cells = a.join(b, "customer_id").groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )
    w = Window.partitionBy("from_segment")
    return cells.select(
        "from_segment",
        "to_segment",
        "customers",
        (F.lit(100.0) * F.col("customers") / F.sum("customers").over(w)).alias("pct"),
        (F.col("from_segment") == F.col("to_segment")).alias("stayed"),
    )
