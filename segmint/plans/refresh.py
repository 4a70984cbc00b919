"""Bring kept results up to date after new deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from segmint.sources import tables
from segmint.sources.ledger import current_ledger, with_trimmed_ids
from segmint.sources.monthly import MonthlyTable
from segmint.sources.workspace import table_location


def kept_ledger(spark: SparkSession, data_dir: str) -> MonthlyTable:
    """The current ledger of a folder of deliveries, as :func:`ledger_refresh` keeps it."""
    return MonthlyTable(spark, table_location(spark, data_dir, "ledger_by_month"), LEDGER_SCHEMA)


def restate_touched_months(table: MonthlyTable, deliveries: DataFrame, since: dt.datetime | None) -> None:
    """Merge the rows loaded after ``since`` into the table; only months with such rows are read and written.

    The table holds the winning version of every customer-month, and the winner
    among it and the new rows is the winner among all versions.  Without new
    rows the table stays as it is.
    """
    new = deliveries if since is None else deliveries.where(F.col("loaded_at") > F.lit(since))
    touched = [row["period"] for row in new.select("period").distinct().collect()]  # one row per month
    if not touched:
        return
    merged = current_ledger(table.read(touched).unionByName(new.select(*LEDGER_COLUMNS)))
    table.replace_months(merged, new.agg(F.max("loaded_at")).first()[0])


def restatements(deliveries: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """What the rows loaded after ``cutoff`` change in the months that they touch.

    Per month: customers and margin before and after, customers ``added``, and
    customers whose figures now come from another file row (``revised``).
    """
    late = F.col("loaded_at") > F.lit(cutoff)
    touched = deliveries.where(late).select("period").distinct()
    version = F.struct("loaded_at", "source_file", "source_row", "margin")
    winners = (
        with_trimmed_ids(deliveries)
        .join(F.broadcast(touched), "period", "left_semi")  # one row per month
        .groupBy("period", "customer_id")
        .agg(F.max(F.when(~late, version)).alias("old"), F.max(version).alias("new"))
    )
    moved = (F.col("old.source_file") != F.col("new.source_file")) | (F.col("old.source_row") != F.col("new.source_row"))
    return winners.groupBy("period").agg(
        F.count("old").alias("old_customers"),
        F.count("new").alias("new_customers"),
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(moved).alias("revised"),
        F.sum("old.margin").alias("old_margin"),
        F.sum("new.margin").alias("new_margin"),
    )


def ledger_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Bring the kept ledger up to date, restating only the months that new deliveries touch.

    ``cutoff`` is the load time up to which deliveries count as known; by
    default the time of the latest segmentation run, so that the result tells
    what has changed under its labels.  A ledger that is not kept yet is first
    built as of then.  All touched months are switched at once.  A stopped
    refresh leaves the ledger as it was or complete, and running it again completes it.

    Returns one row per restated month; see :func:`restatements`.
    """
    deliveries = tables.merchant_months(spark, data_dir)
    if cutoff is None:
        cutoff = tables.segment_assignments(spark, data_dir).agg(F.max("assigned_at")).first()[0]
    if cutoff is None:
        raise ValueError("without a segmentation run, a refresh needs a cutoff")
    ledger = kept_ledger(spark, data_dir)
    if ledger.manifest() is None:
        known = deliveries.where(F.col("loaded_at") <= F.lit(cutoff))
        ledger.replace_months(current_ledger(known), cutoff)
    since = ledger.manifest().loaded_through
    restate_touched_months(ledger, deliveries, min(since, cutoff) if since else None)
    return restatements(deliveries, cutoff)
