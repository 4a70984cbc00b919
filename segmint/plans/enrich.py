"""The enriched ledger: current ledger + a run's segment labels + category groups.

Every segment report starts from this table.  The labels grow with the
customer base, so they are joined with a shuffle join; the category lookup is
broadcast after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.columns import activity_status, average_ticket
from segmint.sources import tables
from segmint.sources.ledger import current_ledger
from segmint.sources.runs import published_run
from segmint.sources.workspace import new_version

MAX_LOOKUP_ROWS = 1_000_000

ENRICHED_COLUMNS = [
    "customer_id",
    "segment",
    "period",
    "category_group",
    "avg_ticket",
    "status",
    "joined_on",
    "channel",
    "city",
    "volume",
    "txn_count",
    "net_mdr",
    "rent",
    "prepay_revenue",
    "total_revenue",
    "prepay_cost",
    "equipment_cost",
    "commission_cost",
    "transaction_cost",
    "other_cost",
    "total_cost",
    "margin",
]


def latest_runs(assignments: DataFrame, count: int = 1) -> list[int]:
    """Run ids ordered by latest ``assigned_at`` (newest first), ties by greater run id."""
    rows = (
        assignments.groupBy("run_id")
        .agg(F.max("assigned_at").alias("at"))
        .orderBy(F.desc("at"), F.desc("run_id"))
        .limit(count)
        .collect()
    )
    return [r["run_id"] for r in rows]


def run_labels(assignments: DataFrame, run_id: int) -> DataFrame:
    """(customer_id, segment) of one run; repeated label rows count once."""
    return (
        assignments.where(F.col("run_id") == F.lit(run_id))
        .select("customer_id", F.col("segment").cast("int"))
        .distinct()
    )


def latest_delivered_run(spark: SparkSession, data_dir: str) -> int:
    runs = latest_runs(tables.segment_assignments(spark, data_dir), 1)
    if not runs:
        raise ValueError("segment_assignments holds no run")
    return runs[0]


def labels_for(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """(customer_id, segment) of a run that was delivered or published by a job; default the latest delivered one."""
    if run_id is None:
        run_id = latest_delivered_run(spark, data_dir)
    published = published_run(spark, data_dir, run_id)
    return run_labels(tables.segment_assignments(spark, data_dir) if published is None else published, run_id)


def category_lookup(categories: DataFrame) -> DataFrame:
    """(category_code, category_group), broadcast when its size is within bounds."""
    lookup = categories.select("category_code", "category_group")
    if lookup.count() <= MAX_LOOKUP_ROWS:
        return F.broadcast(lookup)
    return lookup


def enrich(ledger: DataFrame, labels: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner-join labels and category groups, add ticket and status, drop the code.

    Rows with a NULL or unknown category code, or a customer without a label,
    are dropped (inner joins; NULL keys never match).
    """
    e = ledger.join(labels, "customer_id", "inner").join(
        category_lookup(categories), "category_code", "inner"
    )
    e = e.withColumn("avg_ticket", average_ticket("volume", "txn_count")).withColumn(
        "status", activity_status("txn_count")
    )
    return e.select(*ENRICHED_COLUMNS)


def enriched_ledger(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """The enriched ledger as a lazy plan (no write)."""
    ledger = current_ledger(tables.merchant_months(spark, data_dir))
    return enrich(ledger, labels_for(spark, data_dir, run_id), tables.category_groups(spark, data_dir))


def enrich_ledger(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Build the enriched ledger and publish it partitioned by period; return the table."""
    e = enriched_ledger(spark, data_dir, run_id)
    return new_version(e, data_dir, "enriched_ledger", ["period"]).select(*ENRICHED_COLUMNS)
