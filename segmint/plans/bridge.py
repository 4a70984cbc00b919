"""Why a segment's profit changes from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.columns import concat_na
from segmint.plans.enrich import enriched_ledger
from segmint.sources.workspace import written_copy


def profit_changes(e: DataFrame) -> DataFrame:
    """Each segment's change in margin per month, split by what its customers did.

    ``transition`` joins a customer's status in the previous month and in this
    one, 'NA' standing for no status or no row.  Missing margins count as 0 and
    are told in ``null_margins``.  Every month of ``e`` but the first has rows.

    Each row counts for its own month and for the next one, so the two months
    of a customer meet in one grouping and the ledger is not joined with itself.
    """
    e = written_copy(e.select("customer_id", "segment", "period", "status", "margin"))
    months = e.select("period").distinct()
    later = F.broadcast(months.where(F.col("period") > months.agg(F.min("period")).first()[0]))  # one row per month

    def side(name: str, period) -> DataFrame:
        values = {"before": F.lit(None), "after": F.lit(None), name: F.struct("status", "margin")}
        kind = e.select(F.struct("status", "margin").alias("s")).schema["s"].dataType
        return e.select("customer_id", "segment", period.alias("period"), *(v.cast(kind).alias(k) for k, v in values.items()))

    both = side("before", F.add_months("period", 1)).union(side("after", F.col("period"))).join(later, "period", "left_semi")
    pairs = both.groupBy("customer_id", "segment", "period").agg(F.first("before", True).alias("before"), F.first("after", True).alias("after"))
    missing = [F.col(side).isNotNull() & F.col(f"{side}.margin").isNull() for side in ("before", "after")]
    totals = pairs.groupBy("segment", "period", concat_na("before.status", "after.status").alias("transition")).agg(
        F.count("*").alias("customers"),
        *(F.coalesce(F.sum(f"{side}.margin"), F.lit(0)).cast("decimal(28,4)").alias(f"margin_{side}") for side in ("before", "after")),
        F.sum(missing[0].cast("long") + missing[1].cast("long")).alias("null_margins"),
    )
    change = (F.col("margin_after") - F.col("margin_before")).cast("decimal(28,4)")
    return totals.select("segment", "period", "transition", "customers", "margin_before", "margin_after", change.alias("margin_change"), "null_margins")


def profit_bridge(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Explain each month's change in profit of a run's segments by their customers' moves."""
    return profit_changes(enriched_ledger(spark, data_dir, run_id))
