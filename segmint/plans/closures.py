"""What recorded account closures tell about churn: who left for good, and after how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.functions.columns import half_even_ratio
from segmint.operators.calendar import previous_month_values
from segmint.operators.churn import with_next_month
from segmint.plans.enrich import enriched_ledger
from segmint.schema import ACTIVE, INACTIVE
from segmint.sources import tables
from segmint.sources.workspace import written_copy


def churn_outcomes(e: DataFrame, closures: DataFrame) -> DataFrame:
    """Per segment and month, what became of the customers that were active the month before.

    Of the ``churned`` ones, ``returned`` were active again later.  Of the whole
    base, ``closed`` and ``unresolved`` were never active again, with and without a
    recorded closure.
    """
    months = with_next_month(e.select("customer_id", "segment", "period", "status"))
    active = F.col("status") == ACTIVE
    last_active = F.max(F.when(active, F.col("period"))).over(Window.partitionBy("customer_id"))
    known = closures.select("customer_id", F.lit(True).alias("has_closure"))
    base = months.withColumn("last_active", last_active).join(known, "customer_id", "left")
    churned = active & (F.col("next_status") == INACTIVE)
    gone = active & (F.col("period") == F.col("last_active"))
    counts = {
        "active_base": active,
        "churned": churned,
        "returned": churned & (F.col("last_active") > F.col("next_period")),
        "closed": gone & F.col("has_closure").isNotNull(),
        "unresolved": gone & F.col("has_closure").isNull(),
    }
    per_month = base.groupBy("segment", "period").agg(*(F.count_if(test).alias(name) for name, test in counts.items()))
    return (
        previous_month_values(per_month, ["segment"], counts)
        .na.fill(0, list(counts))
        .withColumn("closed_pct", half_even_ratio("closed", "active_base", 2, factor=100))
    )


def closure_churn(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Churn per segment and month, split into customers who came back, closed their account or went without notice."""
    return churn_outcomes(enriched_ledger(spark, data_dir, run_id), tables.account_closures(spark, data_dir))


def _month_number(date) -> F.Column:
    return F.year(date) * 12 + F.month(date)


def survival(e: DataFrame, closures: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per segment of the share of customers still under contract, by months since sign-up.

    A customer counts from its age at its first month in ``e`` on, so those who
    signed up long before the ledger starts don't stand for ages that nobody
    watched.  It counts until its account is closed, or until the last month of
    ``e``.  Customers without a sign-up date are left out.
    """
    lives = written_copy(
        e.groupBy("customer_id", "segment").agg(
            _month_number(F.min("joined_on")).alias("joined"),
            _month_number(F.min("period")).alias("first"),
            _month_number(F.max("period")).alias("last"),
        )
    )
    end = lives.agg(F.max("last")).first()[0]
    closing = closures.select("customer_id", _month_number("closed_on").alias("left")).where(F.col("left") <= F.lit(end))
    spans = (
        lives.dropna(subset=["joined"])
        .join(closing, "customer_id", "left")
        .select(
            "segment",
            F.greatest(F.col("first") - F.col("joined"), F.lit(0)).alias("start"),
            (F.coalesce("left", F.lit(end)) - F.col("joined")).alias("end"),
            F.col("left").isNotNull().alias("is_closed"),
        )
        .where(F.col("start") <= F.col("end"))
    )
    # Ages are few, so customers with the same span are counted before the span is unrolled.
    alike = spans.groupBy("segment", "start", "end", "is_closed").agg(F.count(F.lit(1)).alias("n"))
    ages = alike.withColumn("age_months", F.explode(F.sequence("start", "end")))
    closes_now = F.col("is_closed") & (F.col("age_months") == F.col("end"))
    table = ages.groupBy("segment", "age_months").agg(
        F.sum("n").alias("at_risk"), F.sum(F.when(closes_now, F.col("n")).otherwise(0)).alias("closed")
    )
    upto = Window.partitionBy("segment").orderBy("age_months").rowsBetween(Window.unboundedPreceding, 0)
    return table.withColumn("survival", F.product(1 - F.col("closed") / F.col("at_risk")).over(upto))


def customer_survival(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Share of each segment's customers still under contract at each month since sign-up."""
    return survival(enriched_ledger(spark, data_dir, run_id), tables.account_closures(spark, data_dir))
