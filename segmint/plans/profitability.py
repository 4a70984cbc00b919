"""Where profit comes from: its concentration on few customers, and when new ones pay back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.plans.features import customer_totals
from segmint.sources import tables
from segmint.sources.ledger import current_ledger
from segmint.sources.workspace import written_copy


def ranked_across(rows: DataFrame, *order) -> DataFrame:
    """Add ``rank``, the exact place of each row among all rows in the given order, from 1.

    Spark deals the rows into ranges of the order; a row's place is the number of
    rows in the ranges before its own, plus its place there.  No task sorts more than one range.
    """
    dealt = rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    dealt = written_copy(dealt)  # the ranges must stay as they are for both passes
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("range").agg(F.count("*").alias("size"))  # one row per range
    offsets = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return dealt.withColumn("place", place).join(F.broadcast(offsets), "range").select(*rows.columns, (F.col("offset") + F.col("place")).alias("rank"))


def concentration(totals: DataFrame) -> DataFrame:
    """Margin reached at each percent of customers, from the most profitable one down.

    ``totals`` has customer_id and sum_margin; customers without a margin are left
    out.  Losses count, so the cumulative share can pass 100 before it ends there.
    """
    known = totals.where("sum_margin is not null").select("customer_id", "sum_margin")
    ranked = written_copy(ranked_across(known, F.desc("sum_margin"), F.col("customer_id")))
    n = ranked.count()
    percent = F.call_function("div", F.lit(100) * F.col("rank") + F.lit(n - 1), F.lit(max(n, 1))).cast("int")
    steps = ranked.groupBy(percent.alias("percent")).agg(F.count("*").alias("customers"), F.sum("sum_margin").cast("decimal(38,4)").alias("margin"))
    upto = Window.orderBy("percent").rowsBetween(Window.unboundedPreceding, 0)  # a hundred rows at most
    whole = Window.orderBy("percent").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    reached, total = (F.sum("margin").over(w).cast("decimal(38,4)") for w in (upto, whole))
    steps = steps.select("percent", "customers", "margin", reached.alias("cumulative_margin"), total.alias("total"))
    share = F.try_divide(100.0 * F.col("cumulative_margin").cast("double"), F.col("total").cast("double"))
    return steps.withColumn("cumulative_pct", share).drop("total")


def profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of all profit the best customers bring, at each percent of customers."""
    return concentration(customer_totals(spark, data_dir))


def payback(ledger: DataFrame) -> DataFrame:
    """Share of new customers per sales channel who have earned back their costs by their n-th month.

    New customers first appear after the ledger's first month, in the channel of
    that first row.  They have paid back once their summed margin stood at 0 or
    more, whatever follows.  Customers with an unknown margin are left out.
    Customers count for a month only if the ledger reaches it, so late ones do not lower the share.
    """
    first, last = ledger.agg(F.min("period"), F.max("period")).first()
    own = Window.partitionBy("customer_id").orderBy("period")
    months = ledger.select("customer_id", "period", "channel", "margin", F.sum("margin").over(own).alias("so_far"))
    number = (F.months_between("period", "start") + 1).cast("int")
    months = months.withColumn("start", F.min("period").over(Window.partitionBy("customer_id"))).withColumn("number", number)
    customers = months.groupBy("customer_id", "start").agg(
        F.min_by("channel", "period").alias("channel"),
        F.min(F.when(F.col("so_far") >= 0, F.col("number"))).alias("paid_at"),
        F.count_if(F.col("margin").isNull()).alias("unknown"),
    )
    reach = (F.months_between(F.lit(last), "start") + 1).cast("int")
    new = customers.where((F.col("start") > F.lit(first)) & (F.col("unknown") == 0)).select("channel", "paid_at", reach.alias("reach"))
    # Few different combinations are left, so spreading them over the months stays small.
    alike = new.groupBy("channel", "paid_at", "reach").agg(F.count("*").alias("customers"))
    spread = alike.withColumn("month_number", F.explode(F.sequence(F.lit(1), F.col("reach"))))
    paid = F.when(F.col("paid_at") <= F.col("month_number"), F.col("customers")).otherwise(0)
    counts = spread.groupBy("channel", "month_number").agg(F.sum("customers").alias("observed"), F.sum(paid).alias("paid_back"))
    return counts.withColumn("paid_back_pct", 100.0 * F.col("paid_back") / F.col("observed"))


def acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales channel, how many months new customers take to earn back what they cost."""
    return payback(current_ledger(tables.merchant_months(spark, data_dir)))
