"""Segment reports over the enriched ledger.

Every job takes ``(spark, data_dir)`` plus two parameters: ``run_id``
(default: the run with the latest ``assigned_at``) and ``exclude`` (segments
hidden from the output, default 3 and 4, the two small segments of the
standard five-segment run).  Exclusion always happens after every total and denominator is
computed, so hiding a segment never changes the others' numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.functions.columns import city_key, not_in
from segmint.operators import churn as churn_ops
from segmint.operators import financials as fin
from segmint.operators.mix import attribute_mix, top_values
from segmint.operators.quantiles import six_number_summary
from segmint.plans.enrich import enriched_ledger
from segmint.schema import ACTIVE
from segmint.sources.workspace import written_copy

DEFAULT_EXCLUDE = (3, 4)


def _e(spark, data_dir, run_id):
    return enriched_ledger(spark, data_dir, run_id)


# ---------------------------------------------------------------- operators on E


def segment_sizes_of(e: DataFrame) -> DataFrame:
    """Distinct customers per segment; no segment is hidden."""
    return e.groupBy("segment").agg(F.count_distinct("customer_id").alias("customers"))


def monthly_active_customers_of(e: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    return (
        e.groupBy("segment", "period")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("status") == ACTIVE).alias("active"),
            F.count_if(F.col("status") == "Inativo").alias("inactive"),
            F.count_if(F.col("status").isNull()).alias("unknown"),
        )
        .where(not_in("segment", exclude))
    )


def monthly_profit_per_active_of(e: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    return fin.profit_per_active(e, ACTIVE).where(not_in("segment", exclude)).select(
        "segment", "period", "active", "profit", "avg_profit"
    )


def mean_profit_per_active_of(e: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    monthly = fin.profit_per_active(e, ACTIVE)
    return (
        monthly.groupBy("segment")
        .agg(fin.strict_mean("avg_profit").alias("avg_profit"))
        .where(not_in("segment", exclude))
    )


def mean_lifetime_of(e: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    return churn_ops.mean_lifetime(churn_ops.churn_by(e, ["segment"]), exclude)


def customer_value_of(e: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    life = mean_lifetime_of(e, ())
    profit = mean_profit_per_active_of(e, ())
    return (
        life.join(profit, "segment", "inner")
        .withColumn("value", F.col("avg_profit") * F.col("lifetime_months"))
        .where(not_in("segment", exclude))
        .select("segment", "lifetime_months", "avg_profit", "value")
    )


def profitability_summary_of(e: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    sizes = segment_sizes_of(e)
    shares = (
        fin.segment_financial_shares(e, ())
        .groupBy("segment")
        .agg(
            F.max(F.when(F.col("metric") == "total_revenue", F.col("pct"))).alias("revenue_pct"),
            F.max(F.when(F.col("metric") == "margin", F.col("pct"))).alias("margin_pct"),
        )
    )
    churn = (
        churn_ops.churn_by(e, ["segment"])
        .groupBy("segment")
        .agg(F.avg("churn_pct").alias("mean_churn_pct"))
    )
    profit = mean_profit_per_active_of(e, ())
    return (
        sizes.join(shares, "segment", "left")
        .join(churn, "segment", "left")
        .join(profit, "segment", "left")
        .where(not_in("segment", exclude))
        .select("segment", "customers", "revenue_pct", "margin_pct", "mean_churn_pct", "avg_profit")
    )


def cohort_churn_of(e: DataFrame) -> DataFrame:
    """Churn per sign-up cohort (month of the customer's earliest sign-up date)."""
    w = Window.partitionBy("customer_id")
    with_cohort = e.withColumn("cohort", F.trunc(F.min("joined_on").over(w), "month"))
    return churn_ops.churn_by(with_cohort, ["cohort"])


def channel_churn_of(e: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    return churn_ops.churn_by(e, ["segment", "channel"]).where(not_in("segment", exclude))


def reactivations_of(e: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    return churn_ops.reactivations_by(e, ["segment"]).where(not_in("segment", exclude))


def ticket_profile_of(e: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    rows = e.where((F.col("status") == ACTIVE) & F.col("avg_ticket").isNotNull())
    s = six_number_summary(rows, ["segment", "period"], "avg_ticket")
    return s.where(not_in("segment", exclude)).select(
        "segment",
        "period",
        F.col("n").cast("bigint").alias("row_count"),
        "min",
        "q1",
        "median",
        "mean",
        "q3",
        "max",
    )


def ticket_band_churn_of(e: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Churn per segment and ticket band of the earlier month.

    A customer active in month t-1 with an average ticket falls in band 1..4
    by the exact quartiles of the tickets of that segment's active customers
    in t-1: band 1 up to q1, 2 up to the median, 3 up to q3, 4 above (upper
    bounds inclusive).  Active rows without a ticket (missing volume) and
    inactive rows fall in no band.  Every (segment, band) gets every month
    after the first; excluded segments are hidden after counting.
    """
    # Both the quartiles and the transitions read this narrow table, so the
    # resolved ledger is computed once.
    slim = written_copy(e.select("customer_id", "segment", "period", "status", "avg_ticket"))
    has_ticket = (F.col("status") == ACTIVE) & F.col("avg_ticket").isNotNull()
    quartiles = six_number_summary(
        slim.where(has_ticket), ["segment", "period"], "avg_ticket", write_input=False
    ).select("segment", "period", "q1", "median", "q3")
    t = F.col("avg_ticket")
    band = F.when(
        has_ticket,
        F.when(t <= F.col("q1"), 1).when(t <= F.col("median"), 2).when(t <= F.col("q3"), 3).otherwise(4),
    )
    banded = slim.join(quartiles, ["segment", "period"], "left").withColumn("band", band)
    return (
        churn_ops.churn_by(banded, ["segment", "band"])
        .where(F.col("band").isNotNull() & not_in("segment", exclude))
        .select("segment", "band", "period", "active_base", "churned", "churn_pct")
    )


def city_mix_of(e: DataFrame, exclude=DEFAULT_EXCLUDE, min_pct: float = 1.0) -> DataFrame:
    # Reduce to distinct (customer, segment, raw city) first, so the Unicode
    # normalisation runs once per customer and spelling, not once per month.
    raw = e.select("customer_id", "segment", "city").distinct()
    keyed = raw.select("customer_id", "segment", city_key("city").alias("city_key"))
    mixed = attribute_mix(keyed, "city_key", exclude, min_pct)
    return mixed.select("segment", "city_key", "customers", "segment_total", "pct")


# ---------------------------------------------------------------- jobs (spark, data_dir)


def segment_sizes(spark: SparkSession, data_dir: str, run_id=None) -> DataFrame:
    """Number of distinct customers in each segment of the enriched ledger."""
    return segment_sizes_of(_e(spark, data_dir, run_id))


def monthly_financials(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Total revenue, total cost and margin per segment and month, long form."""
    return fin.monthly_financials(_e(spark, data_dir, run_id), exclude)


def monthly_financial_shares(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Each segment-month metric total as a fraction of the metric's grand total."""
    return fin.monthly_financial_shares(_e(spark, data_dir, run_id), exclude)


def segment_financial_shares(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Each segment's percentage of total revenue, cost and margin."""
    return fin.segment_financial_shares(_e(spark, data_dir, run_id), exclude)


def segment_category_financials(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Revenue, cost and margin per segment and category group, with % of the segment."""
    return fin.segment_category_financials(_e(spark, data_dir, run_id), exclude)


def financials_rollup(spark, data_dir, run_id=None) -> DataFrame:
    """Segment x month totals with per-segment, per-month and grand subtotals."""
    return fin.financials_rollup(_e(spark, data_dir, run_id))


def monthly_churn(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Share of last month's active customers whose row this month says inactive."""
    return churn_ops.monthly_churn(_e(spark, data_dir, run_id), exclude)


def mean_lifetime(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Mean over months of round(active_base / churned, 2), months without churn skipped."""
    return mean_lifetime_of(_e(spark, data_dir, run_id), exclude)


def monthly_profit_per_active(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Margin of active rows over their count, per segment and month."""
    return monthly_profit_per_active_of(_e(spark, data_dir, run_id), exclude)


def mean_profit_per_active(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Unweighted mean over months of the monthly margin per active customer."""
    return mean_profit_per_active_of(_e(spark, data_dir, run_id), exclude)


def _written_slice(spark, data_dir, run_id, columns) -> DataFrame:
    """The enriched ledger's ``columns`` written once, for jobs that aggregate it several ways."""
    return written_copy(_e(spark, data_dir, run_id).select(*columns))


def customer_value_by_segment(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Mean profit per active customer times mean lifetime, per segment."""
    e = _written_slice(spark, data_dir, run_id, ["customer_id", "segment", "period", "status", "margin"])
    return customer_value_of(e, exclude)


def segment_profitability_summary(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Size, revenue and margin share, mean churn and profit per active customer."""
    columns = ["customer_id", "segment", "period", "status", "total_revenue", "total_cost", "margin"]
    return profitability_summary_of(_written_slice(spark, data_dir, run_id, columns), exclude)


def category_mix(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE, min_pct=5.0):
    """Category groups holding at least ``min_pct`` percent of a segment's customers."""
    return attribute_mix(_e(spark, data_dir, run_id), "category_group", exclude, min_pct)


def approx_category_mix(
    spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE, min_pct=5.0, lg_config_k=16
):
    """category_mix from HLL sketch distinct counts, for fast refreshes."""
    mixed = attribute_mix(
        _e(spark, data_dir, run_id), "category_group", exclude, min_pct, sketch_lg_k=lg_config_k
    )
    return mixed.select("segment", "category_group", "customers", "segment_total", "pct")


def channel_mix(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Every sales channel's percentage of a segment's customers (NULL is a channel)."""
    return attribute_mix(_e(spark, data_dir, run_id), "channel", exclude, None, nulls_first=True)


def city_mix(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE, min_pct=1.0):
    """Cities (case- and spacing-insensitive) holding at least ``min_pct`` % of a segment."""
    return city_mix_of(_e(spark, data_dir, run_id), exclude, min_pct)


def top_categories_per_segment(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE, n=3):
    """The ``n`` category groups with the most customers in each segment."""
    return top_values(_e(spark, data_dir, run_id), "category_group", n, exclude)


def status_transitions(spark, data_dir, run_id=None) -> DataFrame:
    """Each customer-month's status paired with the next calendar month's status."""
    return churn_ops.status_transitions(_e(spark, data_dir, run_id))


def status_by_month(spark, data_dir, run_id=None) -> DataFrame:
    """Each customer's status month by month, one column per month (the wide form)."""
    return churn_ops.status_by_month(_e(spark, data_dir, run_id))


def monthly_active_customers(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Active, inactive and undetermined customers per segment and month."""
    return monthly_active_customers_of(_e(spark, data_dir, run_id), exclude)


def reactivations(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Customers inactive last month and active this month, per segment and month."""
    return reactivations_of(_e(spark, data_dir, run_id), exclude)


def channel_churn(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Monthly churn per segment and the channel of the customer's previous-month row."""
    return channel_churn_of(_e(spark, data_dir, run_id), exclude)


def churn_by_ticket_band(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Monthly churn per segment and quartile band of the previous month's average ticket."""
    return ticket_band_churn_of(_e(spark, data_dir, run_id), exclude)


def cohort_churn(spark, data_dir, run_id=None):
    """Monthly churn per sign-up cohort (calendar month of the earliest sign-up date)."""
    return cohort_churn_of(_e(spark, data_dir, run_id))


def ticket_profile_by_segment(spark, data_dir, run_id=None, exclude=DEFAULT_EXCLUDE):
    """Quartiles, mean and extremes of active rows' average ticket per segment and month."""
    return ticket_profile_of(_e(spark, data_dir, run_id), exclude)


def approx_segment_sizes(spark, data_dir, run_id=None, lg_config_k: int = 16):
    """Distinct customers per segment and month, and over all months, from HLL sketches.

    One rollup over (segment, period) builds both levels in a single pass:
    sketches are mergeable, so partial aggregation combines them across
    partitions, months and deliveries without counting any customer twice.
    The all-months row has a NULL period.
    """
    e = _e(spark, data_dir, run_id)
    sketches = e.rollup("segment", "period").agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"),
        F.grouping_id().alias("_level"),
    )
    # Level 0: segment and month; level 1: segment over all months; 3: grand total.
    return sketches.where(F.col("_level") < 3).select(
        "segment", "period", F.hll_sketch_estimate("sketch").cast("bigint").alias("customers")
    )
