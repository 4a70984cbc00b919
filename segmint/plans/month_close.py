"""How final a month's figures are while deliveries still come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.sources import tables
from segmint.sources.ledger import latest_versions, with_trimmed_ids


def close_history(raw: DataFrame) -> DataFrame:
    """Each accounting month as it stood at the end of every calendar month that brought rows for it.

    A customer's row stands until a later delivery replaces it.  So only what each
    delivery month changes is counted, and running sums over these few rows give
    the states; no state is built from the ledger's rows.
    """
    rows = with_trimmed_ids(raw).select("customer_id", "period", "margin", "source_file", "source_row", "loaded_at")
    rows = rows.withColumn("known_month", F.trunc("loaded_at", "month"))
    own = Window.partitionBy("customer_id", "period").orderBy("known_month")
    whole = own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("source_file", "source_row")
    versions = latest_versions(rows, ("customer_id", "period", "known_month")).select(
        "period",
        "known_month",
        "margin",
        place.alias("place"),
        F.lag(place).over(own).alias("place_before"),
        F.lag("margin").over(own).alias("margin_before"),
        F.last(place).over(whole).alias("final_place"),
    )
    new = F.col("place_before").isNull()
    number = lambda test: F.coalesce(test, F.lit(False)).cast("int")
    steps = versions.groupBy("period", "known_month").agg(
        F.count_if(new).alias("customers"),
        F.count_if(new | (F.col("place") != F.col("place_before"))).alias("changed"),
        F.sum(number(F.col("place") == F.col("final_place")) - number(F.col("place_before") == F.col("final_place"))).alias("settled"),
        F.sum(F.col("margin").isNotNull().cast("int") - F.col("margin_before").isNotNull().cast("int")).alias("margins"),
        F.sum(F.coalesce("margin", F.lit(0)) - F.coalesce("margin_before", F.lit(0))).alias("margin"),
    )
    history = Window.partitionBy("period").orderBy("known_month")
    upto = history.rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy("period")
    return steps.select(
        "period",
        "known_month",
        F.sum("customers").over(upto).alias("customers"),
        F.when(F.sum("margins").over(upto) > 0, F.sum("margin").over(upto)).cast("decimal(28,4)").alias("margin"),
        "changed",
        (F.sum("customers").over(every) - F.sum("settled").over(upto)).alias("unsettled"),
    )


def month_close_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and margin of each accounting month after every month of deliveries, and how many rows still change."""
    return close_history(tables.merchant_months(spark, data_dir))
