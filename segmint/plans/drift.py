"""How a published segmentation ages as the ledger grows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.operators import kmeans as km
from segmint.plans.clustering import _centre_arrays, segment_centres
from segmint.plans.enrich import labels_for
from segmint.schema import MEASURES, TOTAL_COLUMNS, Z_COLUMNS
from segmint.sources import tables
from segmint.sources.ledger import current_ledger
from segmint.sources.workspace import written_copy


def running_totals(ledger: DataFrame, months: list[dt.date]) -> DataFrame:
    """Each customer's totals as of every one of the ledger's ``months`` from its first one on.

    A total is null from the first month on whose value is.  A month without a
    row has the totals of the month before.
    """
    own = Window.partitionBy("customer_id").orderBy("period")
    upto = own.rowsBetween(Window.unboundedPreceding, 0)
    totals = ledger.select(
        "customer_id",
        F.col("period").alias("since"),
        F.lead("period").over(own).alias("until"),
        *(F.when(F.count(F.lit(1)).over(upto) == F.count(m).over(upto), F.sum(m).over(upto)).cast("double").alias(t) for m, t in zip(MEASURES, TOTAL_COLUMNS)),
    )
    valid = F.filter(F.array(*map(F.lit, months)), lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return totals.withColumn("period", F.explode(valid)).drop("since", "until")


def drift_by_month(ledger: DataFrame, months: list[dt.date], labels: DataFrame, ids: list[int], centres) -> DataFrame:
    """Labelled customers per month, and those nearest to another segment's centre with the features as of then.

    ``months`` are all periods of the ledger.
    """
    totals = running_totals(ledger, months)
    totals = written_copy(totals.dropna(subset=TOTAL_COLUMNS).join(labels, "customer_id", "left"))
    moments = totals.groupBy("period").agg(
        *(F.avg(t).alias(f"mean_{t}") for t in TOTAL_COLUMNS), *(F.stddev_samp(t).alias(f"sd_{t}") for t in TOTAL_COLUMNS)
    )
    scaled = totals.where("segment is not null").join(F.broadcast(moments), "period")  # one row per month
    z = [F.coalesce(F.try_divide(F.col(t) - F.col(f"mean_{t}"), F.col(f"sd_{t}")), F.lit(0.0)).alias(c) for t, c in zip(TOTAL_COLUMNS, Z_COLUMNS)]
    moved = km.nearest(Z_COLUMNS, centres, ids)["segment"] != F.col("segment")
    counts = scaled.select("period", "segment", *z).groupBy("period").agg(F.count("*").alias("customers"), F.count_if(moved).alias("drifted"))
    every = ledger.sparkSession.createDataFrame([(month,) for month in months], "period date").join(counts, "period", "left").na.fill(0)
    return every.select("period", "customers", "drifted", F.try_divide(100.0 * F.col("drifted"), F.col("customers")).alias("drift_pct"))


def segment_drift(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Share of a run's customers per month that are nearer to another segment's centre than to their own.

    The centres are those over the whole ledger; each month's features are built
    from the months up to it.  A rising share says that it is time to refit.
    """
    ids, centres = _centre_arrays(segment_centres(spark, data_dir, run_id))
    deliveries = tables.merchant_months(spark, data_dir)
    # Every delivered month has a current version, so the months are known without resolving the ledger.
    months = [row["period"] for row in deliveries.select("period").distinct().orderBy("period").collect()]
    return drift_by_month(current_ledger(deliveries), months, labels_for(spark, data_dir, run_id), ids, centres)
