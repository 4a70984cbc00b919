"""What next month holds for each customer, learned from the months before.

A customer's history is summed up by a few small whole numbers.  Customers with
the same numbers are alike to the model, so it is fitted on counts per
combination: one pass over the ledger, whatever its size, and the same fit
however the rows are spread.  Months after the one that is looked at never enter.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.functions.columns import activity_status
from segmint.operators.churn import with_next_month
from segmint.schema import ACTIVE, INACTIVE
from segmint.sources import tables
from segmint.sources.ledger import current_ledger
from segmint.sources.workspace import written_copy

#: Whole numbers that describe a customer's months up to the one looked at.
HISTORY = ["rows", "pauses", "since_pause", "trend"]
#: What the model weighs, from those numbers.
SIGNALS = {
    "pause_share": lambda: (F.col("pauses") + 0.5) / (F.col("rows") + 1.0),
    "pause_odds": lambda: F.log((F.col("pauses") + 0.5) / (F.col("rows") - F.col("pauses") + 0.5)),
    "recent_pause": lambda: F.when(F.col("since_pause") > 0, 1.0 / F.col("since_pause")).otherwise(0.0),
    "short_history": lambda: 1.0 / F.col("rows"),
    "trend": lambda: F.col("trend").cast("double"),
}


def with_history(ledger: DataFrame) -> DataFrame:
    """Each customer-month with its status, next month's status and what the months up to it tell.

    ``rows`` and ``pauses`` count all months and inactive ones; ``since_pause``
    is the number of months since the last inactive one, 0 if there was none;
    ``trend`` compares the transactions with the customer's mean so far, in
    halvings and doublings from -3 to 3.
    """
    months = ledger.select("customer_id", "period", "txn_count", activity_status("txn_count").alias("status"))
    upto = Window.partitionBy("customer_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    paused = F.col("status") == INACTIVE
    last_pause = F.max(F.when(paused, F.col("period"))).over(upto)
    usual = F.avg(F.greatest("txn_count", F.lit(0))).over(upto)
    doublings = F.log2((F.greatest("txn_count", F.lit(0)) + 1) / (usual + 1))
    return with_next_month(months).select(
        "customer_id",
        "period",
        "status",
        "next_status",
        F.count(F.lit(1)).over(upto).alias("rows"),
        F.count_if(paused).over(upto).alias("pauses"),
        F.coalesce(F.months_between("period", last_pause).cast("int"), F.lit(0)).alias("since_pause"),
        F.coalesce(F.greatest(F.lit(-3), F.least(F.lit(3), F.round(doublings))).cast("int"), F.lit(0)).alias("trend"),
    )


def fitted_risk(outcomes: DataFrame) -> Column | None:
    """Probability that a customer turns inactive, as an expression of :data:`HISTORY`.

    ``outcomes`` counts ``customers`` per history and ``churned``.  Without any
    outcome there is no estimate; when all outcomes are the same, or all
    histories, the estimate is their share.
    """
    total = outcomes.agg(F.sum("customers").alias("all"), F.sum(F.when(F.col("churned"), F.col("customers")).otherwise(0)).alias("churned")).first()
    if not total["all"]:
        return None
    if total["churned"] in (0, total["all"]):
        return F.lit(total["churned"] / total["all"])
    named = outcomes.select("customers", F.col("churned").cast("double").alias("label"), *(make().alias(name) for name, make in SIGNALS.items()))
    rows = VectorAssembler(inputCols=list(SIGNALS), outputCol="features").transform(named)
    # Few rows in a fixed order, so the fit depends on the counts alone.
    rows = rows.orderBy("label", *SIGNALS).coalesce(1)
    model = LogisticRegression(weightCol="customers", regParam=1e-6, maxIter=200, tol=1e-10).fit(rows)
    score = F.lit(float(model.intercept))
    for make, weight in zip(SIGNALS.values(), model.coefficients):
        score = score + F.lit(float(weight)) * make()
    return 1 / (1 + F.exp(-score))


def churn_risks(ledger: DataFrame, months: int = 2) -> DataFrame:
    """The risk of every active customer to be inactive next month, for the last ``months`` of the ledger.

    ``churned`` tells whether it came true: false also when the customer has no
    row or no status next month, null for the ledger's last month.  The risks of a
    month come from a model fitted on outcomes that were known by then.
    """
    history = written_copy(with_history(ledger).where(F.col("status") == ACTIVE).drop("status"))
    periods = [row["period"] for row in ledger.select("period").distinct().orderBy(F.desc("period")).collect()]
    churned = F.coalesce(F.col("next_status") == INACTIVE, F.lit(False))
    counts = written_copy(history.groupBy("period", *HISTORY, churned.alias("churned")).agg(F.count("*").alias("customers")))
    found = None
    for period in periods[:months]:
        known = counts.where(F.add_months("period", 1) <= F.lit(period))
        risk = fitted_risk(known.groupBy(*HISTORY, "churned").agg(F.sum("customers").alias("customers")))
        rows = history.where(F.col("period") == F.lit(period)).select(
            "customer_id",
            "period",
            (F.lit(None) if risk is None else risk).cast("double").alias("risk"),
            F.when(F.col("period") < F.lit(periods[0]), churned).alias("churned"),
        )
        found = rows if found is None else found.union(rows)
    return history.select("customer_id", "period", F.lit(0.0).alias("risk"), churned.alias("churned")).limit(0) if found is None else found


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active customer's risk of turning inactive, for the last month and, to check it, the one before."""
    return churn_risks(current_ledger(tables.merchant_months(spark, data_dir)))
