"""Forecast of each customer's profit next month, learned from the months before.

A few averages of a customer's margins so far describe it.  How they weigh is
found by least squares, separately for customers with one, two, ... months of
history.  The sums that this takes are gathered per month in one pass over the
ledger, so every month's forecast adds up what was known by then, and later
months never enter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.schema import MONEY_TYPE
from segmint.sources import tables
from segmint.sources.ledger import current_ledger
from segmint.sources.workspace import written_copy

#: From this many months of history on, customers share one set of weights.
LONG_HISTORY = 6
#: Margins of this size and below count alike in the fit; above it, a miss counts in proportion to the margin.
SMALL_MARGIN = 20.0

SIGNALS = ["one", "latest", "usual", "when_active", "after_first", "is_active", "latest_if_active", "active_if_active"]


def with_margin_history(ledger: DataFrame) -> DataFrame:
    """Each customer-month with :data:`SIGNALS` over the months up to it, and ``actual``, next month's margin.

    A missing margin counts as the customer's mean so far, or as 0 without one.
    """
    own = Window.partitionBy("customer_id").orderBy("period")
    upto = own.rowsBetween(Window.unboundedPreceding, 0)
    margin, active = F.col("margin").cast("double"), F.coalesce(F.col("txn_count") > 0, F.lit(False))
    first = F.row_number().over(own) == 1
    mean_if = lambda test: F.coalesce(F.avg(F.when(test, margin)).over(upto), F.lit(0.0))
    usual = mean_if(F.lit(True))
    following = F.lead("period").over(own) == F.add_months("period", 1)
    # Whether a month is the first one is itself a window, so it gets a column before it is averaged over.
    history = ledger.select("customer_id", "period", "margin", "txn_count", first.alias("first")).select(
        "customer_id",
        "period",
        F.when(following, F.lead("margin").over(own)).cast(MONEY_TYPE).alias("actual"),
        F.least(F.greatest(F.count("margin").over(upto), F.lit(1)), F.lit(LONG_HISTORY)).cast("int").alias("months"),
        F.lit(1.0).alias("one"),
        F.coalesce(margin, usual).alias("latest"),
        usual.alias("usual"),
        mean_if(active).alias("when_active"),
        mean_if(~F.col("first")).alias("after_first"),
        active.cast("double").alias("is_active"),
    )
    return history.withColumns(
        {"latest_if_active": F.col("is_active") * F.col("latest"), "active_if_active": F.col("is_active") * F.col("when_active")}
    )


def fit_sums(history: DataFrame) -> list:
    """Per month and length of history, the weighted sums of products that least squares needs."""
    weight = 1 / (SMALL_MARGIN + F.abs("latest") + F.abs("usual"))
    columns = [*SIGNALS, "actual"]
    products = [weight * F.col(a) * F.col(b).cast("double") for i, a in enumerate(SIGNALS) for b in columns[i:]]
    known = history.where("actual is not null").groupBy("period", "months")
    return known.agg(F.array(*map(F.sum, products)).alias("sums")).orderBy("period", "months").collect()


def solved(sums: np.ndarray) -> np.ndarray:
    """Weights of :data:`SIGNALS`; a slight pull towards 0 settles signals that always agree."""
    n = len(SIGNALS)
    table = np.zeros((n, n + 1))
    table[np.triu_indices(n, 0, n + 1)] = sums
    products, outcome = table[:, :n], table[:, n]
    products = products + np.triu(products, 1).T
    scale = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1.0))
    return np.linalg.solve(products / np.outer(scale, scale) + 1e-6 * np.eye(n), outcome / scale) / scale


def forecast_from(rows: list) -> Column:
    """Next month's expected margin as an expression of a customer's signals.

    Histories longer than any seen with an outcome use the longest one seen, shorter ones
    the shortest; without any outcome the latest margin stands.
    """
    by_length: dict[int, np.ndarray] = {}
    for row in rows:
        by_length[row["months"]] = by_length.get(row["months"], 0) + np.array(row["sums"])
    found = F.col("latest")
    for place, months in enumerate(sorted(by_length)):
        terms = [F.lit(float(w)) * F.col(name) for name, w in zip(SIGNALS, solved(by_length[months]))]
        expected = sum(terms[1:], terms[0])
        found = expected if place == 0 else F.when(F.col("months") >= months, expected).otherwise(found)
    return found


def profit_forecasts(ledger: DataFrame, months: int = 2) -> DataFrame:
    """Expected margin next month of every customer, for the last ``months`` of the ledger.

    ``actual`` is null for customers without a margin then, and in the last month.
    The ledger's first month has nothing to learn from: its forecasts are null.
    """
    history = written_copy(with_margin_history(ledger))
    periods = [row["period"] for row in history.select("period").distinct().orderBy("period").collect()]
    sums = fit_sums(history)
    forecast = F.lit(None)
    for period in periods[-months:]:
        if period > periods[0]:
            # An outcome is known one month after its signals.
            known = forecast_from([row for row in sums if row["period"] < period])
            forecast = F.when(F.col("period") == F.lit(period), known).otherwise(forecast)
    recent = history.where(F.col("period").isin(periods[-months:]))
    return recent.select("customer_id", "period", forecast.cast("double").alias("forecast"), "actual")


def profit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's expected profit next month, for the last month and, to check it, the one before."""
    return profit_forecasts(current_ledger(tables.merchant_months(spark, data_dir)))
