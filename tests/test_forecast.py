"""Profit forecasts beat carrying the last month forward, and never look ahead."""

import pytest
from pyspark.sql import functions as F

from segmint.plans import forecast
from segmint.sources import tables
from segmint.sources.ledger import current_ledger
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_forecasts_beat_the_last_margin(spark, scale):
    data = scale_dir(scale)
    found = forecast.profit_forecast(spark, data).toPandas()
    ledger = current_ledger(tables.merchant_months(spark, data)).select("customer_id", "period", "margin").toPandas()
    checked, last = sorted(ledger.period.unique())[-2:]
    recent = ledger[ledger.period >= checked]
    assert sorted(zip(found.customer_id, found.period)) == sorted(zip(recent.customer_id, recent.period))
    assert found.forecast.notna().all() and found[found.period == last].actual.isna().all()

    pairs = found[found.period == checked].merge(recent[recent.period == checked], on="customer_id")
    pairs = pairs.merge(recent[recent.period == last], on="customer_id", how="left", suffixes=("", "_next"))
    assert pairs.actual.isna().equals(pairs.margin_next.isna())
    pairs = pairs.dropna(subset=["margin", "actual"])
    assert len(pairs) >= 1000 and (pairs.actual == pairs.margin_next).all()
    actual, margin = pairs.actual.astype(float), pairs.margin.astype(float)
    assert (pairs.forecast - actual).abs().sum() <= 0.95 * (margin - actual).abs().sum()
    assert abs(pairs.forecast.sum() - actual.sum()) <= 0.1 * actual.abs().sum()


def test_later_months_never_change_forecasts(spark):
    ledger = current_ledger(tables.merchant_months(spark, scale_dir("sf0.001")))
    last = ledger.agg(F.max("period")).first()[0]
    whole, part = (
        {(r["customer_id"], r["period"]): r["forecast"] for r in forecast.profit_forecasts(rows, months=3).collect()}
        for rows in (ledger, ledger.where(F.col("period") < last))
    )
    both = whole.keys() & part.keys()
    assert len({period for _, period in both}) == 2
    assert all(whole[key] == pytest.approx(part[key], rel=1e-6, abs=1e-6) for key in both)


def test_short_ledgers(spark):
    # Made-up ledger: one customer per case, named for it.
    rows = [("steady", "2020-01-01", 10), ("steady", "2020-02-01", 10), ("new", "2020-02-01", None), ("gap", "2020-01-01", 5), ("gap", "2020-03-01", 7)]
    table = "customer_id string, period string, margin int"
    ledger = spark.createDataFrame(rows, table).selectExpr(
        "customer_id", "cast(period as date) period", "cast(margin as decimal(18,4)) margin", "1L txn_count"
    )
    until = lambda month: {(r["customer_id"], str(r["period"])): (r["forecast"], r["actual"]) for r in forecast.profit_forecasts(ledger.where(f"period <= '{month}'")).collect()}
    assert until("2019-01-01") == {}
    assert until("2020-01-01") == {("steady", "2020-01-01"): (None, None), ("gap", "2020-01-01"): (None, None)}
    february = until("2020-02-01")
    assert february["steady", "2020-01-01"] == (None, 10) and february["gap", "2020-01-01"] == (None, None)
    assert february["steady", "2020-02-01"] == (pytest.approx(10, rel=1e-3), None) and february["new", "2020-02-01"][0] is not None
    assert until("2020-03-01")["gap", "2020-03-01"][0] is not None
