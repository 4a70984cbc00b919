"""Churn risks, the profit bridge and segment drift against acceptance rules and plain versions."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from segmint.plans import bridge, clustering, drift, outlook
from segmint.plans.enrich import enriched_ledger, labels_for
from segmint.plans.features import standardize, totals_of
from segmint.schema import Z_COLUMNS
from segmint.sources import tables
from segmint.sources.ledger import current_ledger
from tests.conftest import scale_dir


def next_month(period):
    return (period.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def ranking_quality(score, happened):
    """Chance that a random case ranks above a random other one; ties count half."""
    ranks, n = pd.Series(score).rank(), happened.sum()
    return (ranks[happened].sum() - n * (n + 1) / 2) / (n * (len(happened) - n))


def test_churn_risks_are_calibrated_and_rank_well(spark):
    data = scale_dir("sf0.1")
    risks = outlook.churn_risk(spark, data).toPandas()
    ledger = current_ledger(tables.merchant_months(spark, data)).select("customer_id", "period", "txn_count").toPandas()
    checked, last = sorted(risks.period.unique())
    assert risks[risks.period == last].churned.isna().all() and risks.risk.between(0, 1).all()
    risks = risks[risks.period == checked]
    known = ledger[ledger.period <= checked]
    share = known.groupby("customer_id").txn_count.apply(lambda n: (n == 0).mean())
    happened = risks.churned.astype(bool).reset_index(drop=True)
    assert len(risks) > 1000 and abs(risks.risk.mean() - happened.mean()) < 0.03
    plain = ranking_quality(share[risks.customer_id].to_numpy(), happened)
    assert ranking_quality(risks.risk.to_numpy(), happened) > plain - 0.02

    following = ledger[ledger.period == last].set_index("customer_id").txn_count
    assert (risks.customer_id.map(following).eq(0).to_numpy() == happened).all()


def test_later_months_never_change_risks(spark):
    ledger = current_ledger(tables.merchant_months(spark, scale_dir("sf0.001")))
    last = ledger.agg(F.max("period")).first()[0]
    found = [
        {(r["customer_id"], r["period"]): r["risk"] for r in outlook.churn_risks(part, months=3).collect()}
        for part in (ledger, ledger.where(F.col("period") < last))
    ]
    both = found[0].keys() & found[1].keys()
    assert len({period for _, period in both}) == 2
    assert all(found[0][key] == found[1][key] for key in both)


def test_risks_without_or_with_uniform_outcomes(spark):
    def ledger(counts):
        rows = [(c, dt.date(2016, m, 1), n) for c, own in counts.items() for m, n in enumerate(own, 1)]
        return spark.createDataFrame(rows, "customer_id string, period date, txn_count long")

    assert outlook.churn_risks(ledger({})).collect() == []
    one = outlook.churn_risks(ledger({"a": [1], "b": [0], "c": [None]})).collect()
    assert [tuple(r)[2:] for r in one] == [(None, None)]
    steady = outlook.churn_risks(ledger({"a": [1, 1, 1], "b": [2, 2, None]})).collect()
    assert sorted((r["customer_id"], r["risk"], r["churned"]) for r in steady if r["churned"] is not None) == [("a", 0, False), ("b", 0, False)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profit_bridge_equals_a_loop_over_customers(spark, scale):
    rows = enriched_ledger(spark, scale_dir(scale)).select("customer_id", "segment", "period", "status", "margin").collect()
    own = {(r["customer_id"], r["segment"], r["period"]): r for r in rows}
    months = sorted({r["period"] for r in rows})
    wanted = defaultdict(lambda: [0, Decimal(0), Decimal(0), 0])
    for customer, segment in {key[:2] for key in own}:
        for before, period in zip([None, *months], months):
            pair = [own.get((customer, segment, p)) for p in (before, period)]
            if before and any(pair):
                assert next_month(before) == period
                cell = wanted[segment, period, "".join((r and r["status"]) or "NA" for r in pair)]
                cell[0] += 1
                cell[1] += (pair[0] and pair[0]["margin"]) or 0
                cell[2] += (pair[1] and pair[1]["margin"]) or 0
                cell[3] += sum(r is not None and r["margin"] is None for r in pair)
    found = {tuple(r)[:3]: [r["customers"], r["margin_before"], r["margin_after"], r["null_margins"]] for r in bridge.profit_bridge(spark, scale_dir(scale)).collect()}
    assert found == dict(wanted)


def test_drift_equals_features_rebuilt_per_month(spark):
    data = scale_dir("sf0.001")
    ledger = current_ledger(tables.merchant_months(spark, data)).cache()
    labels = {r["customer_id"]: r["segment"] for r in labels_for(spark, data).collect()}
    centres = {r["segment"]: np.array([r[z] for z in Z_COLUMNS]) for r in clustering.segment_centres(spark, data).collect()}
    found = {r["period"]: r for r in drift.segment_drift(spark, data).collect()}
    months = sorted(r["period"] for r in ledger.select("period").distinct().collect())
    assert sorted(found) == months
    for period in (months[0], months[5], months[-1]):
        points = standardize(totals_of(ledger.where(F.col("period") <= period))).collect()
        known = [(labels[r["customer_id"]], np.array([r[z] for z in Z_COLUMNS])) for r in points if r["customer_id"] in labels]
        moved = sum(min(sorted(centres), key=lambda s: ((x - centres[s]) ** 2).sum()) != own for own, x in known)
        assert (found[period]["customers"], found[period]["drifted"]) == (len(known), moved)
    assert found[months[-1]]["drifted"] == clustering.assign_segments(spark, data).where("changed").count() > 0
