"""Segment reports on a hand-built 33-row ledger with known answers.

Customer rows: A-G over five months.  Each row has volume 100n, net_mdr 10n,
rent 5, transaction cost 2n, equipment cost 8 and margin 8n - 3, where n is the
month's transaction count; category 99 is not in the lookup.
"""

import datetime as dt
from decimal import Decimal

import pytest
from segmint.plans import reports as rp
from segmint.plans.enrich import enrich
from segmint.plans.features import standardize, totals_of
from segmint.schema import LEDGER_SCHEMA
from segmint.sources.ledger import current_ledger

MONTHS = [dt.date(2016, 10, 1), dt.date(2016, 11, 1), dt.date(2016, 12, 1), dt.date(2017, 1, 1), dt.date(2017, 2, 1)]
CUSTOMERS = {
    # id: (segment, code, channels per month, counts per month; None = no row)
    "A": (1, 10, ["web"] * 5, [2, 2, 0, 1, 1]),
    "B": (1, 10, ["web"] * 5, [1, 0, 0, 3, 0]),
    "C": (1, 20, ["field"] * 5, [4, None, 0, 2, 2]),
    "D": (2, 20, ["web", "web", "web", "field", "field"], [5, 5, 5, 5, 5]),
    "E": (3, 10, ["web"] * 5, [9, 9, 9, 9, 9]),
    "F": (1, 99, ["web"] * 5, [1, 1, 1, 1, 1]),
    "G": (1, 10, ["field"] * 5, [None, 1, 1, 1, 1]),
}
EXCLUDE = (3, 4)


def money(x):
    return Decimal(x).quantize(Decimal("0.0001"))


@pytest.fixture(scope="module")
def frames(spark):
    rows = []
    loaded = dt.datetime(2017, 3, 1)
    for cid, (seg, code, chans, counts) in CUSTOMERS.items():
        for m, ch, n in zip(MONTHS, chans, counts):
            if n is None:
                continue
            rows.append(
                (cid, code, m, dt.date(2016, 1, 1), ch, "X", money(100 * n), n, money(10 * n), money(5),
                 money(0), money(10 * n + 5), money(0), money(8), money(0), money(2 * n), money(0),
                 money(2 * n + 8), money(8 * n - 3), "f.xlsx", len(rows) + 3, loaded)
            )
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    labels = spark.createDataFrame([(c, v[0]) for c, v in CUSTOMERS.items()], "customer_id string, segment int")
    cats = spark.createDataFrame([(10, "Food", None), (20, "Auto", None)], "category_code int, category_group string, description string")
    e = enrich(current_ledger(ledger), labels, cats).cache()
    return ledger, e


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r[value] for r in df.collect()}


def test_ticket_and_status(frames):
    _, e = frames
    for r in e.collect():
        assert r["avg_ticket"] == (100.0 if r["txn_count"] > 0 else 0.0)
        assert r["status"] == ("Ativo" if r["txn_count"] > 0 else "Inativo")


def test_segment_sizes(frames):
    _, e = frames
    assert as_dict(rp.segment_sizes_of(e), ["segment"], "customers") == {1: 4, 2: 1, 3: 1}


def test_lifetime_skips_months_without_churn(frames):
    _, e = frames
    got = as_dict(rp.mean_lifetime_of(e, EXCLUDE), ["segment"], "lifetime_months")
    assert got == {1: pytest.approx(3.0)}


def test_profit_per_active(frames):
    _, e = frames
    monthly = as_dict(rp.monthly_profit_per_active_of(e, EXCLUDE), ["segment", "period"], "avg_profit")
    assert [monthly[(1, m)] for m in MONTHS] == pytest.approx([15.666667, 9, 5, 11, 7.666667], abs=1e-6)
    mean = as_dict(rp.mean_profit_per_active_of(e, EXCLUDE), ["segment"], "avg_profit")
    assert mean[1] == pytest.approx(9.666667, abs=1e-6)
    assert mean[2] == pytest.approx(37.0)


def test_totals_and_zscores(frames, spark):
    ledger, _ = frames
    totals = totals_of(current_ledger(ledger))
    got = as_dict(totals, ["customer_id"], "sum_txn_count")
    assert [got[c] for c in "ABCDEFG"] == [6, 4, 8, 25, 45, 5, 4]
    z = as_dict(standardize(totals), ["customer_id"], "z_txn_count")
    assert z["A"] == pytest.approx(-0.503198, abs=1e-6)
    assert z["E"] == pytest.approx(1.994496, abs=1e-6)
    assert as_dict(standardize(totals), ["customer_id"], "z_other_cost")["A"] == 0.0
