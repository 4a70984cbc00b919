"""Profit concentration and payback of new customers against sorted lists and loops."""

from collections import defaultdict
from decimal import Decimal

import pytest

from segmint.plans import profitability
from segmint.plans.features import customer_totals
from segmint.sources import tables
from segmint.sources.ledger import current_ledger
from tests.conftest import scale_dir


def by_sorting(totals):
    rows = sorted(((-m, c) for c, m in totals if m is not None))
    steps = defaultdict(lambda: [0, Decimal(0)])
    for rank, (margin, _) in enumerate(rows, 1):
        cell = steps[-(-100 * rank // len(rows))]
        cell[0] += 1
        cell[1] -= margin
    total, reached, out = sum(m for _, m in steps.values()), Decimal(0), []
    for percent in sorted(steps):
        customers, margin = steps[percent]
        reached += margin
        out.append((percent, customers, margin, reached, pytest.approx(100 * float(reached) / float(total)) if total else None))
    return out


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_concentration_with_ties_at_any_number_of_partitions(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for n in (0, 1, 7, 350):
            totals = [(f"{i * 37 % 1000:03}", Decimal(i % 5 - 1)) for i in range(n)] + [("none", None)]
            table = spark.createDataFrame(totals, "customer_id string, sum_margin decimal(28,4)")
            assert sorted(map(tuple, profitability.concentration(table).collect())) == by_sorting(totals)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_equal_plain_versions(spark, scale):
    data = scale_dir(scale)
    totals = [(r["customer_id"], r["sum_margin"]) for r in customer_totals(spark, data).collect()]
    assert sorted(map(tuple, profitability.profit_concentration(spark, data).collect())) == by_sorting(totals)

    number = lambda period: period.year * 12 + period.month
    customers = defaultdict(dict)
    for r in current_ledger(tables.merchant_months(spark, data)).select("customer_id", "period", "channel", "margin").collect():
        customers[r["customer_id"]][number(r["period"])] = (r["channel"], r["margin"])
    first, last = min(map(min, customers.values())), max(map(max, customers.values()))
    wanted = defaultdict(lambda: [0, 0])
    for months in customers.values():
        start, earned, paid = min(months), 0, False
        if start == first or any(margin is None for _, margin in months.values()):
            continue
        for month in range(start, last + 1):
            earned += months.get(month, (None, 0))[1]
            paid |= month in months and earned >= 0
            cell = wanted[months[start][0], month - start + 1]
            cell[0] += 1
            cell[1] += paid
    found = {tuple(r)[:2]: [r["observed"], r["paid_back"]] for r in profitability.acquisition_payback(spark, data).collect()}
    assert found == dict(wanted) and any(paid for _, paid in wanted.values())
