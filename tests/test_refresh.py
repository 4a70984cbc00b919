"""The kept ledger after new deliveries: right months, no lost month after a stop, no old copies."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from segmint.plans import refresh
from segmint.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from segmint.sources import tables
from segmint.sources.ledger import current_ledger
from segmint.sources.monthly import MonthlyTable
from segmint.sources.workspace import new_folder
from tests.conftest import scale_dir

MONTHS = [dt.date(2016, m, 1) for m in (3, 4, 5)]
CUTOFF = dt.datetime(2016, 7, 1)


def delivered(spark):
    """Made-up deliveries: April is corrected and May gains a customer after the cutoff."""

    def row(customer, period, margin, file, line, loaded):
        m = None if margin is None else Decimal(margin)
        return (customer, 1, period, None, "web", "X", *[m, 1, m, m, m, m, m, m, m, m, m, m, m], file, line, loaded)

    first, late = dt.datetime(2016, 6, 1), dt.datetime(2016, 8, 1)
    rows = [row(c, p, 10, "a", i, first) for i, (c, p) in enumerate((c, p) for c in ("1", "2") for p in MONTHS)]
    rows += [row(" 2", MONTHS[1], 4, "fix", 3, late), row("2", MONTHS[1], 4, "fix", 3, late), row("3", MONTHS[2], None, "late", 3, late)]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def contents(df):
    return sorted(map(str, df.select(*LEDGER_COLUMNS).collect()))


def rows_in_files(spark, table):
    """Rows in all files under the table, in use or not."""
    files = spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
    return files.parquet(f"{table.path}/months").count()


def test_months_are_restated_and_reported(spark):
    deliveries = delivered(spark)
    table = MonthlyTable(spark, new_folder(spark), LEDGER_SCHEMA)
    assert table.read().count() == 0
    refresh.restate_touched_months(table, deliveries.where(F.col("loaded_at") <= CUTOFF), None)
    march = table.read([MONTHS[0]]).inputFiles()
    refresh.restate_touched_months(table, deliveries, CUTOFF)
    assert contents(table.read()) == contents(current_ledger(deliveries))
    assert table.read([MONTHS[0]]).inputFiles() == march  # an untouched month keeps its files
    assert rows_in_files(spark, table) == table.read().count()

    version = table.manifest()
    refresh.restate_touched_months(table, deliveries, dt.datetime(2016, 9, 1))
    assert table.manifest() == version  # nothing new, nothing written
    found = {r["period"]: tuple(r)[1:] for r in refresh.restatements(deliveries, CUTOFF).collect()}
    assert found == {MONTHS[1]: (2, 2, 0, 1, Decimal(20), Decimal(14)), MONTHS[2]: (2, 3, 1, 0, Decimal(20), Decimal(20))}


@pytest.mark.parametrize("step", ["overwrite_partitions", "_switch", "drop_superseded"])
@pytest.mark.parametrize("before", [True, False])
def test_a_stop_at_any_step_loses_nothing(spark, monkeypatch, step, before):
    from segmint.sources import monthly

    deliveries = delivered(spark)
    known = deliveries.where(F.col("loaded_at") <= CUTOFF)
    table = MonthlyTable(spark, new_folder(spark), LEDGER_SCHEMA)
    refresh.restate_touched_months(table, known, None)

    owner = monthly if step == "overwrite_partitions" else MonthlyTable
    real, calls = getattr(owner, step), []

    def stopping(*args):
        calls.append(1)
        last = len(calls) == (2 if step == "drop_superseded" else 1)  # it also runs before anything is written
        if last and before:
            raise InterruptedError
        real(*args)
        if last:
            raise InterruptedError

    monkeypatch.setattr(owner, step, stopping)
    with pytest.raises(InterruptedError):
        refresh.restate_touched_months(table, deliveries, CUTOFF)
    monkeypatch.undo()
    assert contents(table.read()) in (contents(current_ledger(known)), contents(current_ledger(deliveries)))

    # Another delivery comes first: what was left of April and May must not get in.
    other = deliveries.where(F.col("period") == MONTHS[0]).withColumn("loaded_at", F.lit(dt.datetime(2016, 8, 2)))
    refresh.restate_touched_months(table, other, CUTOFF)
    refresh.restate_touched_months(table, deliveries.union(other), CUTOFF)
    assert contents(table.read()) == contents(current_ledger(deliveries.union(other)))
    assert rows_in_files(spark, table) == table.read().count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_gives_the_current_ledger(spark, scale):
    data = scale_dir(scale)
    raw = tables.merchant_months(spark, data)
    cutoff = tables.segment_assignments(spark, data).agg(F.max("assigned_at")).first()[0]
    for _ in range(2):  # the same deliveries again change nothing
        report = refresh.ledger_refresh(spark, data).collect()
        assert contents(refresh.kept_ledger(spark, data).read()) == contents(current_ledger(raw))
        months = raw.where(F.col("loaded_at") > cutoff).select("period").distinct().count()
        assert len(report) == months > 0
        assert all(r["new_customers"] == r["old_customers"] + r["added"] for r in report)
    kept = refresh.kept_ledger(spark, data)
    assert rows_in_files(spark, kept) == kept.read().count()
    assert os.path.basename(kept.path) == "ledger_by_month"
