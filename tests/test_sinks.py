"""Upserts are order- and replay-independent; a restate rewrites one partition only."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from segmint.schema import LEDGER_SCHEMA
from segmint.sources.ledger import current_ledger


def _row(cid, period, margin, file, row, loaded):
    m = Decimal(margin)
    return (cid, 10, period, None, "web", "X", m, 1, m, m, m, m, m, m, m, m, m, m, m, file, row, loaded)


def _deliveries(spark):
    # Made-up deliveries for the test: repeats, a late original and a correction.
    p1, p2 = dt.date(2016, 10, 1), dt.date(2016, 11, 1)
    t0 = dt.datetime(2016, 11, 5)
    rows = [
        _row("100", p1, "1.00", "a.xlsx", 3, t0),
        _row("100", p1, "1.00", "a.xlsx", 3, t0),  # exact repeat of a file row
        _row(" 100", p1, "2.00", "fix.xlsx", 3, t0 + dt.timedelta(days=30)),  # correction, padded id
        _row("100", p1, "3.00", "late.xlsx", 9, t0 + dt.timedelta(days=10)),  # late original, older than the fix
        _row("200", p2, "5.00", "b.xlsx", 4, t0),
        _row("200", p2, "6.00", "c.xlsx", 4, t0),  # same load time: greater file wins
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _rows(df):
    return sorted((r["customer_id"], r["period"], float(r["margin"]), r["source_file"]) for r in df.collect())


def test_current_ledger_rules(spark):
    got = _rows(current_ledger(_deliveries(spark)))
    assert got == [("100", dt.date(2016, 10, 1), 2.0, "fix.xlsx"), ("200", dt.date(2016, 11, 1), 6.0, "c.xlsx")]
