"""Joins of wide tables with short lists, without a shuffle of the wide side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.sources.workspace import written_copy

#: Rows sent to every task at most; longer lists are joined by a shuffle.
MAX_SHORT_ROWS = 2_000_000


def short(rows: DataFrame) -> DataFrame:
    """``rows`` computed once, and marked to be sent to every task if they are few enough."""
    rows = written_copy(rows)
    return F.broadcast(rows) if rows.count() <= MAX_SHORT_ROWS else rows
