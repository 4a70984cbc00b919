"""Ledger versioning: resolve deliveries into the current ledger and validate file rows.

A customer-month can be delivered several times (exact repeats, late files and
correction files).  The current ledger keeps, per trimmed customer id and
period, the version with the latest ``loaded_at``; ties go to the greater
``source_file`` and then the greater ``source_row``.  The rule is a maximum
over versions, so applying deliveries in any order, or twice, gives the same
rows - which is what makes the batch, upsert and streaming forms agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.columns import trimmed_id
from segmint.schema import COST_PARTS, LEDGER_COLUMNS, MONEY, REVENUE_PARTS



def version_order():
    """Newest version first: latest loaded_at, then greater source_file, then source_row."""
    return [F.desc("loaded_at"), F.desc("source_file"), F.desc("source_row")]


def with_trimmed_ids(raw: DataFrame) -> DataFrame:
    return raw.withColumn("customer_id", trimmed_id("customer_id"))


def latest_versions(raw: DataFrame, keys=("customer_id", "period")) -> DataFrame:
    """One row per key: the winning version, all columns copied from it.

    ``row_number() == 1`` lets Spark insert a partial window-group limit before
    the shuffle, so repeated copies of a file row are collapsed map-side and a
    hot group of copies never lands whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*version_order())
    return (
        raw.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_ledger(raw: DataFrame) -> DataFrame:
    """The current ledger: trimmed ids, one row per (customer_id, period), latest version."""
    cols = [c for c in LEDGER_COLUMNS if c in raw.columns]
    return latest_versions(with_trimmed_ids(raw)).select(*cols)


def distinct_file_rows(raw: DataFrame) -> DataFrame:
    """One row per (source_file, source_row); repeats of a file row are copies."""
    return raw.dropDuplicates(["source_file", "source_row"])


def _sum_expr(cols):
    expr = F.col(cols[0])
    for c in cols[1:]:
        expr = expr + F.col(c)
    return expr


def validation_problem() -> F.Column:
    """First failing rule of a delivered row, or NULL when the row is accepted.

    Rules, in order: missing count, negative count, a missing money column,
    revenue not equal to its parts, cost not equal to its parts.  Comparisons
    are exact on the decimal values; margin is never recomputed.
    """
    any_money_missing = F.lit(False)
    for c in MONEY:
        any_money_missing = any_money_missing | F.col(c).isNull()
    return (
        F.when(F.col("txn_count").isNull(), F.lit("txn_count_missing"))
        .when(F.col("txn_count") < 0, F.lit("txn_count_negative"))
        .when(any_money_missing, F.lit("measure_missing"))
        .when(F.col("total_revenue") != _sum_expr(REVENUE_PARTS), F.lit("revenue_mismatch"))
        .when(F.col("total_cost") != _sum_expr(COST_PARTS), F.lit("cost_mismatch"))
    )


def validated_rows(raw: DataFrame) -> DataFrame:
    """Distinct file rows with trimmed ids and a ``problem`` column (NULL when accepted)."""
    return with_trimmed_ids(distinct_file_rows(raw)).withColumn("problem", validation_problem())
