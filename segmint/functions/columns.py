"""Column expressions: ticket, status, null-strict sums, rounding and text keys.

All of these are built-in Spark expressions and stay inside whole-stage code
generation; only the Unicode normal form of city names needs Python.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.schema import ACTIVE, INACTIVE

WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def average_ticket(volume="volume", txn_count="txn_count") -> Column:
    """Volume per transaction: 0 for no transactions, NULL for a missing or negative count."""
    v, n = col(volume), col(txn_count)
    return (
        F.when(n == 0, F.lit(0.0))
        .when(n > 0, v.cast("double") / n.cast("double"))
        .cast("double")
    )


def activity_status(txn_count="txn_count") -> Column:
    """'Ativo' for a positive count, 'Inativo' for zero, NULL otherwise (no default branch)."""
    n = col(txn_count)
    return F.when(n > 0, F.lit(ACTIVE)).when(n == 0, F.lit(INACTIVE))


def strict_sum(c) -> Column:
    """Sum that is NULL as soon as one summed value is NULL (Spark's ``sum`` skips NULLs)."""
    x = col(c)
    return F.when(F.count(F.lit(1)) == F.count(x), F.sum(x))


def lenient_sum(c) -> Column:
    """Sum that skips NULLs; NULL only when every value is NULL."""
    return F.sum(col(c))


def ratio(num, den) -> Column:
    """num / den as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num, den) -> Column:
    """100 * num / den as double, unrounded; NULL when den is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * col(num).cast("double"), col(den).cast("double"))


def half_even_ratio(num, den, scale: int = 2, factor: int = 1) -> Column:
    """round(factor * num / den, scale) with ties to even, for integer num and den.

    The value is formed as ``factor * 10**scale * num / den`` rounded to a whole
    number and then divided by ``10**scale``.  A tie of that quotient is an exact
    half-integer in binary floating point, so ``bround`` sees the true tie.
    NULL when den is 0.
    """
    scaled = F.try_divide(
        F.lit(float(factor * 10**scale)) * col(num).cast("double"), col(den).cast("double")
    )
    return F.bround(scaled, 0) / F.lit(float(10**scale))


def concat_na(*cols) -> Column:
    """Concatenate strings writing a missing value as the text 'NA'."""
    return F.concat(*[F.coalesce(col(c), F.lit("NA")) for c in cols])


def not_in(c, values) -> Column:
    """Keep-predicate for ``c NOT IN values`` that keeps NULL rows."""
    values = list(values)
    if not values:
        return F.lit(True)
    return ~F.coalesce(col(c).isin(values), F.lit(False))


def trimmed_id(c="customer_id") -> Column:
    """Customer key without surrounding white space of any kind."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def city_key(city="city") -> Column:
    """Comparable city name: NFC, trimmed, inner white space collapsed, lower-cased.

    NULL and empty names give NULL.  Case and spacing never matter; accents do.
    """
    normal = _nfc(col(city))
    squeezed = F.regexp_replace(F.trim(F.regexp_replace(normal, r"\s+", " ")), r"^ +| +$", "")
    lowered = F.lower(squeezed)
    return F.when(lowered == "", F.lit(None).cast("string")).otherwise(lowered)


def month_start(c) -> Column:
    return F.trunc(col(c), "month")
