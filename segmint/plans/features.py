"""Clustering features and their profiles.

Per-customer totals of the thirteen ledger measures are the raw clustering
input; z-scoring them (sample deviation, n - 1) puts measures of very
different magnitudes on one scale.  The column statistics are one aggregate
row, brought to the driver as 26 numbers and applied as literals, so the
z-scoring itself is a narrow projection with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.functions.columns import lenient_sum, strict_sum
from segmint.operators.quantiles import approx_summary, six_number_summary
from segmint.schema import LEDGER_SCHEMA, MEASURES, TOTAL_COLUMNS, Z_COLUMNS
from segmint.sources import tables
from segmint.sources.ledger import current_ledger
from segmint.sources.workspace import new_version, written_copy

SUMMARY_COLUMNS = ["column", "min", "q1", "median", "mean", "q3", "max", "missing"]


def totals_of(ledger: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """One row per customer: ``sum_<measure>`` for the thirteen measures and ``months``."""
    summed = lenient_sum if skip_nulls else strict_sum
    return ledger.groupBy("customer_id").agg(
        *[summed(m).alias(f"sum_{m}") for m in MEASURES],
        F.count(F.lit(1)).alias("months"),
    )


def standardize(totals: DataFrame, key: str = "customer_id") -> DataFrame:
    """z-score each total across customers; customers with any NULL total are left out.

    A column with zero deviation, or a single customer, gives z = 0.
    """
    complete = totals.dropna(subset=TOTAL_COLUMNS)
    x = {c: F.col(c).cast("double") for c in TOTAL_COLUMNS}
    stats = complete.agg(
        *[F.avg(x[c]).alias(f"m_{c}") for c in TOTAL_COLUMNS],
        *[F.stddev_samp(x[c]).alias(f"s_{c}") for c in TOTAL_COLUMNS],
    ).first()
    cols = [F.col(key)]
    for c, z in zip(TOTAL_COLUMNS, Z_COLUMNS):
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if sd is None or sd == 0 or sd != sd:
            cols.append(F.lit(0.0).alias(z))
        else:
            cols.append(((x[c] - F.lit(mean)) / F.lit(sd)).alias(z))
    return complete.select(*cols)


def customer_totals(spark: SparkSession, data_dir: str, skip_nulls: bool = False) -> DataFrame:
    """Per-customer totals of the thirteen measures over the current ledger.

    A customer has one row per month there, so rows are shuffled as they are:
    sums begun before the shuffle would be larger and hardly fewer.
    """
    ledger = current_ledger(tables.merchant_months(spark, data_dir)).select("customer_id", *MEASURES)
    return totals_of(ledger.repartition("customer_id"), skip_nulls)


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardized features.

    The column statistics and the z-scores are two passes over the totals, so
    the totals are written once first and the ledger is resolved only once.
    """
    return standardize(written_copy(customer_totals(spark, data_dir)))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the z-scored feature table, write it keyed by customer_id and return it.

    Each call writes a version of its own, so results that still read an earlier
    one stay valid.
    """
    feats = feature_frame(spark, data_dir).repartition("customer_id")
    return new_version(feats, data_dir, "features").select("customer_id", *Z_COLUMNS)


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, rebuilt and published on every call.

    It is never reused from an earlier call, so features always reflect the
    ledger as it is now.
    """
    return standardized_features(spark, data_dir)


def _long(df: DataFrame, columns) -> DataFrame:
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_kv")
    ).select("_kv.column", "_kv.value")


def _missing(df: DataFrame, columns) -> DataFrame:
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column", "missing")


def profile_columns(df: DataFrame, columns, approximate: bool = False) -> DataFrame:
    """min, q1, median, mean, q3, max and missing per numeric column (as doubles).

    ``df`` is read by several passes; give a written table or a plain scan.
    """
    if approximate:
        stats = approx_summary(_long(df, columns), ["column"], "value")
    else:
        stats = six_number_summary(_long(df, columns), ["column"], "value", write_input=False)
    out = _missing(df, columns).join(stats, "column", "left")
    return out.select(*SUMMARY_COLUMNS)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-number summary and missing count of every per-customer total."""
    return profile_columns(written_copy(customer_totals(spark, data_dir)), TOTAL_COLUMNS)


def approx_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """As profile_numeric with sketch quartiles, for inputs too large to rank exactly."""
    return profile_columns(written_copy(customer_totals(spark, data_dir)), TOTAL_COLUMNS, approximate=True)


def _kind(dtype) -> str:
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "date"
    if isinstance(dtype, T.NumericType):
        return "numeric"
    return "text"


def _as_number(name: str, dtype):
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every delivered ledger column: numbers and dates get six statistics.

    Dates are days since 1970-01-01 and timestamps microseconds since the
    epoch, both as doubles; text columns get row and missing counts only.
    """
    raw = tables.merchant_months(spark, data_dir)
    fields = [f for f in LEDGER_SCHEMA.fields if f.name in raw.columns]
    ordered = [f.name for f in fields]
    kinds = {f.name: _kind(f.dataType) for f in fields}
    measurable = [f for f in fields if kinds[f.name] != "text"]
    numbers = raw.select(*[_as_number(f.name, f.dataType).alias(f.name) for f in measurable])
    # The input is a plain scan: re-reading it is cheaper than writing an
    # exploded copy of every measurable column.
    stats = six_number_summary(
        _long(numbers, [f.name for f in measurable]), ["column"], "value", write_input=False
    )
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in ordered]
    )
    missing = counts.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in ordered])
        ).alias("_m"),
    ).select(F.col("_rows").alias("row_count"), "_m.column", "_m.missing")
    kind_map = F.create_map(*[x for c in ordered for x in (F.lit(c), F.lit(kinds[c]))])
    return missing.join(stats, "column", "left").select(
        "column",
        kind_map[F.col("column")].alias("kind"),
        "row_count",
        "missing",
        "min",
        "q1",
        "median",
        "mean",
        "q3",
        "max",
    )
