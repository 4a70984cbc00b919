"""Read the ledger tables with their declared schemas.

Every reader takes the folder holding the tables as an argument; nothing here
names a fixed location.  Columns are pruned by the caller's projections, and
Catalyst pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmint.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema, never inferred.

    The ledger's timestamps are UTC, so the session reads and prints them as UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def merchant_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchant_months")


def category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_groups")


def segment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_assignments")


def ledger_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_deliveries")


def account_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_closures")
