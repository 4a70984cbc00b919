"""Column names, measure lists and declared schemas of the ledger tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen per-customer measures, in ledger order; they are the clustering inputs.
MEASURES = [
    "volume",
    "txn_count",
    "net_mdr",
    "rent",
    "prepay_revenue",
    "total_revenue",
    "prepay_cost",
    "equipment_cost",
    "commission_cost",
    "transaction_cost",
    "other_cost",
    "total_cost",
    "margin",
]

# Money columns (every measure except the transaction count).
MONEY = [m for m in MEASURES if m != "txn_count"]

REVENUE_PARTS = ["net_mdr", "rent", "prepay_revenue"]
COST_PARTS = ["prepay_cost", "equipment_cost", "commission_cost", "transaction_cost", "other_cost"]

# Metrics the financial reports publish.
REPORT_METRICS = ["total_revenue", "total_cost", "margin"]

TOTAL_COLUMNS = [f"sum_{m}" for m in MEASURES]
Z_COLUMNS = [f"z_{m}" for m in MEASURES]

# Activity labels used by the reports: positive transaction count, zero transaction count.
ACTIVE = "Ativo"
INACTIVE = "Inativo"

MONEY_TYPE = T.DecimalType(18, 4)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("category_code", T.IntegerType()),
        T.StructField("period", T.DateType()),
        T.StructField("joined_on", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("volume", MONEY_TYPE),
        T.StructField("txn_count", T.LongType()),
        T.StructField("net_mdr", MONEY_TYPE),
        T.StructField("rent", MONEY_TYPE),
        T.StructField("prepay_revenue", MONEY_TYPE),
        T.StructField("total_revenue", MONEY_TYPE),
        T.StructField("prepay_cost", MONEY_TYPE),
        T.StructField("equipment_cost", MONEY_TYPE),
        T.StructField("commission_cost", MONEY_TYPE),
        T.StructField("transaction_cost", MONEY_TYPE),
        T.StructField("other_cost", MONEY_TYPE),
        T.StructField("total_cost", MONEY_TYPE),
        T.StructField("margin", MONEY_TYPE),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("category_code", T.IntegerType()),
        T.StructField("category_group", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

ASSIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment", T.IntegerType()),
        T.StructField("assigned_at", T.TimestampType()),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("banner", T.StringType()),
    ]
)

CLOSURE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "merchant_months": LEDGER_SCHEMA,
    "category_groups": CATEGORY_SCHEMA,
    "segment_assignments": ASSIGNMENT_SCHEMA,
    "ledger_deliveries": DELIVERY_SCHEMA,
    "account_closures": CLOSURE_SCHEMA,
}
