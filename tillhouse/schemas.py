"""Schemas for the files and tables in the sales pipeline."""

from collections.abc import Mapping

MONEY = "decimal(18,2)"

# Amounts are stored as exact decimals so that sums do not depend on row order.
MONEY_COLUMNS = (
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "cost_per_unit",
    "total_cost",
    "gross_profit",
    "profit_margin_pct",
    "monthly_target",
)

# Required header columns of a source file, in their usual order.
RAW_COLUMNS = (
    "transaction_id",
    "date",
    "month",
    "year",
    "region",
    "salesperson_id",
    "salesperson_name",
    "product_category",
    "product_name",
    "customer_segment",
    "customer_id",
    "units_sold",
    "unit_price",
    "discount_pct",
    *MONEY_COLUMNS,
    "return_flag",
    "payment_method",
)

# Fact table schema: one row per sale of one product.
FACT_COLUMNS = {
    "transaction_id": "string",
    "txn_date": "date",
    "month": "int",
    "year": "int",
    "yearmonth": "string",
    "region": "string",
    "salesperson_id": "string",
    "salesperson_name": "string",
    "product_category": "string",
    "product_name": "string",
    "customer_segment": "string",
    "customer_id": "string",
    "units_sold": "int",
    "unit_price": "double",
    "discount_pct": "double",
    **dict.fromkeys(MONEY_COLUMNS, MONEY),
    "return_flag": "boolean",
    "payment_method": "string",
    "source_file": "string",
    "loaded_at": "timestamp_ntz",
}

# Maximum length, in code points, accepted on load for each string column of the fact table.
TEXT_LIMITS = {
    "transaction_id": 30,
    "yearmonth": 8,
    "region": 20,
    "salesperson_id": 10,
    "salesperson_name": 100,
    "product_category": 50,
    "product_name": 100,
    "customer_segment": 10,
    "customer_id": 15,
    "payment_method": 20,
    "source_file": 200,
}

# IDs and amounts are nearly unique per row, so Parquet dictionary encoding would be wasted work.
_HIGH_CARDINALITY_COLUMNS = ("transaction_id", "unit_price", *MONEY_COLUMNS)
WRITE_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in _HIGH_CARDINALITY_COLUMNS
    if name not in ("profit_margin_pct", "monthly_target")
}

# Run log schema: one row per attempt to process a file.
LOG_COLUMNS = {
    "log_id": "bigint",
    "run_timestamp": "timestamp_ntz",
    "source_file": "string",
    "rows_raw": "bigint",
    "rows_clean": "bigint",
    "rows_rejected": "bigint",
    "status": "string",
    "error_message": "string",
}
ERROR_MESSAGE_LIMIT = 500

# Per-file statuses for a run. Skipped files are reported but not logged.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
LOAD_FAILED = "LOAD_FAILED"
SKIPPED = "SKIPPED"

LISTING_COLUMNS = {
    "file_name": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
}
LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line": "string"}
RAW_ROW_COLUMNS = {
    "row_id": "bigint",
    "source_file": "string",
    **dict.fromkeys(RAW_COLUMNS, "string"),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
