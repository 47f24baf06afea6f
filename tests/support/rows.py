"""Builders for small test tables and files. All names and values are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import MONEY, MONEY_COLUMNS, RAW_COLUMNS, to_ddl
from tillhouse.sources.tables import TABLES, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}


def sale_row(day: str = "2024-03-05", **overrides: object) -> dict:
    """Build a valid fact row for `day` and apply `overrides`. Amounts may be strings or ints."""
    txn_date = date.fromisoformat(day)
    row = {
        "transaction_id": "T1",
        "txn_date": txn_date,
        "month": txn_date.month,
        "year": txn_date.year,
        "yearmonth": day[:7],
        "region": "North Bay",
        "salesperson_id": "S1",
        "salesperson_name": "Ada Quill",
        "product_category": "Garden",
        "product_name": "Rake",
        "customer_segment": "B2C",
        "customer_id": "C1",
        "units_sold": 2,
        "unit_price": 50.0,
        "discount_pct": 10.0,
        "gross_revenue": 100,
        "discount_amount": 10,
        "net_revenue": 90,
        "cost_per_unit": 30,
        "total_cost": 60,
        "gross_profit": 30,
        "profit_margin_pct": "33.33",
        "monthly_target": 100,
        "return_flag": False,
        "payment_method": "Card",
        "source_file": f"{day[:4]}_{day[5:7]}_b1_sales.csv",
        "loaded_at": datetime(2024, 4, 2, 6),
        **overrides,
    }
    return row | {
        name: Decimal(row[name]) for name in MONEY_COLUMNS if row[name] is not None
    }


def raw_row(**overrides: str | None) -> dict:
    """Build the raw string version of `sale_row()` and apply `overrides`."""
    typed_row = sale_row() | {"date": "05-03-2024"}
    return {name: str(typed_row[name]) for name in RAW_COLUMNS} | overrides


def run_log_row(
    log_id: int, timestamp: str, status: str = "SUCCESS", **overrides: object
) -> dict:
    """Build a run log row."""
    return {
        "log_id": log_id,
        "run_timestamp": datetime.fromisoformat(timestamp),
        "source_file": "a.csv",
        "rows_raw": 100,
        "rows_clean": 99,
        "rows_rejected": 1,
        "status": status,
        "error_message": "",
        **overrides,
    }


def csv_line(values: Iterable[object]) -> str:
    """Serialize values as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def drop_lines(
    rows: Iterable[Mapping], header: Sequence[str] = RAW_COLUMNS
) -> list[str]:
    """Return the CSV lines of a drop file with the given header."""
    return [
        csv_line(header),
        *(csv_line(row.get(name) for name in header) for row in rows),
    ]


def write_lines(path: Path, lines: Iterable[str], line_end: str = "\n") -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from rows using the named table's declared schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame from rows using the named table's declared schema."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def make_fact_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame with the fact table schema."""
    return make_df(spark, "fact_txns", rows)


def with_row_ids(rows: Iterable[Mapping], start: int = 1) -> list[dict]:
    """Add sequential row IDs to raw rows, and a default `source_file` where it is missing."""
    return [
        {"row_id": n, "source_file": "a.csv", **row}
        for n, row in enumerate(rows, start)
    ]


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)
