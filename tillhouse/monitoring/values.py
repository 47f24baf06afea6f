"""Data quality checks for stored sales that pass the business rules but have implausible values."""

from pyspark.sql import DataFrame

from tillhouse.functions.sales import HAS_KNOWN_PRODUCT
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.quantiles import compute_order_statistics
from tillhouse.reports.base import priced_sales


def _multiply_money(exact_value: str, factor: str, scale: str = "1") -> str:
    """Multiply `exact_value` by `scale` and `factor`, rounding `factor` and the result to cents."""
    return f"round(try_multiply({exact_value} * {scale}, try_cast({factor} AS decimal(34, 2))), 2)"


def _apply_return_sign(amount: str) -> str:
    """Apply the stored sign convention: negative for returns, null if `return_flag` is null."""
    return (
        f"CASE return_flag WHEN true THEN -abs({amount}) WHEN false THEN {amount} END"
    )


def audit_amounts(fact: DataFrame) -> DataFrame:
    """Return stored amounts that differ by over a cent from the value recomputed from their row."""
    expected = {
        "gross_revenue": _multiply_money("units_sold", "unit_price"),
        "discount_amount": _multiply_money(
            "gross_revenue", "discount_pct", scale="0.01"
        ),
        "net_revenue": _apply_return_sign("gross_revenue - discount_amount"),
        "total_cost": "units_sold * cost_per_unit",
        "gross_profit": _apply_return_sign(
            "gross_revenue - discount_amount - total_cost"
        ),
    }
    # Fall back to floating point so prices or discounts that overflow a decimal are still reported.
    overflow_fallbacks = {
        "gross_revenue": "units_sold * unit_price",
        "discount_amount": "gross_revenue * discount_pct / 100",
    }
    checks = ", ".join(
        f"'{name}', {name}, cast({value} AS decimal(38, 2)),"
        f" double({overflow_fallbacks.get(name, 'NULL')})"
        for name, value in expected.items()
    )
    return (
        priced_sales(fact)
        .selectExpr(
            "source_file",
            "transaction_id",
            f"stack({len(expected)}, {checks}) AS (column_name, stored, exact, rough)",
        )
        .filter("coalesce(abs(stored - exact) > 0.01, abs(stored - rough) > 0.01)")
        .select(
            "source_file",
            "transaction_id",
            "column_name",
            *aliased_columns(
                stored_value="double(stored)",
                expected_value="coalesce(double(exact), rough)",
            ),
        )
    )


def find_price_outliers(fact: DataFrame, factor: int = 4) -> DataFrame:
    """Return sales priced over `factor` times above or below the product's exact yearly median."""
    output_columns = [
        "source_file",
        "transaction_id",
        "txn_date",
        "product_name",
        "unit_price",
    ]
    group_keys = ["product_name", "sale_year"]
    sales = priced_sales(fact, HAS_KNOWN_PRODUCT).select(
        *output_columns, *aliased_columns(sale_year="year(txn_date)")
    )
    median_positions = {"lower": "(n + 1) DIV 2", "upper": "n DIV 2 + 1"}
    medians = compute_order_statistics(
        sales, group_keys, "unit_price", median_positions
    ).select(*group_keys, *aliased_columns(median_price="lower / 2 + upper / 2"))
    return (
        join_lookup(sales, medians, group_keys)
        .filter(
            f"unit_price > median_price * {factor} OR unit_price < median_price / {factor}"
        )
        .select(
            *output_columns,
            "median_price",
            *aliased_columns(price_ratio="try_divide(unit_price, median_price)"),
        )
    )
