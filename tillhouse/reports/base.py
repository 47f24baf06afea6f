"""Base query and sort helpers shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sales import HAS_POSITIVE_PRICE, REGION, UNITS


def priced_sales(fact: DataFrame, *conditions: str) -> DataFrame:
    """Return positive-price sales matching `conditions`, with title-cased region and absolute units."""
    sales = fact.filter(
        " AND ".join(
            f"({condition})" for condition in (HAS_POSITIVE_PRICE, *conditions)
        )
    )
    return sales.withColumns({"region": F.expr(REGION), "units_sold": F.expr(UNITS)})


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]
