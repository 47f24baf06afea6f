"""Estimate how units sold respond to discounts."""

from pyspark.sql import DataFrame

from tillhouse.functions.sales import IS_NOT_RETURNED
from tillhouse.functions.sql import aliased_columns
from tillhouse.reports.base import priced_sales

# Results this close to zero are floating-point noise.
_EPSILON = 1e-9


def fit_discount_response(fact: DataFrame) -> DataFrame:
    """Fit a linear regression of units on discount per category and segment, excluding returns.

    All estimates are null if the discount is constant, and `r_squared` is null if units are.
    """
    units_vary = "min(units_sold) < max(units_sold)"
    estimates = {
        "slope": "regr_slope(units_sold, discount_pct)",
        "intercept": "regr_intercept(units_sold, discount_pct)",
        "r_squared": f"if({units_vary}, regr_r2(units_sold, discount_pct), NULL)",
    }
    discounts_vary = "min(discount_pct) < max(discount_pct)"
    cleaned_estimates = {
        name: f"CASE WHEN {discounts_vary} THEN if(abs({value}) < {_EPSILON}, 0, {value}) END"
        for name, value in estimates.items()
    }
    return (
        priced_sales(
            fact, IS_NOT_RETURNED, "discount_pct IS NOT NULL", "units_sold IS NOT NULL"
        )
        .groupBy("product_category", "customer_segment")
        .agg(*aliased_columns(sale_rows="count(*)", **cleaned_estimates))
    )
