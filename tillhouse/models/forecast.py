"""Forecast monthly revenue per product category.

The baseline (`run_up`) of each 12-month period is the mean revenue of its months before the
forecast months. The forecast is the latest baseline, which captures the trend, times a seasonal
index: the ratio of the same month's revenue to its baseline in prior years. The index is 1 if
there is no complete prior year.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions import periods
from tillhouse.functions.file_names import file_month_number
from tillhouse.functions.sql import aliased_columns
from tillhouse.reports.base import priced_sales

# Per-category seasonality is noisy, so most of the weight goes to the overall seasonal index.
_CATEGORY_SEASONALITY_WEIGHT = 0.25
# One large sale after a low baseline could make a category's index arbitrarily large, so it is
# clamped to within this factor of the overall index.
_CATEGORY_SEASONALITY_RANGE = 2

_LATEST_SALE_MONTH = "max(max(month)) OVER ()"


def backtest_revenue(fact: DataFrame, horizon: int = 3) -> DataFrame:
    """Hold out the latest `horizon` months and return forecast and actual revenue per category."""
    return _forecast(_fill_missing_months(fact, horizon, _LATEST_SALE_MONTH), horizon)


def forecast_revenue(
    fact: DataFrame, horizon: int = 3, as_of: date | None = None
) -> DataFrame:
    """Forecast each category's revenue for the `horizon` months after the month of `as_of`.

    The cutoff defaults to the latest month with sales loaded from that month's own file, so a
    mistyped date cannot shift the forecast window. If no file name matches the month of its sales,
    the cutoff falls back to the month of the latest sale.
    """
    default_cutoff = f"coalesce(max(max(if(is_delivered, month, NULL))) OVER (), {_LATEST_SALE_MONTH})"
    cutoff_month = (
        periods.month_number(f"DATE '{as_of:%Y-%m-%d}'") if as_of else default_cutoff
    )
    monthly_revenue = _fill_missing_months(
        fact, horizon, f"{cutoff_month} + {horizon:d}"
    )
    return _forecast(monthly_revenue, horizon).drop("actual_revenue")


def _fill_missing_months(fact: DataFrame, horizon: int, last_month: str) -> DataFrame:
    """Build each category's zero-filled monthly revenue, from its first sale to `last_month`.

    Categories with no sales before the forecast months are dropped. The row count, and hence the
    size of any window over the result, is bounded by months times categories.
    """
    if not 0 < horizon < 12:
        raise ValueError(f"horizon must be from 1 to 11 months, not {horizon}")
    month = periods.month_number("txn_date")
    is_delivered = f"bool_or({file_month_number('source_file')} = {month})"
    histories = (
        priced_sales(fact, "product_category IS NOT NULL")
        .groupBy("product_category", *aliased_columns(month=month))
        .agg(*aliased_columns(revenue="sum(net_revenue)", is_delivered=is_delivered))
        .groupBy("product_category")
        .agg(
            *aliased_columns(
                history="map_from_entries(collect_list(struct(month, revenue)))",
                own_first="min(month)",
                last_month=last_month,
            )
        )
    )
    return (
        histories.filter(f"own_first <= last_month - {horizon}")
        .selectExpr("*", "explode(sequence(own_first, last_month)) AS month")
        .select(
            "product_category",
            *aliased_columns(
                revenue="coalesce(history[month], 0)",
                years_back="(last_month - month) DIV 12",
                months_back="(last_month - month) % 12",
                whole_years="(last_month - own_first + 1) DIV 12",
            ),
            "last_month",
        )
    )


def _forecast(monthly_revenue: DataFrame, horizon: int) -> DataFrame:
    category_year_window = "OVER (PARTITION BY product_category, years_back)"
    baseline = (
        f"avg(if(months_back >= {horizon}, revenue, NULL)) {category_year_window}"
    )
    prior_years_filter = (
        "FILTER (WHERE years_back BETWEEN 1 AND whole_years - 1 AND run_up > 0)"
    )
    forecast_inputs = (
        monthly_revenue.select("*", *aliased_columns(run_up=baseline))
        .filter(f"months_back < {horizon}")
        .groupBy("product_category", *aliased_columns(month="last_month - months_back"))
        .agg(
            *aliased_columns(
                actual="max(revenue) FILTER (WHERE years_back = 0)",
                level="max(run_up) FILTER (WHERE years_back = 0)",
                past_revenue=f"sum(revenue) {prior_years_filter}",
                past_level=f"sum(run_up) {prior_years_filter}",
            )
        )
    )
    month_window = "OVER (PARTITION BY month)"
    overall_index = f"coalesce(double(sum(past_revenue) {month_window}) / sum(past_level) {month_window}, 1)"
    category_index = f"coalesce(double(past_revenue) / past_level, {overall_index})"
    category_index = f"least(greatest({category_index}, {overall_index} / {_CATEGORY_SEASONALITY_RANGE}), {overall_index} * {_CATEGORY_SEASONALITY_RANGE})"
    seasonal_index = f"({_CATEGORY_SEASONALITY_WEIGHT} * {category_index} + {1 - _CATEGORY_SEASONALITY_WEIGHT} * {overall_index})"
    return forecast_inputs.select(
        "product_category",
        *aliased_columns(
            month_start=periods.first_day("month"),
            actual_revenue="double(actual)",
            forecast_revenue=f"double(level) * {seasonal_index}",
        ),
    )
