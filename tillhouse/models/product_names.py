"""Impute missing product names from each sale's category, price and cost."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sales import HAS_KNOWN_PRODUCT
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import Lookup
from tillhouse.reports.base import priced_sales


def _log_bin(value: str, width: float) -> str:
    """Build SQL for the log-scale bin index of a positive value, with relative bin size `width`."""
    return f"floor(ln({value}) / {width})"


_YEAR = "year(txn_date)"
_COST_RATIO = "double(cost_per_unit) / unit_price"

# Grids from fine to coarse. Prices drift from year to year; the cost-to-price ratio does not.
_GRIDS = (
    (_log_bin(_COST_RATIO, 0.002), _log_bin("unit_price", 0.1)),
    (_log_bin(_COST_RATIO, 0.01), _log_bin("unit_price", 0.45)),
    (_YEAR, _log_bin("cost_per_unit", 0.02)),
    (_YEAR, _log_bin("unit_price", 0.02)),
    (_log_bin("unit_price", 0.1),),
    (),
)


def suggest_names(fact: DataFrame, tested_from: date) -> DataFrame:
    """Predict a `suggested_name` for every unnamed sale and for a holdout set of named sales.

    Named sales on or after `tested_from` are held out. Earlier ones are binned into several grids
    over price and cost. A sale gets the most frequent name in its finest cell that has training
    data for its category. This approximates a nearest-neighbour search with equi-joins, without
    comparing each sale with every product.
    """
    output_columns = ["transaction_id", "source_file", "txn_date", "product_category"]
    cells = {
        f"cell_{level}": _grid_cell_id(level, axes) for level, axes in enumerate(_GRIDS)
    }
    sales = priced_sales(fact, "product_category IS NOT NULL").select(
        *output_columns,
        *aliased_columns(
            known_name=f"if({HAS_KNOWN_PRODUCT}, product_name, NULL)", **cells
        ),
    )
    is_training = (
        f"known_name IS NOT NULL AND txn_date < DATE '{tested_from.isoformat()}'"
    )
    name_lookup = Lookup(
        sales.filter(is_training)
        .select(
            "product_category", "known_name", F.explode(F.array(*cells)).alias("cell")
        )
        .filter("cell IS NOT NULL")
        .groupBy("product_category", "cell", "known_name")
        .count()
        .groupBy("product_category", "cell")
        .agg(
            *aliased_columns(
                winner="min(struct(-count, known_name)).known_name", votes="sum(count)"
            )
        ),
        keys=["product_category", "cell"],
        weight="votes",
    )

    to_predict = sales.filter(f"({is_training}) IS NOT TRUE")
    for cell in cells:
        to_predict = name_lookup.join(
            to_predict.withColumnRenamed(cell, "cell"), "left"
        )
        to_predict = to_predict.drop("cell", "votes").withColumnRenamed(
            "winner", f"winner_{cell}"
        )
    suggestion = F.coalesce(*(f"winner_{cell}" for cell in cells))
    return to_predict.select(
        *output_columns, "known_name", suggestion.alias("suggested_name")
    )


def _grid_cell_id(level: int, axes: tuple[str, ...]) -> str:
    """Build SQL for a sale's hashed cell id in one grid. The id is null if any axis is null."""
    has_all_axes = " AND ".join(["true", *(f"{axis} IS NOT NULL" for axis in axes)])
    return (
        f"CASE WHEN {has_all_axes} THEN xxhash64({', '.join([str(level), *axes])}) END"
    )
