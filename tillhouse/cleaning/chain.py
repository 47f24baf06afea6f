"""Cleaning pipeline: deduplicate, validate dates and prices, apply business rules and cast.

Input rows contain `source_file` and the raw columns. An optional `row_id` is passed through.
The pipeline is a single lazy plan with one shuffle, regardless of the number of files.
"""

from pyspark.sql import DataFrame

from tillhouse.functions import parsing
from tillhouse.functions.sales import REGION, UNKNOWN_PRODUCT
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.projection import with_pushdown_barrier, select_wide
from tillhouse.schemas import FACT_COLUMNS, MONEY_COLUMNS, RAW_COLUMNS

# Reject reasons, in the order the checks are applied.
DUPLICATE = "duplicate"
BAD_DATE = "bad_date"
CORRUPT_PRICE = "corrupt_price"
BUSINESS_RULE = "business_rule"

# Only this currency prefix is stripped; a price with any other prefix is treated as corrupt.
CURRENCY_PREFIX = "Rs."
PRICE_WITHOUT_PREFIX = (
    f"if(startswith(unit_price, '{CURRENCY_PREFIX}'),"
    f" substr(unit_price, {len(CURRENCY_PREFIX) + 1}), unit_price)"
)

# Predicates on the columns added by `validate_rows`. A false or null result is a violation.
BUSINESS_RULES = {
    "unit_price": "parsed_price > 0",
    "discount_pct": "parsed_discount BETWEEN 0 AND 100",
    "units_sold": f"abs(parsed_units) < {2**31}",
}

# Cleaning expressions over the output of `validate_rows`. Other columns keep their raw strings.
CLEAN_COLUMN_EXPRS = {
    "txn_date": "parsed_date",
    "month": f"try_cast({parsing.to_bigint('trim(month)')} AS int)",
    "year": f"try_cast({parsing.to_bigint('trim(year)')} AS int)",
    "yearmonth": "concat(substr(date, 7), substr(date, 3, 3))",
    "region": REGION,
    "product_name": f"coalesce(product_name, concat(product_category, '{UNKNOWN_PRODUCT}'))",
    "units_sold": "try_cast(abs(parsed_units) AS int)",
    "unit_price": "parsed_price",
    "discount_pct": "parsed_discount",
    **{name: parsing.to_decimal(f"trim({name})") for name in MONEY_COLUMNS},
    "return_flag": parsing.to_boolean("trim(return_flag)"),
}


def deduplicate(raw_df: DataFrame) -> DataFrame:
    """Remove exact duplicates within each file and record the occurrence count in `copies`.

    Raw values are compared, so rows that only become identical after cleaning are all retained.
    """
    id_columns = _id_columns(raw_df)
    # Spark hashes a single struct much faster than 25 separate string keys.
    return (
        raw_df.groupBy(
            *aliased_columns(row=f"struct(source_file, {', '.join(RAW_COLUMNS)})")
        )
        .agg(
            *aliased_columns(
                **{name: f"min({name})" for name in id_columns}, copies="count(*)"
            )
        )
        .selectExpr(*id_columns, "row.*", "copies")
    )


def validate_rows(df: DataFrame) -> DataFrame:
    """Add the parsed columns used for validation and a `reject_reason` (null for valid rows)."""
    parsed_df = with_pushdown_barrier(
        df,
        parsed_date=parsing.to_day_first_date("date"),
        parsed_price=parsing.to_double(f"trim({PRICE_WITHOUT_PREFIX})"),
        parsed_discount=parsing.to_double("trim(discount_pct)"),
        parsed_units=parsing.to_bigint("trim(units_sold)"),
    )
    reason_expr = f"""
        CASE WHEN parsed_date IS NULL THEN '{BAD_DATE}'
             WHEN parsed_price IS NULL THEN '{CORRUPT_PRICE}'
             WHEN ({" AND ".join(BUSINESS_RULES.values())}) IS NOT TRUE THEN '{BUSINESS_RULE}'
        END"""
    return parsed_df.select("*", *aliased_columns(reject_reason=reason_expr))


def cast_to_fact_schema(
    validated_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Select `passthrough_columns`, then all typed fact columns except `loaded_at`."""
    exprs = {
        name: CLEAN_COLUMN_EXPRS.get(name, name)
        for name in FACT_COLUMNS
        if name != "loaded_at"
    }
    return select_wide(validated_df, *passthrough_columns, **exprs)


def get_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows that pass validation, with their raw columns intact."""
    return validate_rows(deduplicate(raw_df)).filter("reject_reason IS NULL")


def clean(raw_df: DataFrame) -> DataFrame:
    """Deduplicate, validate, repair and cast raw rows into typed sales records."""
    return cast_to_fact_schema(get_valid_rows(raw_df), *_id_columns(raw_df))


def _id_columns(raw_df: DataFrame) -> list[str]:
    return ["row_id"] if "row_id" in raw_df.columns else []
