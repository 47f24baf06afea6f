"""Data quality reports on rejected rows, repaired values and cast failures, per file and value.

Exact duplicates have the same cleaning result, so reports can filter or project their input
before deduplicating.
"""

from pyspark.sql import Column, DataFrame

from tillhouse.cleaning import chain
from tillhouse.functions.fingerprints import fingerprint
from tillhouse.functions.sql import matches, aliased_columns
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.projection import select_wide
from tillhouse.schemas import MONEY_COLUMNS, RAW_COLUMNS

# Maps each report column to the reject reason it counts, after deduplication.
REJECT_COUNTS = {
    "bad_dates_dropped": chain.BAD_DATE,
    "corrupt_prices_dropped": chain.CORRUPT_PRICE,
    "rule_violations": chain.BUSINESS_RULE,
}
REPORT_COUNTS = (
    "rows_raw",
    "rows_clean",
    "rows_rejected",
    "duplicates_removed",
    *REJECT_COUNTS,
)

# Deduplication key, shared only by exact duplicates within the same file.
ROW_FINGERPRINT = fingerprint(["source_file", *RAW_COLUMNS])

# Columns where a failed cast produces null instead of rejecting the row.
_LENIENT_NUMBERS = ("month", "year", *MONEY_COLUMNS)
_LENIENT_COLUMNS = (*_LENIENT_NUMBERS, "return_flag")
# Values matching this pattern cast successfully in every lenient numeric column.
_SAFE_NUMBER = r"-?+\d{1,9}+(?:\.\d*+)?+"

_FIRST_RAW_VALUE = "min_by(raw_value, row_id) FILTER (WHERE raw_value IS NOT NULL)"


def report_count_aggregates() -> list[Column]:
    """Build the `REPORT_COUNTS` aggregates for distinct rows with `copies` and `reject_reason`."""
    valid_count = "count_if(reject_reason IS NULL)"
    return aliased_columns(
        rows_raw="sum(copies)",
        rows_clean=valid_count,
        rows_rejected=f"sum(copies) - {valid_count}",
        duplicates_removed="sum(copies - 1)",
        **{
            name: f"count_if(reject_reason = '{reason}')"
            for name, reason in REJECT_COUNTS.items()
        },
    )


def quality_report(raw_df: DataFrame) -> DataFrame:
    """Count raw, clean and rejected rows per file, splitting rejects by first failed check."""
    return (
        chain.validate_rows(raw_df)
        .groupBy("source_file", "reject_reason", *aliased_columns(row=ROW_FINGERPRINT))
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("source_file")
        .agg(*report_count_aggregates())
    )


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return every rejected row with its original values and `reject_reason`."""
    hashed_df = raw_df.select("*", *aliased_columns(row=ROW_FINGERPRINT))
    duplicates_df = (
        hashed_df.groupBy("row")
        .agg(*aliased_columns(first_id="min(row_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    reason_expr = (
        f"if(row_id > first_id, '{chain.DUPLICATE}', reject_reason) AS reject_reason"
    )
    return (
        chain.validate_rows(
            join_lookup(hashed_df, duplicates_df, ["row"], "left", weight="copies")
        )
        .selectExpr("row_id", "source_file", reason_expr, *RAW_COLUMNS)
        .filter("reject_reason IS NOT NULL")
    )


def rule_violations(raw_df: DataFrame) -> DataFrame:
    """Count business rule violations per file and column. A row can violate multiple rules."""
    rules = chain.BUSINESS_RULES
    stack_args = ", ".join(f"'{name}', {name}, {rule}" for name, rule in rules.items())
    unpivot_expr = (
        f"stack({len(rules)}, {stack_args}) AS (column_name, raw_value, holds)"
    )
    rejected_df = chain.validate_rows(raw_df).filter(
        f"reject_reason = '{chain.BUSINESS_RULE}'"
    )
    return (
        chain.validate_rows(chain.deduplicate(rejected_df))
        .selectExpr("row_id", "source_file", unpivot_expr)
        .filter("holds IS NOT TRUE")
        .groupBy("source_file", "column_name")
        .agg(
            *aliased_columns(
                violations="count(*)",
                missing_values="count_if(raw_value IS NULL)",
                example=_FIRST_RAW_VALUE,
            )
        )
    )


def repaired_values(raw_df: DataFrame) -> DataFrame:
    """Return the original and new value for each repair applied to a valid row."""
    repairs = {
        "region": chain.CLEAN_COLUMN_EXPRS["region"],
        "unit_price": chain.PRICE_WITHOUT_PREFIX,
        "product_name": chain.CLEAN_COLUMN_EXPRS["product_name"],
        "units_sold": "if(parsed_units < 0, string(-parsed_units), units_sold)",
    }
    stack_args = ", ".join(
        f"'{name}', {name}, {repair}" for name, repair in repairs.items()
    )
    unpivot_expr = (
        f"stack({len(repairs)}, {stack_args}) AS (column_name, raw_value, new_value)"
    )
    may_need_repair = (
        f"region != {repairs['region']} OR startswith(unit_price, '{chain.CURRENCY_PREFIX}')"
        " OR product_name IS NULL OR contains(units_sold, '-')"
    )
    return (
        chain.get_valid_rows(raw_df.filter(may_need_repair))
        .selectExpr("row_id", "source_file", unpivot_expr)
        .filter("raw_value IS DISTINCT FROM new_value")
        .select("row_id", "column_name", "source_file", "raw_value", "new_value")
    )


def cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count values in valid rows that become null when cast, per file and column."""
    concat_expr = " || ".join(f"{name} || ','" for name in _LENIENT_NUMBERS)
    all_castable = matches(
        f"({concat_expr})", f"(?:{_SAFE_NUMBER},){{{len(_LENIENT_NUMBERS)}}}"
    )
    may_fail_cast = f"{all_castable} IS NOT TRUE OR {chain.CLEAN_COLUMN_EXPRS['return_flag']} IS NULL"

    null_flags = {
        f"no_{name}": f"{chain.CLEAN_COLUMN_EXPRS[name]} IS NULL"
        for name in _LENIENT_COLUMNS
    }
    stack_args = ", ".join(f"'{name}', {name}, no_{name}" for name in _LENIENT_COLUMNS)
    unpivot_expr = f"stack({len(_LENIENT_COLUMNS)}, {stack_args}) AS (column_name, raw_value, ends_null)"
    return (
        select_wide(
            chain.get_valid_rows(raw_df.filter(may_fail_cast)), "*", **null_flags
        )
        .selectExpr("row_id", "source_file", unpivot_expr)
        .filter("ends_null")
        .groupBy("source_file", "column_name")
        .agg(
            *aliased_columns(
                lost_values="count(raw_value)",
                null_before="count_if(raw_value IS NULL)",
                example=_FIRST_RAW_VALUE,
            )
        )
        .filter("lost_values > 0")
    )
