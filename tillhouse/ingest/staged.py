"""Parse staged lines and validate their values against the fact table schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import parsing
from tillhouse.functions.csv_fields import is_blank, is_well_quoted, split_fields
from tillhouse.functions.sql import is_in, literal, matches, aliased_columns
from tillhouse.operators.projection import with_pushdown_barrier, select_wide
from tillhouse.schemas import FACT_COLUMNS, MONEY, TEXT_LIMITS

# Strings that are loaded as null, whether quoted or not.
NULL_MARKERS = ("", "NULL", "null")

WITHIN_TEXT_LIMITS = " AND ".join(
    f"(length({name}) > {limit}) IS NOT TRUE" for name, limit in TEXT_LIMITS.items()
)

_CONVERSIONS = {
    "date": parsing.to_iso_date,
    "timestamp_ntz": parsing.to_iso_timestamp,
    "int": lambda expr: f"try_cast({parsing.to_decimal(expr, scale=0)} AS int)",
    "double": parsing.to_double,
    MONEY: parsing.to_decimal,
    "boolean": lambda expr: parsing.to_boolean(
        expr, (*parsing.TRUE_WORDS, "on"), (*parsing.FALSE_WORDS, "off")
    ),
}

# The standard format for each type. A matching value is guaranteed to be valid.
_FAST_PATH_DATE = (
    r"[12]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_FAST_PATH_AMOUNT = r"-?+\d{1,15}+(?:\.\d++)?+"
_FAST_PATH_PATTERNS = {
    "date": _FAST_PATH_DATE,
    "timestamp_ntz": rf"{_FAST_PATH_DATE}[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?+",
    "int": r"-?+\d{1,9}+",
    "double": _FAST_PATH_AMOUNT,
    MONEY: _FAST_PATH_AMOUNT,
    "boolean": "(?i:false|true)",
}


def matches_fast_path(line: str) -> str:
    """Build a SQL predicate for lines whose fields are all in standard format, and so are valid."""

    def field_pattern(name: str, dtype: str) -> str:
        if limit := TEXT_LIMITS.get(name):
            return f'(?:"(?:[^"]|""){{0,{limit}}}+"|[^",]{{0,{limit}}}+)'
        return f"(?:{_FAST_PATH_PATTERNS[dtype]})?"

    return matches(
        line,
        ",".join(field_pattern(name, dtype) for name, dtype in FACT_COLUMNS.items()),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into typed columns, adding `is_blank` and its first error, if any.

    The raw text is retained only for invalid lines.
    """
    passthrough_columns = [name for name in lines.columns if name != "line"]
    split_lines = with_pushdown_barrier(
        lines,
        fields=f"CASE WHEN {is_well_quoted('line')} THEN {split_fields('line')} END",
    )
    cast_exprs = {
        name: _cast_field(name, f"get(fields, {index})")
        for index, name in enumerate(FACT_COLUMNS)
    }
    typed_rows = select_wide(split_lines, "*", **cast_exprs)

    null_flags = f"array({', '.join(f'{name} IS NULL' for name in FACT_COLUMNS)})"
    is_invalid = f"(text, is_null) -> is_null AND NOT {is_in('text', NULL_MARKERS)}"
    # 1-based position of the first invalid field, or 0 for a malformed line.
    error_position = f"""
        CASE WHEN size(fields) IS DISTINCT FROM {len(FACT_COLUMNS)} THEN 0
             ELSE int(nullif(array_position(zip_with(fields, {null_flags}, {is_invalid}), true), 0))
        END"""
    column_name = f"get(array({', '.join(map(literal, FACT_COLUMNS))}), fault - 1)"
    error_kind = f"""
        CASE WHEN fault = 0 THEN 'malformed'
             WHEN {is_in(column_name, TEXT_LIMITS)} THEN 'too_long'
             WHEN fault > 0 THEN 'bad_value'
        END"""
    return with_pushdown_barrier(typed_rows, fault=error_position).select(
        *passthrough_columns,
        *FACT_COLUMNS,
        *aliased_columns(
            is_blank=is_blank("line"),
            error_kind=error_kind,
            column_name=column_name,
            bad_value="get(fields, fault - 1)",
            line="if(fault IS NULL, NULL, line)",
        ),
    )


def get_loadable_rows(sales: DataFrame) -> DataFrame:
    """Return the rows a bulk load of these typed sales would store, without a CSV round trip."""
    text_columns = {name: F.expr(_null_if_marker(name)) for name in TEXT_LIMITS}
    return sales.filter(WITHIN_TEXT_LIMITS).withColumns(text_columns)


def _null_if_marker(expr: str) -> str:
    return f"if({is_in(expr, NULL_MARKERS)}, NULL, {expr})"


def _cast_field(name: str, expr: str) -> str:
    """Build SQL to cast a field to its column type. Null markers and invalid values become null."""
    if name in TEXT_LIMITS:
        return (
            f"if(length({expr}) > {TEXT_LIMITS[name]}, NULL, {_null_if_marker(expr)})"
        )
    return _CONVERSIONS[FACT_COLUMNS[name]](expr)
