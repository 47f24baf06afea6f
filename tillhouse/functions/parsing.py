"""Strict string parsers. Invalid input returns null instead of raising an error.

Spark's built-in casts accept values that are invalid in a sales file (`NaN`, `1f`, `2024-1-1`,
tabs around a number), so each cast is guarded by a format check.
"""

from collections.abc import Sequence

from tillhouse.functions.sql import is_in, matches

# Fast path: nearly all numbers match the plain pattern and need no range check before casting.
_PLAIN_NUMBER_PATTERN = r"[+-]?+\d{1,18}+(?:\.\d*+)?+"
_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"

# Accepted boolean strings, in lowercase.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _magnitude(text: str) -> str:
    return f"CASE WHEN {matches(text, _NUMBER_PATTERN)} THEN abs(try_cast({text} AS double)) END"


def to_double(text: str) -> str:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    is_finite = f"{matches(text, _PLAIN_NUMBER_PATTERN)} OR {_magnitude(text)} < double('Infinity')"
    return f"CASE WHEN {is_finite} THEN try_cast({text} AS double) END"


def to_decimal(text: str, scale: int = 2) -> str:
    """Parse a decimal with precision 18, rounding half away from zero.

    A magnitude check handles extreme exponents, as rescaling `1e-999999999` would stall the task.
    """
    magnitude = _magnitude(text)
    castable = (
        f"CASE WHEN {matches(text, _PLAIN_NUMBER_PATTERN)} THEN {text}"
        f" WHEN {magnitude} < 1e-9 THEN '0' WHEN {magnitude} < 1e19 THEN {text} END"
    )
    return f"try_cast({castable} AS decimal(18, {scale}))"


def to_bigint(text: str) -> str:
    """Parse a number as a bigint, truncating towards zero."""
    magnitude = _magnitude(text)
    integer_part = f"substring_index({text}, '.', 1)"
    return (
        f"CASE WHEN {matches(text, _PLAIN_NUMBER_PATTERN)} THEN try_cast({integer_part} AS bigint)"
        f" WHEN {magnitude} < 1 THEN 0"
        f" WHEN {magnitude} < 1e18 THEN try_cast(try_cast({text} AS decimal(38, 20)) AS bigint) END"
    )


def to_boolean(
    text: str,
    true_values: Sequence[str] = TRUE_WORDS,
    false_values: Sequence[str] = FALSE_WORDS,
) -> str:
    """Parse a boolean from one of the accepted strings, ignoring case."""
    lowercased = f"lower({text})"
    return (
        f"CASE WHEN {is_in(lowercased, false_values)} THEN false"
        f" WHEN {is_in(lowercased, true_values)} THEN true END"
    )


def to_day_first_date(text: str) -> str:
    """Parse a valid date in strict dd-MM-yyyy format."""
    is_well_formed = matches(text, rf"\d\d-\d\d-{_YEAR_PATTERN}")
    iso_date = f"concat(substr({text}, 7), substr({text}, 3, 4), substr({text}, 1, 2))"
    return f"CASE WHEN {is_well_formed} THEN try_cast({iso_date} AS date) END"


def to_iso_date(text: str) -> str:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return f"CASE WHEN {matches(text, _ISO_DATE_PATTERN)} THEN try_cast({text} AS date) END"


def to_iso_timestamp(text: str) -> str:
    """Parse yyyy-MM-dd HH:mm:ss, with a T or space separator and optional fractional seconds."""
    is_well_formed = matches(
        text, rf"{_ISO_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d++)?+"
    )
    return f"CASE WHEN {is_well_formed} THEN try_cast({text} AS timestamp_ntz) END"
