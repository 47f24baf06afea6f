"""Ratios, means and performance bands over exact decimal sums. Division by zero returns null."""

# Minimum fraction of the target for each band, in descending order.
_PERFORMANCE_BANDS = (("On Target", "1"), ("Near Target", "0.8"))
_LOWEST_BAND = "Below Target"


def total(column: str) -> str:
    """Compute an exact sum and cast it to double."""
    return f"double(sum({column}))"


def ratio(numerator: str, denominator: str) -> str:
    """Compute an unrounded ratio."""
    return f"try_divide(double({numerator}), double({denominator}))"


def percent(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage."""
    return ratio(f"100BD * ({numerator})", denominator)


def mean(column: str) -> str:
    """Compute an unrounded mean. Spark's built-in decimal average rounds to six places."""
    return ratio(f"sum({column})", f"count({column})")


def rounded_ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """Divide decimals or integers and round once, half away from zero.

    Decimal division already rounds, and double rounding would turn 0.0049999996 into 0.01.
    Subtracting the remainder first truncates the quotient to an exact `places + 1` decimals.
    """
    step = f"({denominator}) * 0.{'0' * places}1"
    adjusted_numerator = f"({numerator}) - try_mod({numerator}, {step})"
    return f"double(round(try_divide({adjusted_numerator}, {denominator}), {places}))"


def rounded_percent(numerator: str, denominator: str, places: int = 2) -> str:
    """Compute a percentage, rounded once."""
    return rounded_ratio(f"100BD * ({numerator})", denominator, places)


def rounded_mean(column: str) -> str:
    """Compute a mean, rounded once to two decimal places."""
    return rounded_ratio(f"sum({column})", f"count({column})")


def growth_percent(current: str, previous: str) -> str:
    """Compute the percentage change from the previous value, rounded to one decimal place."""
    return rounded_percent(f"{current} - {previous}", previous, places=1)


def performance_band(actual: str, target: str) -> str:
    """Classify `actual / target` using exact comparisons. A null ratio gets the lowest band."""
    signed_actual = (
        f"CASE WHEN {target} > 0 THEN {actual} WHEN {target} < 0 THEN -({actual}) END"
    )
    when_clauses = " ".join(
        f"WHEN {signed_actual} >= {threshold} * abs({target}) THEN '{band}'"
        for band, threshold in _PERFORMANCE_BANDS
    )
    return f"CASE {when_clauses} ELSE '{_LOWEST_BAND}' END"
