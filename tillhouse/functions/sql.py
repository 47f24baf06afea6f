"""Helpers for converting between Python values, SQL expressions and Columns."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape the dollar sign because Spark substitutes ${...} variables before parsing.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def aliased_columns(**expressions: str) -> list[Column]:
    """Build Columns for `select` or `agg`, using each keyword as the alias."""
    return [
        F.expr(f"{expression} AS `{alias}`")
        for alias, expression in expressions.items()
    ]


def literal(value: str | datetime) -> str:
    """Format a string or naive datetime as a SQL literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    return f"'{value.translate(_ESCAPES)}'"


def is_in(expression: str, values: Iterable[str | datetime | None]) -> str:
    """Build an IN predicate that Spark can use to prune files. None matches null."""
    values = list(values)
    literals = ", ".join(literal(value) for value in values if value is not None)
    predicate = f"{expression} IN ({literals})" if literals else "false"
    return (
        f"({predicate} OR {expression} IS NULL)" if None in values else f"({predicate})"
    )


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches a Java regular expression."""
    return f"({text} RLIKE r'^{pattern}\\z')"


def hash_prefixed_key(key: str) -> list[Column]:
    """Return a string key's hash and the key as grouping columns for sort-based aggregation.

    Sorting compares an eight-byte key prefix first, which does not help when all IDs share it.
    """
    return [F.expr(f"xxhash64({key})"), F.col(key)]
