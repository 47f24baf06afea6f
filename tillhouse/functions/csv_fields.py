"""Parsing and validation for the CSV dialect of drop files and staged files.

Each record is a single line. Inside a double-quoted field, commas are literal and quotes are
escaped by doubling. Any other use of a quote is malformed. Spark's CSV reader silently accepts
malformed quoting, but a load must report it.
"""

from tillhouse.functions.sql import matches

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_NEXT_FIELD_TEXT = rf'\G"?((?<="){_QUOTED_TEXT}(?=",)|[^,]*+)"?,'


def _has_quotes(line: str) -> str:
    return f"contains({line}, '\"')"


def is_blank(line: str) -> str:
    """Check whether a line is empty or contains only spaces."""
    return f"(trim({line}) = '')"


def is_well_quoted(line: str) -> str:
    """Check whether every quote in a line encloses a field or is escaped inside one."""
    return f"(NOT {_has_quotes(line)} OR {matches(line, f'{_FIELD}(?:,{_FIELD})*+')})"


def split_fields(line: str) -> str:
    """Split a line into an array of unquoted fields. Malformed quoting is parsed best-effort."""
    extracted = f"regexp_extract_all(concat({line}, ','), r'{_NEXT_FIELD_TEXT}')"
    unescaped = f"""transform({extracted}, field -> replace(field, '""', '"'))"""
    return f"""
        CASE WHEN NOT {_has_quotes(line)} THEN split({line}, ',')
             WHEN contains({line}, '""') THEN {unescaped}
             ELSE {extracted}
        END"""
