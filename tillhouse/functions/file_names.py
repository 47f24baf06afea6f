"""Extract metadata from drop file names, usually formatted as yyyy_MM_<branch>_sales.csv."""

_MONTH_PREFIX = r"^\d{4}_(?:0[1-9]|1[0-2])_"


def _has_month_prefix(name: str) -> str:
    return f"{name} RLIKE r'{_MONTH_PREFIX}'"


def file_month_number(name: str) -> str:
    """Return the file name's month, numbered as in `periods.month_number`, or null if absent."""
    month_number = f"int(substr({name}, 1, 4)) * 12 + int(substr({name}, 6, 2)) - 1"
    return f"CASE WHEN {_has_month_prefix(name)} THEN {month_number} END"


def file_month_label(name: str) -> str:
    """Return the file name's yyyy_MM prefix, or 'undated' if absent."""
    return f"CASE WHEN {_has_month_prefix(name)} THEN substr({name}, 1, 7) ELSE 'undated' END"


def file_branch(name: str) -> str:
    """Extract the branch from a file name, or return null if the name is nonstandard."""
    pattern = rf"{_MONTH_PREFIX}([A-Za-z0-9]+)_sales\.csv\z"
    return f"nullif(regexp_extract({name}, r'{pattern}'), '')"
