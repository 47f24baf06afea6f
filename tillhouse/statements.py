"""Reference SQL statements that define the expected query results. Tests run them on DuckDB.

Each is stored next to its query's code as `<package>/sql/<name>.sql`. They favor readability
over scalability. An `${other}` placeholder expands to the statement with that name.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names(*more_roots: Path) -> set[str]:
    """Return the names of all statements in the library and under `more_roots`."""
    return set(_find_statement_paths(more_roots))


def load_statement(name: str, *more_roots: Path) -> str:
    """Load a statement's SQL, recursively expanding references to other statements."""
    sql = _find_statement_paths(more_roots)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_statement(match[1], *more_roots), sql
    )


@cache
def _find_statement_paths(more_roots: tuple[Path, ...]) -> dict[str, Path]:
    roots = (_PACKAGE_DIR, *more_roots)
    return {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
