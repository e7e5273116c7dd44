"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each is stored in a ``.sql`` file next to its job and reads the input tables by name. They define
the expected results concisely, without regard for scale, and the tests validate the jobs against
them. Within a file, ``@name`` includes the named statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"@([a-z_]+)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named SQL statement exists. Estimates and models have none."""
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Return the named SQL statement with its includes expanded recursively."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", sql)
