"""Load the DuckDB SQL statements stored alongside the queries as independent reference implementations."""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


@cache
def _paths() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def statement_names() -> list[str]:
    """Return the sorted names of all statements and the fragments they include."""
    return sorted(_paths())


def load_statement(name: str) -> str:
    """Read ``<name>.sql``, recursively expanding each ``-- include: <other>`` directive."""
    sql = _paths()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: load_statement(match[1]), sql)
