"""Reference DuckDB SQL for each job's expected output over the input tables.

The statements live in each package's ``sql`` folder. They favour clarity over scalability, and the tests
validate the Spark jobs against them. A statement may reference another statement by name.
"""

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_load_sql_statements())


def sql(name: str) -> str:
    """Build a self-contained query for a statement, with its dependencies as common table expressions."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    referenced_tables = re.findall(
        r"\b(?:FROM|JOIN) (\w+)", _load_sql_statements()[name]
    )
    sources = [
        source for source in referenced_tables if source in _load_sql_statements()
    ]
    return [
        dependency for source in sources for dependency in _resolve_dependencies(source)
    ] + [name]


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
