"""Reference SQL definitions of the job outputs, in DuckDB's dialect, over views named after the input tables.

The definitions live in the ``sql`` folders next to the jobs. They favour readability over scalability, so they serve
as both documentation and an independent check. A definition may reference another by name.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_DIRS = ("plans", "streaming")


@cache
def _load_sql_statements() -> dict[str, str]:
    paths = (
        path
        for folder in _SQL_DIRS
        for path in files("linefill").joinpath(folder, "sql").iterdir()
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in paths
        if path.name.endswith(".sql")
    }


def list_definitions() -> list[str]:
    """Return the sorted names of all definitions, including shared intermediate steps."""
    return sorted(_load_sql_statements())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies included as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = _load_sql_statements()[cte_name]
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
            if dependency in _load_sql_statements() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{statement})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
