"""Cell-level reference implementations in DuckDB SQL, for validating queries on small tables.

``sql/<query>.sql`` defines the expected result of the query with that name. It may reference the
input tables by name and the common table expressions (CTEs) in ``sql/shared``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_FOLDER = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(_read_sql_files(_SQL_FOLDER))


def load_statement(name: str) -> str:
    """Return a query's SQL as a self-contained SELECT, prefixed with the shared CTEs it uses."""
    available_ctes = _read_sql_files(_SQL_FOLDER / "shared")
    required_ctes = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", re.sub("--.*", "", sql)):
            if token in available_ctes:
                definition = available_ctes.pop(token)
                collect_dependencies(definition)
                required_ctes[token] = definition

    statement = (_SQL_FOLDER / f"{name}.sql").read_text()
    collect_dependencies(statement)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in required_ctes.items()
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement})"
        if required_ctes
        else statement
    )


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = (entry for entry in folder.iterdir() if entry.name.endswith(".sql"))
    return {entry.name.removesuffix(".sql"): entry.read_text() for entry in sql_files}
