"""DuckDB reference implementations of the queries, over views named after the exports.

Each file contains one ``SELECT``. An optional first line ``-- uses: a, b`` lists its dependencies.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def has_sql_statement(name: str, folder: Path = _SQL_DIR) -> bool:
    """Return whether ``folder`` contains a SQL file for the query ``name``."""
    return (folder / f"{name}.sql").exists()


def statement(name: str, folder: Path = _SQL_DIR) -> str:
    """Build a single SQL statement for the query ``name``, with its dependencies as CTEs.

    Files are resolved from ``folder`` first, falling back to this package's directory.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        path = folder / f"{cte_name}.sql"
        sql = (path if path.exists() else _SQL_DIR / path.name).read_text(
            encoding="utf-8"
        )
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
