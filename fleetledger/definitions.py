"""Reference SQL definitions for the jobs.

Each package keeps its statements in a `sql` folder. They use the DuckDB dialect and query views
named after the input tables. They favor readability over performance, and the tests validate the
Spark jobs against them. A first line like `-- uses: current_leads, current_cars` declares
dependencies on other statements.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def _load_statements() -> dict[str, str]:
    sql_dirs = (package / "sql" for package in files("fleetledger").iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def list_statement_names() -> set[str]:
    return set(_load_statements())


def build_query(name: str) -> str:
    """Build a single query for the named statement, with its dependencies as preceding CTEs."""
    statements, ctes = _load_statements(), {}

    def add_cte(cte_name: str) -> None:
        first_line = statements[cte_name].partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{statements[cte_name]})")

    add_cte(name)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
