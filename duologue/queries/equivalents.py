"""Reference DuckDB SQL for validating query results on small tables.

``sql/<query>.sql`` reads views named after the tables. Its first line may list shared CTEs, as in
``-- uses: entries, stretches``; each is defined in ``sql/terms/`` and may depend on other CTEs.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_USES_DIRECTIVE = "-- uses:"


def load_sql(query_name: str, sql_dir: Path = SQL_FOLDER) -> str:
    """Return a query's SQL as one self-contained statement, including its shared CTEs."""
    ctes: dict[str, str] = {}
    statement = _read(sql_dir / f"{query_name}.sql", ctes)
    definitions = "".join(
        f"{cte_name} AS (\n{sql}),\n" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}result AS (\n{statement})\nSELECT * FROM result"


def _read(path: Path, ctes: dict[str, str]) -> str:
    """Return a file's SQL, recursively adding the CTEs it uses to ``ctes`` in dependency order."""
    sql = path.read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    if first_line.startswith(_USES_DIRECTIVE):
        for cte_name in (
            first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        ):
            if cte_name not in ctes:
                ctes[cte_name] = _read(SQL_FOLDER / "terms" / f"{cte_name}.sql", ctes)
    return sql
