"""Independent reference implementations of the queries in DuckDB SQL, over views named after the extract files.

A statement can declare dependencies on other statements in its first line, e.g. ``-- uses: silver_orders``.
``-- uses: orders_upsert AS customer_orders, gold_obt`` runs the second over the result of the first.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PREFIX = "-- uses: "


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Return self-contained SQL for the query ``name``, with its dependencies inlined as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE_PREFIX):
        return sql
    dependencies, _, body = sql.removeprefix(_USES_DIRECTIVE_PREFIX).partition("\n")
    ctes = (
        f"{tokens[-1]} AS (\n{statement(tokens[0])})"
        for tokens in map(str.split, dependencies.split(","))
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})\n"
