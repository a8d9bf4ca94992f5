"""Registry of built-in queries and the reference SQL that defines their expected results.

A query is a public function taking `(spark, data_dir)` in a package's `queries` module. If it can be
expressed in SQL, its reference SQL is in that package's `sql` directory. The SQL runs on DuckDB against
the source tables and is independent of the Spark code, so tests can compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "star",
    "reporting",
    "measures",
    "dashboards",
    "analytics",
    "quality",
    "plans",
    "streaming",
    "learning",
)

# The only CTE shared by the SQL files: order lines joined to their order, product and account.
_SHARED_TABLE = "sales_lines"


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = (import_module(f"tillhouse.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql(query: Query, name: str | None = None) -> str | None:
    """Return a query's reference SQL, or None if it has none. `name` overrides the SQL file's stem."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{name or query.__name__}.sql"
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    if _SHARED_TABLE not in sql:
        return sql
    cte_file = resources.files("tillhouse.star") / "sql" / f"{_SHARED_TABLE}.sql"
    return f"WITH {_SHARED_TABLE} AS (\n{cte_file.read_text(encoding='utf-8')})\nSELECT * FROM (\n{sql})"
