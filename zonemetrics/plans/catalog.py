"""Look up predefined queries and their SQL statements by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

AREAS = ("zones", "intake", "lifecycle", "cache", "telemetry", "learning")

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent


def get_named_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load the DuckDB statement for each query that has a SQL equivalent, keyed by query name.

    Statements read from views named after the input tables. Each ``${name}`` placeholder expands to the
    subquery in ``subqueries/name.sql``.
    """
    return {
        path.stem: _expand_subqueries(path)
        for area in AREAS
        for path in sorted((_ROOT / area).glob("*.sql"))
    }


def _expand_subqueries(path: Path) -> str:
    def load_subquery(match: re.Match) -> str:
        return (
            "(\n" + _expand_subqueries(_ROOT / "subqueries" / f"{match[1]}.sql") + ")"
        )

    return re.sub(r"\$\{(\w+)\}", load_subquery, path.read_text())
