"""Registry of named queries and their SQL equivalents."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from pulseframe.plans import (
    cleaning,
    distributions,
    evaluation,
    features,
    scoring,
    streams,
    submissions,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        cleaning,
        distributions,
        features,
        submissions,
        training,
        evaluation,
        scoring,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = resources.files(__package__) / "sql"


def sql_statements() -> dict[str, str]:
    """Return the equivalent DuckDB statement for each query that has one, keyed by query name."""
    return {
        name: _read_sql(name)
        for name in QUERIES
        if (_SQL_FOLDER / f"{name}.sql").is_file()
    }


def expand_sql(statement: str) -> str:
    """Replace each ``{name}`` placeholder with the contents of the matching SQL file, as a subquery."""
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"({_read_sql(match[1])})", statement)


def _read_sql(name: str) -> str:
    sql_path = _SQL_FOLDER / f"{name}.sql"
    return expand_sql(
        (
            sql_path if sql_path.is_file() else _SQL_FOLDER / "shared" / sql_path.name
        ).read_text()
    )
