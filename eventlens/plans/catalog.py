"""Registry of built-in queries and the DuckDB reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import (
    behaviour,
    dashboards,
    delivery,
    dimensions,
    flat,
    ingest,
    live,
    models,
    quality,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    ingest,
    flat,
    dimensions,
    quality,
    delivery,
    dashboards,
    behaviour,
    live,
    models,
)

_SQL_FOLDER = files(__package__) / "sql"


def discover_queries(module) -> dict[str, Query]:
    """Return the public functions defined in an `AREAS` module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = {
    name: query for module in AREAS for name, query in discover_queries(module).items()
}


def expected_sql(name: str) -> str | None:
    """Return the reference SQL for the query `name`, or None if it has no SQL equivalent."""
    sql_file = _SQL_FOLDER / f"{name}.sql"
    return (
        expand_shared_sql(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_shared_sql(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the subquery in `shared/name.sql`."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({expected_sql(f'shared/{match[1]}')})", sql
    )
