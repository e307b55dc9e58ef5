"""The named queries, and the DuckDB SQL that states the result of each where SQL can.

A query is a function of a session and a data folder in the ``queries`` module of a package. Its
SQL, if any, is the file of the same name in that package's ``sql`` folder.
"""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "quality",
    "analytics",
    "models",
    "streaming",
    "sources",
    "operators",
    "storage",
)


def all_queries(packages: Sequence[str] = _PACKAGES) -> dict[str, Query]:
    modules = [import_module(f"forecourt.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """One statement over views named like the data folder's tables, or None if there is none."""
    package = query.__module__.rpartition(".")[0]
    statement = files(package) / "sql" / f"{query.__name__}.sql" if package else None
    if statement is None or not statement.is_file():
        return None
    selections = files("forecourt.operators") / "sql" / "observations.sql"
    return f"{selections.read_text('utf-8')}SELECT * FROM (\n{statement.read_text('utf-8')})"
