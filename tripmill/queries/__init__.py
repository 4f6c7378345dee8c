"""Predefined queries over a data directory: functions of `(spark, data_dir)` that return a DataFrame.

Each query reads the input tables and calls an operator or a job with default parameters. Jobs write to a
new directory under `spark.checkpoint.dir`, never to the data directory. Where a result can be expressed in
plain SQL, the constant `NAME_SQL` next to the query `name` holds the equivalent DuckDB query, as an
independent reference to validate against.
"""

import importlib
import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "statistics",
    "serving",
    "loading",
    "publishing",
    "counters",
    "upkeep",
    "demand",
    "zones",
    "riders",
    "streams",
    "estimates",
)


@dataclass(frozen=True)
class Query:
    """A predefined query, with the name of its module and its reference SQL, if any."""

    topic: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the query's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def get_query_catalogue() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    queries = {}
    for topic in TOPICS:
        module = importlib.import_module(f"{__name__}.{topic}")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = Query(
                    topic, member, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
