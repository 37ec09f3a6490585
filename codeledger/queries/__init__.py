"""Predefined queries and jobs over a data folder, each a function of ``(spark, data_dir)``.

``sources.inputs`` lists the input tables, which are read-only: a job works on copies in the
cluster's shared folder and reads its result back from its output. Each module has a companion
``*_sql`` module with the equivalent DuckDB SQL, and the tests compare their results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "workbooks",
    "sheets",
    "loading",
    "catalog",
    "history",
    "quality",
    "claims",
    "streams",
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
