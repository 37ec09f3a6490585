"""Small DataFrame helpers shared by all layers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from codeledger.model import Target

Schema = Mapping[str, str]
T = TypeVar("T")

MAX_SUMMARY_ROWS = 500_000


def to_ddl(schema: Schema) -> str:
    """Convert a mapping of column names to types into a Spark DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def summarize(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` using SQL expressions."""
    return df.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_by_target(
    targets: Iterable[Target], build_df: Callable[[Target], DataFrame]
) -> DataFrame:
    """Union one DataFrame per target, adding a leading ``target`` column."""
    return union_all(
        build_df(t).selectExpr(f"'{t.name}' AS target", "*") for t in targets
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, such as a report."""
    rows = list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    return _within_broadcast_limit(df, [df._jdf.queryExecution().optimizedPlan()])


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Return whether the combined inputs of ``df`` are within the session's broadcast threshold."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return _within_broadcast_limit(df, map(inputs.apply, range(inputs.size())))


def _within_broadcast_limit(df: DataFrame, plans: Iterable[JavaObject]) -> bool:
    limit = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return sum(plan.stats().sizeInBytes() for plan in plans) <= limit


def collect_summary(summary_df: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a DataFrame that has a few rows per release or code list.

    A summary scales with the number of table partitions, not the number of codes. Exceeding
    ``limit`` rows means another column was mistaken for a label, and raises ``ValueError``.
    """
    rows = summary_df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"more than {limit} summary rows of {', '.join(summary_df.columns)}"
        )
    return rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
