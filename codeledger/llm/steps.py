"""Helpers that limit disk usage, partition size and broadcast size in a job's steps."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from codeledger.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20

_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch are held off-heap during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files after each action."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    for setting in _LOW_RESOURCE_SETTINGS.items():
        spark.conf.set(*setting)
    try:
        yield
    finally:
        for setting in original_conf.items():
            spark.conf.set(*setting)


def checkpoint_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage under ``lean_settings`` and read it back.

    Downstream steps can then survive executor loss, and a job needs only as much local disk as
    its largest step.
    """
    with lean_settings(df.sparkSession):
        return materialize(df, label)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, total: int, per_partition: int) -> int:
    """Return the shuffle partition count, raised if needed to fit each in ``per_partition``."""
    return max(get_shuffle_partitions(spark), -(-total // per_partition))


def collect_sum(df: DataFrame, value_expr: str) -> int:
    return df.selectExpr(f"coalesce(sum({value_expr}), 0)").first()[0]


def fits_broadcast(df: DataFrame, row_bytes_expr: str) -> bool:
    """Return whether a materialized DataFrame fits within ``MAX_BROADCAST_BYTES``.

    ``row_bytes_expr`` is a SQL expression for a row's size in the broadcast hash table.
    """
    return collect_sum(df, row_bytes_expr) <= MAX_BROADCAST_BYTES
