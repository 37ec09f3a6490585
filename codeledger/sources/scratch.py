"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import inputs_fit_broadcast
from codeledger.sources.filesystem import TemporaryFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on the cluster's shared storage and return its path.

    It is deleted when the enclosing ``scratch_scope`` ends, or at application exit if there is none.
    """
    folder = TemporaryFolder(spark, _get_shared_folder(spark), f"codeledger-{label}")
    if cleanup := _scope.get():
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created within the block on exit. Required for long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the table supports column
    pruning and has a known size, which helps Spark choose downstream join strategies.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a reused DataFrame, unless its inputs are so small that recomputing is cheaper."""
    return df if inputs_fit_broadcast(df) else materialize(df, label)
