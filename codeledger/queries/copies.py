"""Create scratch copies of a data folder's tables for jobs that write to them."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from codeledger.frames import run_concurrently
from codeledger.model import TARGETS, Target
from codeledger.operators.releases import filter_by_release
from codeledger.sources.inputs import STORED_TABLES, read_staged, read_table
from codeledger.sources.scratch import create_scratch_folder
from codeledger.sources.tables import Staging, Store


def create_empty_staging(spark: SparkSession) -> Staging:
    return Staging(spark, create_scratch_folder(spark, "staging"))


def copy_staging(
    spark: SparkSession, data_dir: str, versao: str | None = None
) -> Staging:
    """Copy the staged rows of one release, or of all releases if ``versao`` is ``None``."""
    staging, staged = create_empty_staging(spark), read_staged(spark, data_dir)
    if versao is not None:
        staged = {
            target: filter_by_release(df, versao) for target, df in staged.items()
        }
    staging.write(staged)
    return staging


def copy_store(
    spark: SparkSession, data_dir: str, targets: Iterable[Target] = TARGETS
) -> Store:
    store = Store(spark, create_scratch_folder(spark, "store"))
    store.write(
        {
            target: read_table(spark, data_dir, STORED_TABLES[target])
            for target in targets
        }
    )
    return store


def copy_staging_and_store(
    spark: SparkSession, data_dir: str, versao: str
) -> tuple[Staging, Store]:
    """Copy one staged release and the entire store concurrently."""
    copy_tasks = [
        lambda: copy_staging(spark, data_dir, versao),
        lambda: copy_store(spark, data_dir),
    ]
    staging, store = run_concurrently(spark, copy_tasks)
    return staging, store
