"""Recovery drills: inject a failure at a chosen point in a real job to test restarting it."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from codeledger.functions.names import DEFAULT_FILE_MARKER
from codeledger.model import TERMS, TargetFrames, Target
from codeledger.plans.extract import extract_workbooks
from codeledger.plans.load import load_releases
from codeledger.sources.tables import PartitionedTable, Staging, Store, StoredTable

log = logging.getLogger(__name__)

_INJECTED_FAILURE_MESSAGE = "stopped for a recovery drill"


def fail_load_after_core(staged: TargetFrames, store: Store) -> None:
    """Load ``staged``, failing after all core rows commit and before any extension is written."""
    with _expect_injected_failure("load"):
        load_releases(
            staged, _StoreWithFailingExtensions(store.spark, store.root, store.buckets)
        )


def fail_extract_during_write(
    files: DataFrame, staging: Staging, file_marker: str = DEFAULT_FILE_MARKER
) -> None:
    """Extract ``files``, staging the extensions but failing the core table's tasks mid-write."""
    with _expect_injected_failure("extraction"):
        extract_workbooks(
            files, _StagingWithFailingCore(staging.spark, staging.root), file_marker
        )


@contextmanager
def _expect_injected_failure(job: str) -> Iterator[None]:
    try:
        yield
    except (InterruptedError, PySparkException, Py4JJavaError) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
        log.info("the %s has stopped as planned", job)
    else:
        log.info("the %s had nothing to write at the point where it was to stop", job)


class _FailBeforeWriteTable(StoredTable):
    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)


class _FailDuringWriteTable(PartitionedTable):
    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        # The ID's low 33 bits index a task's rows, so each task writes one row and then fails.
        is_first_row = f"monotonically_increasing_id() % {2**33} = 0"
        last_col = df.columns[-1]
        failing_df = df.withColumn(
            last_col,
            F.expr(
                f"IF({is_first_row}, {last_col}, raise_error('{_INJECTED_FAILURE_MESSAGE}'))"
            ),
        )
        return super()._writer(failing_df, mode)


class _StoreWithFailingExtensions(Store):
    def table(self, target: Target) -> StoredTable:
        table = super().table(target)
        return _FailBeforeWriteTable(**vars(table)) if target.is_extension else table


class _StagingWithFailingCore(Staging):
    def table(self, target: Target) -> PartitionedTable:
        table = super().table(target)
        return _FailDuringWriteTable(**vars(table)) if target is TERMS else table
