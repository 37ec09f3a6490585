"""End-to-end release ingestion: extract workbooks to staging, then load the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from codeledger.functions.names import DEFAULT_FILE_MARKER
from codeledger.plans.extract import extract_release, extract_workbooks
from codeledger.plans.load import load_release, load_releases
from codeledger.plans.outcomes import LoadReport
from codeledger.sources.database import Database
from codeledger.sources.tables import Staging, Store


def ingest_release(
    spark: SparkSession,
    release_dir: str,
    versao: str,
    staging_root: str,
    destination: str | Store | Database,
    file_marker: str = DEFAULT_FILE_MARKER,
) -> LoadReport:
    """Extract the workbooks under ``release_dir`` and load them into a store or a database.

    Raises ``FileNotFoundError`` if the directory is missing, and ``ReleaseRejected`` with the
    reasons if either step rejects the release. The operation is idempotent.
    """
    extract_release(spark, release_dir, versao, staging_root, file_marker)
    return load_release(spark, staging_root, versao, destination)


def ingest_workbooks(
    files: DataFrame,
    staging: Staging,
    store: Store,
    file_marker: str = DEFAULT_FILE_MARKER,
) -> LoadReport:
    """Ingest every release in ``files``. The report includes both extract and load rejections."""
    extract_outcome = extract_workbooks(files, staging, file_marker)
    load_report = load_releases(
        staging.read(extract_outcome.accepted), store, extract_outcome.accepted
    )
    rejections = extract_outcome.rejections | load_report.rejections
    return LoadReport(
        extract_outcome.releases,
        rejections,
        extract_outcome.fault_table,
        load_report.counts,
    )
