"""Queries that inspect release workbooks, extract them to staging and load them into the store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import local_frame, union_by_target, summarize, union_all
from codeledger.functions.names import DEFAULT_FILE_MARKER, classify_sheet
from codeledger.model import EXTENSION_COLUMNS, EXTENSIONS, KEY_COLUMNS, TARGETS, TERMS
from codeledger.operators import routing
from codeledger.operators.joins import join_lookup
from codeledger.plans import inspection, serving
from codeledger.plans.drills import fail_extract_during_write
from codeledger.plans.extract import extract_workbooks
from codeledger.plans.ingest import ingest_workbooks
from codeledger.queries.copies import copy_store, create_empty_staging
from codeledger.sources.inputs import read_table
from codeledger.sources.scratch import materialize_if_large, create_scratch_folder
from codeledger.sources.tables import Staging, Store
from codeledger.sources.workbooks import decode_sheets, list_sheets

log = logging.getLogger(__name__)


def release_file_inventory(
    spark: SparkSession, data_dir: str, marker: str = DEFAULT_FILE_MARKER
) -> DataFrame:
    """List all release files and classify each by name as read, skipped or rejected."""
    return routing.build_file_inventory(_files(spark, data_dir), marker)


def workbook_sheet_listing(
    spark: SparkSession, data_dir: str, marker: str = DEFAULT_FILE_MARKER
) -> DataFrame:
    """Classify the sheets of every readable workbook as data, cover, index or metadata."""
    sheets = list_sheets(_files(spark, data_dir), marker).filter("position IS NOT NULL")
    role_expr = f"{classify_sheet('sheet_name')} AS role"
    return sheets.selectExpr("path", "position", "versao", "sheet_name", role_expr)


def release_manifest(
    spark: SparkSession, data_dir: str, marker: str = DEFAULT_FILE_MARKER
) -> DataFrame:
    """List each release's source sheets in order, with their code list and part number."""
    routed = routing.route_sheets(list_sheets(_files(spark, data_dir), marker), marker)
    return routing.build_manifest(routing.filter_source_sheets(routed))


def release_routing_faults(
    spark: SparkSession, data_dir: str, marker: str = DEFAULT_FILE_MARKER
) -> DataFrame:
    """Find files, sheets and releases that cannot be routed, as a quick pre-extraction check."""
    files = _files(spark, data_dir)
    listing = materialize_if_large(list_sheets(files, marker), "sheets")
    return routing.routing_faults(files, routing.route_sheets(listing, marker))


def workbook_faults(
    spark: SparkSession, data_dir: str, marker: str = DEFAULT_FILE_MARKER
) -> DataFrame:
    """Return all faults the publisher must fix before extraction, down to column level."""
    files = _files(spark, data_dir)
    return inspection.inspect_workbooks(files, marker, releases=files).faults


def check_release_folder(
    spark: SparkSession,
    data_dir: str,
    marker: str = DEFAULT_FILE_MARKER,
    report_dir: str | None = None,
) -> DataFrame:
    """Check whether each release is ready for extraction, and write its manifest and faults."""
    report_dir = report_dir or create_scratch_folder(spark, "release-check")
    readiness = inspection.check_workbooks(_files(spark, data_dir), report_dir, marker)
    return local_frame(spark, readiness, inspection.READINESS_SCHEMA)


def decode_workbook_cells(
    spark: SparkSession,
    data_dir: str,
    marker: str = DEFAULT_FILE_MARKER,
    report_dir: str | None = None,
) -> DataFrame:
    """Return all non-empty data sheet cells as text, without header detection or type inference.

    Unreadable files are excluded and recorded with their errors in a new ``unreadable`` table
    under ``report_dir``. If there are any, their count and the table path are logged.
    """
    listing, rows = decode_sheets(_files(spark, data_dir), marker)
    errors = listing.filter("error IS NOT NULL")
    unreadable = summarize(errors, ["versao", "path"], "min(error) AS error")
    report_path = f"{report_dir or create_scratch_folder(spark, 'decoding')}/unreadable"
    unreadable.write.parquet(report_path)
    if n_unreadable := unreadable.count():
        log.warning(
            "%d files cannot be read; they are listed in %s", n_unreadable, report_path
        )
    sheets = listing.join(unreadable, "path", "left_anti").select(
        "sheet_id", "path", "sheet_name"
    )
    return (
        join_lookup(rows, sheets, ["sheet_id"])
        .selectExpr(
            "path", "sheet_name", "row_idx", "posexplode(cells) AS (col_idx, value)"
        )
        .filter("value IS NOT NULL")
    )


def extract_release(
    spark: SparkSession, data_dir: str, marker: str = DEFAULT_FILE_MARKER
) -> DataFrame:
    """Extract every release to staging and return the staged terms."""
    return _extract_to_staging(spark, data_dir, marker).table(TERMS).read()


def extract_extensions(
    spark: SparkSession, data_dir: str, marker: str = DEFAULT_FILE_MARKER
) -> DataFrame:
    """Extract every release to staging and return the staged drug and device rows."""
    staging = _extract_to_staging(spark, data_dir, marker)
    extensions = union_by_target(
        EXTENSIONS, lambda target: staging.table(target).read()
    )
    return extensions.selectExpr("target", *KEY_COLUMNS, *EXTENSION_COLUMNS, "row_hash")


def resume_stopped_extract(
    spark: SparkSession, data_dir: str, marker: str = DEFAULT_FILE_MARKER
) -> DataFrame:
    """Simulate a mid-write extraction failure, rerun the job and summarize each staging partition."""
    files = _files(spark, data_dir)
    staging = create_empty_staging(spark)
    fail_extract_during_write(files, staging, marker)
    extract_workbooks(files, staging, marker)

    partition_keys = ["versao", "target", "tabela"]
    written_partitions = [
        (partition[0], target.name, target.tabela or partition[1])
        for target in TARGETS
        for partition in staging.table(target).partitions()
    ]
    partition_stats = summarize(
        union_by_target(TARGETS, lambda target: staging.table(target).read()),
        partition_keys,
        "count(*) AS n_rows",
        "min(row_hash) AS min_hash",
        "max(row_hash) AS max_hash",
    )
    partitions = local_frame(
        spark, written_partitions, dict.fromkeys(partition_keys, "string")
    )
    return partitions.join(partition_stats, partition_keys, "left").fillna(0)


def ingest_release(
    spark: SparkSession, data_dir: str, marker: str = DEFAULT_FILE_MARKER
) -> DataFrame:
    """Ingest every release's workbooks into a copy of the store and return the row counts."""
    store = copy_store(spark, data_dir)
    report = ingest_workbooks(
        _files(spark, data_dir), create_empty_staging(spark), store, marker
    )
    return report.to_frame(spark)


def query_ingested_store(
    spark: SparkSession,
    data_dir: str,
    marker: str = DEFAULT_FILE_MARKER,
    code: tuple[str, str] = ("22", "15000000"),
) -> DataFrame:
    """Ingest every release into a new store and run five common queries against it."""
    store = Store(spark, create_scratch_folder(spark, "store")).create()
    ingest_workbooks(
        _files(spark, data_dir), create_empty_staging(spark), store, marker
    )
    serving.open_for_sql(spark, store.root)
    results = {
        "drugs": serving.drugs(spark, store.root).drop("registro_anvisa"),
        "open": serving.open_codes(spark, store.root, "22").select(
            *KEY_COLUMNS, "termo"
        ),
        "lookup": serving.look_up_code(spark, store.root, *code).select(
            *KEY_COLUMNS, "termo"
        ),
        "diff": serving.latest_changes(spark, store.root).selectExpr(
            *KEY_COLUMNS, "coalesce(new_termo, old_termo) AS termo", "change"
        ),
        "volume": serving.volumes(spark, store.root).selectExpr(
            "'' AS versao", "tabela", "'' AS codigo", "n_rows"
        ),
    }
    return union_all(
        results[name].selectExpr(f"'{name}' AS question", "*") for name in results
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbooks")


def _extract_to_staging(spark: SparkSession, data_dir: str, marker: str) -> Staging:
    staging = create_empty_staging(spark)
    extract_workbooks(_files(spark, data_dir), staging, marker)
    return staging
