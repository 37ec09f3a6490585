"""Validate release folders using the extraction steps, without staging any data."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from codeledger.frames import (
    collect_summary,
    local_frame,
    run_concurrently,
    summarize,
    union_all,
)
from codeledger.functions.names import DEFAULT_FILE_MARKER, is_ignored
from codeledger.operators.layouts import find_layouts, explode_layout_faults
from codeledger.operators.routing import (
    build_manifest,
    route_sheets,
    routing_faults,
    filter_source_sheets,
)
from codeledger.sources.folders import scan_release
from codeledger.sources.scratch import materialize, scratch_scope
from codeledger.sources.tables import PartitionedTable, fault_table
from codeledger.sources.workbooks import decode_sheets

log = logging.getLogger(__name__)

_COUNT_COLUMNS = [
    "n_files",
    "n_ignored",
    "n_unroutable",
    "n_sources",
    "n_lists",
    "n_faulty",
]
READINESS_SCHEMA = {
    "versao": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "ready": "boolean",
}
_MANIFEST_SCHEMA = {
    **dict.fromkeys(["versao", "tabela", "path", "sheet_name"], "string"),
    **dict.fromkeys(["position", "piece", "n_pieces"], "bigint"),
}


class InspectionResult(NamedTuple):
    """All routed sheets with file-level faults, the source sheet layouts, and the combined faults."""

    routed: DataFrame
    layouts: DataFrame
    faults: DataFrame


def get_manifest_table(spark: SparkSession, report_dir: str) -> PartitionedTable:
    path = f"{report_dir}/manifest"
    return PartitionedTable(
        spark, path, _MANIFEST_SCHEMA, ["versao"], sort_by=["position"]
    )


@scratch_scope()
def check_release_folder(
    spark: SparkSession,
    release_dir: str,
    versao: str,
    report_dir: str,
    mark: str = DEFAULT_FILE_MARKER,
) -> Row:
    """Run ``check_workbooks`` on the files under ``release_dir`` and return the readiness row.

    Raises ``FileNotFoundError`` if the folder does not exist.
    """
    files = scan_release(spark, release_dir, versao)
    releases = local_frame(spark, [(versao,)], {"versao": "string"})
    (readiness,) = check_workbooks(files, report_dir, mark, releases)
    return readiness


@scratch_scope()
def check_workbooks(
    files: DataFrame,
    report_dir: str,
    mark: str = DEFAULT_FILE_MARKER,
    releases: DataFrame | None = None,
) -> list[Row]:
    """Return one ``READINESS_SCHEMA`` row for each of ``releases`` (default: those in ``files``).

    Extraction accepts a release if and only if it is ``ready``. Each release's source sheets and
    faults overwrite its partitions of the ``manifest`` and ``faults`` tables in ``report_dir``.
    """
    spark = files.sparkSession
    releases = files if releases is None else releases
    inspection = inspect_workbooks(files, mark, releases)
    readiness = collect_summary(_compute_readiness(files, releases, inspection, mark))
    checked_releases = {row.versao for row in readiness}
    releases_with_sources = {row.versao for row in readiness if row.n_sources}
    failed_releases = {row.versao for row in readiness if not row.ready}
    manifest = get_manifest_table(spark, report_dir)
    faults = fault_table(spark, report_dir)
    write_tasks = [
        lambda: manifest.replace_releases(
            build_manifest(filter_source_sheets(inspection.routed)),
            releases_with_sources,
            of=checked_releases,
        ),
        lambda: faults.replace_releases(
            inspection.faults, failed_releases, of=checked_releases
        ),
    ]
    run_concurrently(spark, write_tasks)
    log.info(
        "%d of %d releases have faults, listed in %s",
        len(failed_releases),
        len(checked_releases),
        faults.path,
    )
    return readiness


def inspect_workbooks(
    files: DataFrame, mark: str, releases: DataFrame
) -> InspectionResult:
    """Scan every data sheet in full for faults, also flagging ``releases`` with no source sheet."""
    listing, rows = decode_sheets(files, mark)
    routed = route_sheets(listing, mark)
    layouts = materialize(find_layouts(filter_source_sheets(routed), rows), "layouts")
    faults = union_all(
        [routing_faults(releases, routed), explode_layout_faults(layouts)]
    )
    columns = ["versao", "path", "sheet_name", "fault", "scope", "subject"]
    return InspectionResult(routed, layouts, faults.select(columns))


def _compute_readiness(
    files: DataFrame, releases: DataFrame, inspection: InspectionResult, mark: str
) -> DataFrame:
    metric_inputs = [
        releases.select("versao"),
        files.selectExpr("versao", f"{is_ignored('path', mark)} AS is_ignored"),
        inspection.routed.filter("fault IS NOT NULL").selectExpr(
            "versao", "path AS unroutable"
        ),
        inspection.layouts.selectExpr(
            "versao", "tabela", "size(faults) > 0 AS is_faulty"
        ),
    ]
    counts = summarize(
        union_all(metric_inputs),
        ["versao"],
        "count(is_ignored) AS n_files",
        "count_if(is_ignored) AS n_ignored",
        "count(DISTINCT unroutable) AS n_unroutable",
        "count(tabela) AS n_sources",
        "count(DISTINCT tabela) AS n_lists",
        "count_if(is_faulty) AS n_faulty",
    )
    return counts.selectExpr(
        "*", "n_sources > 0 AND n_unroutable = 0 AND n_faulty = 0 AS ready"
    )
