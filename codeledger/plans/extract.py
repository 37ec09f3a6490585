"""Extract release workbooks into typed staging tables with row hashes.

Parsing is the slow step, so its output is persisted and a failed load can be retried without
parsing again. All validation runs before staging is modified. A release with any fault is rejected
entirely, because the codes of a missing file would otherwise appear deleted from the snapshot.
"""

import logging

from pyspark.sql import DataFrame, Row, SparkSession

from codeledger.frames import collect_summary, run_concurrently, summarize, union_all
from codeledger.functions.names import DEFAULT_FILE_MARKER
from codeledger.functions.text import literal
from codeledger.model import SLICE_COLUMNS, TARGETS
from codeledger.operators.assembly import assemble_rows
from codeledger.operators.layouts import (
    data_rows,
    find_headers,
    find_layouts,
    explode_layout_faults,
    sheet_as_table,
)
from codeledger.operators.releases import Releases
from codeledger.operators.routing import (
    route_sheets,
    routing_faults,
    filter_source_sheets,
)
from codeledger.plans.outcomes import Outcome
from codeledger.sources.folders import scan_release, scan_workbook
from codeledger.sources.scratch import materialize, scratch_scope
from codeledger.sources.tables import Staging
from codeledger.sources.workbooks import decode_sheets

log = logging.getLogger(__name__)


def extract_release(
    spark: SparkSession,
    release_dir: str,
    versao: str,
    staging_root: str,
    file_marker: str = DEFAULT_FILE_MARKER,
) -> None:
    """Stage the workbooks in ``release_dir`` and its subdirectories as release ``versao``.

    Raises ``FileNotFoundError`` for a missing directory and ``ReleaseRejected`` on any fault.
    """
    with scratch_scope():
        files = scan_release(spark, release_dir, versao)
        outcome = extract_workbooks(files, Staging(spark, staging_root), file_marker)
    if not outcome.releases:
        outcome.reject(versao, f"no_sources in {release_dir}")
    outcome.raise_if_rejected()


def extract_workbooks(
    files: DataFrame, staging: Staging, file_marker: str = DEFAULT_FILE_MARKER
) -> Outcome:
    """Stage every release in ``files`` (``path, versao, content``) in a single pass."""
    sheet_listing, raw_rows = decode_sheets(files, file_marker)
    routed_sheets = route_sheets(sheet_listing, file_marker)
    return extract_sheets(
        filter_source_sheets(routed_sheets),
        raw_rows,
        staging,
        routing_faults(files, routed_sheets),
    )


def extract_sheets(
    sheets: DataFrame,
    raw_rows: DataFrame,
    staging: Staging,
    *upstream_faults: DataFrame,
) -> Outcome:
    """Stage sheets that are already decoded and routed.

    Each code list with a sheet overwrites its partition, even if it has no rows. Other partitions
    are untouched. All faults of rejected releases are written to ``staging.faults()``.
    """
    layouts = materialize(find_layouts(sheets, raw_rows), "layouts")
    faults = union_all([explode_layout_faults(layouts), *upstream_faults])
    rejection_reasons, partition_counts = run_concurrently(
        staging.spark,
        [
            lambda: _summarize_faults(faults),
            lambda: _collect_partition_counts(raw_rows, layouts),
        ],
    )
    outcome = Outcome(
        sorted({row.versao for row in [*rejection_reasons, *partition_counts]})
    )
    for versao, reason in sorted(rejection_reasons):
        log.warning("release %s is not staged: %s", versao, reason)
        outcome.reject(versao, reason)

    fault_table = staging.faults()
    accepted_counts = [
        partition
        for partition in partition_counts
        if partition.versao not in outcome.rejections
    ]
    write_tasks = [
        lambda: fault_table.replace_releases(
            faults, outcome.rejections, of=outcome.releases
        ),
        lambda: _write_staging(
            raw_rows,
            Releases(outcome.accepted).restrict(layouts),
            accepted_counts,
            staging,
        ),
    ]
    run_concurrently(staging.spark, write_tasks)
    if outcome.rejections:
        outcome.fault_table = fault_table.path
        log.warning("every fault is listed in %s", fault_table.path)
    return outcome


def read_sheet(spark: SparkSession, workbook_path: str, sheet_name: str) -> DataFrame:
    """Read one sheet's data rows as strings under its own header labels, to inspect the source."""
    sheet_listing, raw_rows = decode_sheets(scan_workbook(spark, workbook_path))
    sheet = sheet_listing.filter(
        f"sheet_name = {literal(sheet_name)} AND error IS NULL"
    )
    return sheet_as_table(raw_rows, find_headers(sheet, raw_rows))


def _write_staging(
    raw_rows: DataFrame,
    layouts: DataFrame,
    partition_counts: list[Row],
    staging: Staging,
) -> None:
    partitions_by_target = {
        target: partitions
        for target in TARGETS
        if (
            partitions := [
                partition
                for partition in partition_counts
                if target.is_fed_by(partition.tabela)
            ]
        )
    }
    staging.write(
        {
            target: assemble_rows(raw_rows, layouts, target)
            for target in partitions_by_target
        }
    )
    for target, partitions in partitions_by_target.items():
        table = staging.table(target)
        empty_partitions = [
            table.partition_of(partition)
            for partition in partitions
            if partition.n_rows == 0
        ]
        table.replace_with_nothing(empty_partitions)
        log.info(
            "staged %d %s rows",
            sum(partition.n_rows for partition in partitions),
            target.name,
        )


def _summarize_faults(faults: DataFrame) -> list[Row]:
    """Summarize faults by release, fault type and field, with a count and an example for each."""
    field_expr = "IF(fault IN ('missing_field', 'ambiguous_field'), concat(scope, '.', subject), NULL)"
    fault_counts = summarize(
        faults,
        ["versao", f"concat_ws(' ', fault, {field_expr}) AS kind"],
        "count(*) AS n",
        "min(concat(path, coalesce(concat(' [', sheet_name, ']'), ''))) AS example",
    )
    count_suffix_expr = "IF(n > 1, concat('and ', n - 1, ' more'), NULL)"
    cause_expr = (
        f"concat_ws(' ', kind, concat('in ', example), {count_suffix_expr}) AS cause"
    )
    return collect_summary(fault_counts.selectExpr("versao", cause_expr))


def _collect_partition_counts(raw_rows: DataFrame, layouts: DataFrame) -> list[Row]:
    """Collect the data row count for each release and code list that has a sheet."""
    unit_counts = data_rows(raw_rows, layouts, *SLICE_COLUMNS).selectExpr(
        *SLICE_COLUMNS, "1 AS n"
    )
    zero_counts = layouts.selectExpr(*SLICE_COLUMNS, "0 AS n")
    return collect_summary(
        summarize(unit_counts.union(zero_counts), SLICE_COLUMNS, "sum(n) AS n_rows")
    )
