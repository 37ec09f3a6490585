"""Route each sheet of a release to its code list using only file and sheet names."""

from pyspark.sql import DataFrame

from codeledger.functions.names import (
    DEFAULT_FILE_MARKER,
    file_name,
    classify_file,
    is_combined,
    extract_list_number,
    resolve_sheet_list_number,
    classify_sheet,
)
from codeledger.functions.text import strip_leading_zeros
from codeledger.operators.ranking import assign_range_buckets, number_rows


def build_file_inventory(
    files: DataFrame, file_marker: str = DEFAULT_FILE_MARKER
) -> DataFrame:
    """List each file with its size and the classification and list number derived from its name."""
    name_expr = file_name("path")
    return files.selectExpr(
        "path",
        "versao",
        f"{name_expr} AS file_name",
        f"{classify_file(name_expr, file_marker)} AS verdict",
        f"IF(verdict = 'single', {extract_list_number(name_expr, file_marker)}, NULL) AS tabela",
        "bigint(length(content)) AS n_bytes",
    )


def route_sheets(
    sheet_listing: DataFrame, file_marker: str = DEFAULT_FILE_MARKER
) -> DataFrame:
    """Add each sheet's ``role`` and ``tabela``, and its file's ``fault``, to a sheet listing.

    In the combined workbook, list numbers come from sheet names. Any other file takes its list
    number from the file name and must have exactly one data sheet. A file that cannot be opened is
    ``unreadable``. A ``damaged_sheet`` is detected only if cells were read to build the listing.
    """
    file_window = "OVER (PARTITION BY versao, path)"
    classified = sheet_listing.selectExpr(
        "*",
        f"{classify_sheet('sheet_name')} AS role",
        f"{is_combined('path', file_marker)} AS is_combined",
        f"{resolve_sheet_list_number('path', 'sheet_name', file_marker)} AS tabela",
    )
    fault_expr = f"""CASE
        WHEN count(error) {file_window} > 0 THEN IF(position IS NULL, 'unreadable', 'damaged_sheet')
        WHEN is_combined
            THEN IF(bool_or(role = 'data' AND tabela IS NULL) {file_window}, 'unnumbered_sheet', NULL)
        WHEN count_if(role = 'data') {file_window} != 1 THEN 'sheet_count'
        WHEN tabela IS NULL THEN 'unknown_file' END AS fault"""
    return classified.selectExpr("*", fault_expr).drop("is_combined")


def filter_source_sheets(routed_sheets: DataFrame) -> DataFrame:
    """Return the data sheets of files that have no faults."""
    source_sheets = routed_sheets.filter("role = 'data' AND fault IS NULL")
    return source_sheets.drop("role", "fault", "error", "position")


def find_file_faults(routed_sheets: DataFrame) -> DataFrame:
    """Return ``versao, path, sheet_name, fault`` for each sheet-level or file-level fault."""
    is_sheet_fault = "fault IN ('unnumbered_sheet', 'damaged_sheet')"
    caused_fault = "IF(fault = 'damaged_sheet', error IS NOT NULL, role = 'data' AND tabela IS NULL)"
    return (
        routed_sheets.filter(
            f"NOT {is_sheet_fault} OR ({is_sheet_fault} AND {caused_fault})"
        )
        .selectExpr(
            "versao",
            "path",
            f"IF({is_sheet_fault}, sheet_name, NULL) AS sheet_name",
            "fault",
        )
        .distinct()
    )


def routing_faults(files: DataFrame, routed_sheets: DataFrame) -> DataFrame:
    """Return file faults, plus ``no_sources`` for releases with neither data sheets nor faults."""
    nonempty_releases = (
        routed_sheets.filter("role = 'data' OR fault IS NOT NULL")
        .select("versao")
        .distinct()
    )
    empty_releases = (
        files.select("versao").distinct().join(nonempty_releases, "versao", "left_anti")
    )
    return find_file_faults(routed_sheets).unionByName(
        empty_releases.selectExpr("versao", "'no_sources' AS fault"),
        allowMissingColumns=True,
    )


def build_manifest(source_sheets: DataFrame) -> DataFrame:
    """Number the source sheets within each release and within each of its code lists.

    Sheets are sorted by list number (numerically, at any length), sheet name, then path segments.
    """
    sort_cols = ["n_digits", "digits", "sheet_name", "segments"]
    with_sort_keys = source_sheets.selectExpr(
        "*",
        f"{strip_leading_zeros('tabela')} AS digits",
        "length(digits) AS n_digits",
        "split(path, '/') AS segments",
    )
    rank_groups = {"position": ["versao"], "piece": ["versao", "tabela"]}
    return number_rows(
        assign_range_buckets(with_sort_keys, ["versao", *sort_cols]),
        sort_cols,
        rank_groups,
    ).selectExpr(
        "versao",
        "position",
        "tabela",
        "path",
        "sheet_name",
        "piece",
        "piece_count AS n_pieces",
    )
