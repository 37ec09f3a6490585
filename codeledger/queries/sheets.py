"""Queries that normalize decoded sheets into typed rows and report on their layouts."""

from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import union_by_target, union_all
from codeledger.model import DEVICES, DRUGS, KEY_COLUMNS, SLICE_COLUMNS, TARGETS, TERMS
from codeledger.operators import assembly, layouts, sheet_census
from codeledger.operators.label_hints import propose_fields
from codeledger.operators.releases import Releases
from codeledger.plans.extract import extract_sheets
from codeledger.queries.copies import copy_staging
from codeledger.sources.inputs import read_table
from codeledger.sources.scratch import create_scratch_folder
from codeledger.sources.tables import PartitionedTable


def sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and labels of each sheet's header row, skipping any preamble."""
    return _read_layouts(spark, data_dir).selectExpr(
        "sheet_id",
        "header_row_idx",
        "array_size(labels) AS n_labels",
        "array_join(labels, '|') AS labels",
    )


def labelled_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all data rows as text, with their original column labels."""
    return layouts.explode_labelled_cells(*_read_rows_and_layouts(spark, data_dir))


def sheet_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each field of a sheet's target tables to its source column."""
    return layouts.build_column_mapping(_read_layouts(spark, data_dir))


def sheet_layout_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every layout error that prevents a sheet from being normalized."""
    faults = layouts.explode_layout_faults(_read_layouts(spark, data_dir))
    return faults.selectExpr("sheet_id", "scope", "fault", "subject", *SLICE_COLUMNS)


def assemble_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid sheets of any layout into one typed core table with row hashes."""
    return assembly.assemble_rows(*_read_rows_and_layouts(spark, data_dir), TERMS)


def assemble_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drug extension table from the valid drug sheets."""
    return assembly.assemble_rows(*_read_rows_and_layouts(spark, data_dir), DRUGS)


def assemble_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device extension table from all valid sheets of the device list."""
    return assembly.assemble_rows(*_read_rows_and_layouts(spark, data_dir), DEVICES)


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable date cells that normalization silently converts to null."""
    return assembly.find_unparsed_dates(*_read_rows_and_layouts(spark, data_dir))


def extra_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the core rows with their unmapped columns as JSON, and read those values back."""
    rows = assembly.assemble_with_extras(*_read_rows_and_layouts(spark, data_dir))
    path = create_scratch_folder(spark, "terms-with-extras")
    table = PartitionedTable(
        spark, path, dict(rows.dtypes), ["versao"], SLICE_COLUMNS, KEY_COLUMNS
    )
    table.replace(rows)
    explode_expr = "explode(from_json(extras, 'map<string, string>')) AS (label, value)"
    attributes = table.read().selectExpr("*", explode_expr)
    return attributes.selectExpr(
        *assembly.LINEAGE_COLUMNS, "label", *KEY_COLUMNS, "value"
    )


def sheet_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sheet's raw row count by row type to detect silent data loss."""
    return sheet_census.count_rows_by_type(*_read_rows_and_layouts(spark, data_dir))


def header_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the header layouts of each release."""
    return sheet_census.summarize_header_layouts(
        *_read_rows_and_layouts(spark, data_dir)
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column labels added to or dropped from each code list between consecutive releases."""
    releases = Releases.of(read_table(spark, data_dir, "sheets"))
    return sheet_census.header_drift(_read_layouts(spark, data_dir), releases)


def map_unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely field, if any, for each unknown column label."""
    return propose_fields(
        read_table(spark, data_dir, "sheet_rows"), _read_layouts(spark, data_dir)
    )


def map_partner_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a field for each column label in partner extracts, learning from valid sheets."""
    reference_rows, reference_layouts = _read_rows_and_layouts(spark, data_dir)
    partner_rows = read_table(spark, data_dir, "partner_sheet_rows")
    partner_layouts = layouts.find_layouts(
        read_table(spark, data_dir, "partner_sheets"), partner_rows
    )

    def union_with_prefixed_ids(*dfs: DataFrame) -> DataFrame:
        return union_all(
            df.selectExpr(f"'{index}:' || sheet_id AS sheet_id", "* EXCEPT (sheet_id)")
            for index, df in enumerate(dfs)
        )

    all_layouts = union_with_prefixed_ids(
        layouts.sound(reference_layouts), partner_layouts
    )
    return propose_fields(
        union_with_prefixed_ids(reference_rows, partner_rows), all_layouts
    )


def restage_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sheets into a copy of staging and return the resulting keys and row hashes."""
    staging = copy_staging(spark, data_dir)
    extract_sheets(*_read_sheets_and_rows(spark, data_dir), staging)
    rows = union_by_target(TARGETS, lambda target: staging.table(target).read())
    return rows.selectExpr("target", *KEY_COLUMNS, "row_hash")


def _read_sheets_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sheets"), read_table(
        spark, data_dir, "sheet_rows"
    )


def _read_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.find_layouts(*_read_sheets_and_rows(spark, data_dir))


def _read_rows_and_layouts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sheets, rows = _read_sheets_and_rows(spark, data_dir)
    return rows, layouts.find_layouts(sheets, rows)
