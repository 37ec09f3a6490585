"""Normalize sheets of any layout into typed, fingerprinted rows for a target table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from codeledger.functions.dates import parse_date
from codeledger.functions.fingerprint import fingerprint
from codeledger.functions.text import is_blank, literal, literal_array
from codeledger.model import KEY_COLUMNS, SLICE_COLUMNS, TERMS, Field, Target
from codeledger.operators.layouts import UNKNOWN_LABELS, data_rows, sound

LINEAGE_COLUMNS = ["sheet_id", "row_idx"]


def assemble_rows(
    rows: DataFrame, layouts: DataFrame, target: Target, *sheet_columns: str
) -> DataFrame:
    """Return ``sheet_id, row_idx`` and the target columns for each data row of the valid sheets.

    Text is unchanged and no rows are dropped: the load step validates duplicate keys and nulls.
    ``sheet_columns`` are passed through from each row's sheet.
    """
    cells = _extract_field_cells(
        rows, layouts, target, {name: name for name in sheet_columns}
    )
    return _cast_and_hash(cells, target, *sheet_columns)


def assemble_with_extras(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return core rows with ``extras``, a JSON object of non-blank cells not mapped to any target.

    ``extras`` is excluded from the fingerprint.
    """
    positions_sql = f"""transform({UNKNOWN_LABELS},
        label -> struct(label AS label, int(array_position(labels, label)) - 1 AS position))"""
    entries_sql = "transform(extra_at, e -> struct(e.label AS label, get(cells, e.position) AS value))"
    extras_sql = f"to_json(map_from_entries(filter({entries_sql}, e -> NOT {is_blank('e.value')})))"
    cells = _extract_field_cells(rows, layouts, TERMS, {"extra_at": positions_sql})
    return _cast_and_hash(cells, TERMS, f"{extras_sql} AS extras")


def find_unparsed_dates(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the raw values of non-blank date cells that ``assemble_rows`` parses as null."""
    date_columns = [field.name for field in TERMS.content if field.is_date]
    return (
        _extract_field_cells(rows, layouts, TERMS)
        .unpivot([*LINEAGE_COLUMNS, *KEY_COLUMNS], date_columns, "field", "raw_value")
        .filter(f"NOT {is_blank('raw_value')} AND {parse_date('raw_value')} IS NULL")
        .selectExpr(*LINEAGE_COLUMNS, "field", *KEY_COLUMNS, "raw_value")
    )


def _column_index_sql(field: Field) -> str:
    label_sql = (
        f"get(array_intersect(labels, {literal_array(field.accepted_labels)}), 0)"
    )
    return f"int(array_position(labels, {label_sql})) - 1"


def _extract_field_cells(
    rows: DataFrame,
    layouts: DataFrame,
    target: Target,
    sheet_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return data rows with one string column per field. Labels are resolved once per sheet."""
    source_layouts = sound(layouts)
    if target.is_extension:
        source_layouts = source_layouts.filter(f"tabela = {literal(target.tabela)}")
        if "of_list" in rows.columns:
            # Filter early: the join would drop other code lists only after reading their cells.
            rows = rows.filter(f"of_list = {literal(target.tabela)}")
    layout_exprs = {
        f"{field.name}_at": _column_index_sql(field) for field in target.fields
    } | (sheet_exprs or {})
    aliased_exprs = (f"{sql} AS {name}" for name, sql in layout_exprs.items())
    cell_exprs = (
        f"get(cells, {field.name}_at) AS {field.name}" for field in target.fields
    )
    return data_rows(rows, source_layouts, *SLICE_COLUMNS, *aliased_exprs).selectExpr(
        "*", *cell_exprs
    )


def _cast_and_hash(cells: DataFrame, target: Target, *extra_exprs: str) -> DataFrame:
    content_exprs = [
        f"{parse_date(field.name)} AS {field.name}" if field.is_date else field.name
        for field in target.content
    ]
    typed_rows = cells.selectExpr(
        *LINEAGE_COLUMNS, *KEY_COLUMNS, *content_exprs, *extra_exprs
    )
    return typed_rows.selectExpr("*", f"{fingerprint(target)} AS row_hash")
