"""Detect sheet headers, map their labels to fields and validate the resulting layouts.

All sheets share one DataFrame of ``sheet_id, row_idx, cells``, with labels stored as data rather
than column names. This lets one query plan handle any number of sheets and layouts, and keeps
labels case-sensitive.
"""

from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.functions.text import is_blank, literal, literal_array, trim_label
from codeledger.model import TARGETS, Field, Target
from codeledger.operators.joins import join_lookup

# A header must start with this prefix and be within the first HEADER_SEARCH_ROWS non-empty rows.
HEADER_PREFIX = "Código"
HEADER_SEARCH_ROWS = 8

HAS_FIRST_CELL = f"NOT {is_blank('get(cells, 0)')}"
_HAS_DISTINCT_LABELS = "array_distinct(labels) = labels"


def _field_struct_sql(target: Target, field: Field) -> str:
    return f"""struct(
        {literal(target.tabela)} AS tabela, '{target.name}' AS target, '{field.name}' AS field,
        {field.required} AS required, {literal_array(field.accepted_labels)} AS accepted)"""


_ALL_FIELDS = ", ".join(
    _field_struct_sql(target, field) for target in TARGETS for field in target.fields
)

# Lists each field that applies to a sheet, with its matching labels. Needs ``tabela`` and ``labels``.
FIELD_MATCHES = f"""transform(
    filter(array({_ALL_FIELDS}), f -> f.tabela IS NULL OR f.tabela = tabela),
    f -> struct(
        f.target AS target, f.field AS field, f.required AS required,
        filter(labels, label -> array_contains(f.accepted, label)) AS matches))"""
UNKNOWN_LABELS = f"array_except(labels, flatten({FIELD_MATCHES}.matches))"


def _fault_struct_sql(scope: str, fault: str, subject: str) -> str:
    return f"struct({scope} AS scope, '{fault}' AS fault, {subject} AS subject)"


_DUPLICATE_LABEL_FAULTS = f"""transform(
    array_distinct(filter(labels, (label, index) -> array_position(labels, label) <= index)),
    label -> {_fault_struct_sql("'sheet'", "repeated_label", "label")})"""
_FIELD_FAULTS = f"""array_compact(transform({FIELD_MATCHES}, m -> CASE
    WHEN m.required AND size(m.matches) = 0 THEN {_fault_struct_sql("m.target", "missing_field", "m.field")}
    WHEN size(array_distinct(m.matches)) > 1 THEN {_fault_struct_sql("m.target", "ambiguous_field", "m.field")}
    END))"""
_FAULTS = f"""IF(labels IS NULL,
    array({_fault_struct_sql("'sheet'", "no_header", "''")}),
    concat({_DUPLICATE_LABEL_FAULTS}, {_FIELD_FAULTS}))"""


def find_headers(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``header_row_idx`` and ``labels`` to every sheet.

    ``labels`` holds the trimmed header cells before the first null, or is null if there is no
    header. Spark also applies the row number limit before the shuffle, so each task shuffles only
    a few rows per sheet, regardless of sheet size.
    """
    candidates = (
        rows.filter("exists(cells, cell -> cell IS NOT NULL)")
        .selectExpr(
            "sheet_id",
            "row_idx",
            f"IF(startswith(get(cells, 0), {literal(HEADER_PREFIX)}), cells, NULL) AS header",
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY sheet_id ORDER BY row_idx) AS row_no"
        )
        .filter(f"row_no <= {HEADER_SEARCH_ROWS} AND header IS NOT NULL")
    )
    first_null_position = "array_position(concat(transform(header, cell -> cell IS NULL), array(true)), true)"
    labels = f"transform(slice(header, 1, int({first_null_position}) - 1), cell -> {trim_label('cell')})"
    headers = summarize(
        candidates,
        ["sheet_id"],
        "min(row_idx) AS row_idx",
        "min_by(header, row_idx) AS header",
    ).selectExpr("sheet_id", "row_idx AS header_row_idx", f"{labels} AS labels")
    return sheets.join(headers, "sheet_id", "left")


def find_layouts(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Find the headers of routed sheets and validate them against their targets, adding ``faults``."""
    return find_headers(sheets, rows).selectExpr("*", f"{_FAULTS} AS faults")


def sound(layouts: DataFrame) -> DataFrame:
    """Return the sheets that passed layout validation and can be normalized."""
    return layouts.filter("size(faults) = 0")


def data_rows(rows: DataFrame, layouts: DataFrame, *layout_exprs: str) -> DataFrame:
    """Return rows below the header with a non-blank first cell, plus the sheet's ``layout_exprs``."""
    lookup = layouts.selectExpr("sheet_id", "header_row_idx", *layout_exprs)
    joined = join_lookup(
        rows.filter(HAS_FIRST_CELL), lookup, ["sheet_id"], reduced=True
    )
    return joined.filter("row_idx > header_row_idx").drop("header_row_idx")


def explode_labelled_cells(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Unpivot raw cells to one row per data row and label, skipping sheets with duplicate labels."""
    return (
        data_rows(rows, layouts.filter(_HAS_DISTINCT_LABELS), "labels")
        .selectExpr(
            "sheet_id", "row_idx", "cells", "posexplode(labels) AS (position, label)"
        )
        .selectExpr(
            "sheet_id", "row_idx", "position", "label", "get(cells, position) AS value"
        )
    )


def sheet_as_table(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Return the data rows of the single sheet in ``layout``, with one string column per label."""
    headers = layout.filter(_HAS_DISTINCT_LABELS).select("labels").take(2)
    if len(headers) != 1:
        raise ValueError(
            "expected one readable data sheet with a header of distinct labels"
        )
    labels = headers[0].labels
    cell_exprs = (f"get(cells, {position})" for position in range(len(labels)))
    return data_rows(rows, layout).selectExpr(*cell_exprs).toDF(*labels)


def build_column_mapping(layouts: DataFrame) -> DataFrame:
    """For each sheet with a header, map each applicable field to its unique matching column, if any."""
    unique_match = "IF(size(matches) = 1, get(matches, 0), NULL)"
    return (
        layouts.filter("labels IS NOT NULL")
        .selectExpr("sheet_id", "labels", f"inline({FIELD_MATCHES})")
        .selectExpr(
            "sheet_id",
            "target",
            "field",
            "required",
            "size(matches) AS n_matches",
            f"int(array_position(labels, {unique_match})) - 1 AS position",
            f"{unique_match} AS label",
        )
    )


def explode_layout_faults(layouts: DataFrame) -> DataFrame:
    """Return one row per fault, with the sheet's metadata columns and ``scope, fault, subject``."""
    return layouts.selectExpr(
        "* EXCEPT (header_row_idx, labels, faults)", "inline(faults)"
    )
