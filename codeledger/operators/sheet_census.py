"""Sheet profiling reports: row counts by type, header layouts and header drift across releases."""

from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.functions.text import is_blank
from codeledger.operators.joins import join_lookup
from codeledger.operators.layouts import HAS_FIRST_CELL, data_rows
from codeledger.operators.releases import Releases
from codeledger.sources.scratch import materialize_if_large


def count_rows_by_type(raw_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Count preamble, blank and data rows per sheet. With the header row, they sum to ``n_rows``.

    ``n_overflow`` counts data rows where a non-blank cell is dropped as its column has no label.
    """
    last_filled_expr = (
        f"array_max(transform(cells, (cell, at) -> IF({is_blank('cell')}, -1, at)))"
    )
    row_profiles = raw_rows.selectExpr(
        "sheet_id",
        "row_idx",
        f"{HAS_FIRST_CELL} AS has_code",
        f"{last_filled_expr} AS last_filled",
    )
    headers = layouts.selectExpr(
        "sheet_id", "header_row_idx", "array_size(labels) AS n_labels"
    )
    is_below_header = "row_idx > header_row_idx"
    counts = summarize(
        join_lookup(row_profiles, headers, ["sheet_id"], reduced=True),
        ["sheet_id"],
        "count(*) AS n_rows",
        "count_if(header_row_idx IS NULL OR row_idx < header_row_idx) AS n_preamble",
        f"count_if({is_below_header} AND NOT has_code) AS n_blank",
        f"count_if({is_below_header} AND has_code) AS n_data",
        f"count_if({is_below_header} AND has_code AND last_filled >= n_labels) AS n_overflow",
    )
    return layouts.select("sheet_id").join(counts, "sheet_id", "left").fillna(0)


def summarize_header_layouts(raw_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Count sheets, code lists and data rows per release and sequence of header labels."""
    layouts = materialize_if_large(layouts, "layouts")
    row_counts = summarize(
        data_rows(raw_rows, layouts), ["sheet_id"], "count(*) AS n_data"
    )
    return summarize(
        layouts.join(row_counts, "sheet_id", "left"),
        ["versao", "coalesce(array_join(labels, '|'), '') AS shape"],
        "count(*) AS n_sheets",
        "count(DISTINCT tabela) AS n_lists",
        "min(tabela) AS first_tabela",
        "coalesce(sum(n_data), 0) AS n_data_rows",
    )


def header_drift(layouts: DataFrame, releases: Releases) -> DataFrame:
    """Return added and dropped labels for code lists with headers in two consecutive releases."""
    layouts = materialize_if_large(layouts, "layouts")
    release_number = releases.number_of("versao")
    # Each release is the new side of one comparison and the old side of the next.
    comparison_sides = layouts.filter("labels IS NOT NULL").selectExpr(
        "tabela",
        "labels",
        f"stack(2, {release_number}, true, {release_number} + 1, false) AS (step, is_new)",
    )
    presence_aggs = ["bool_or(is_new) AS in_new", "bool_or(NOT is_new) AS in_old"]
    comparable_lists = summarize(
        comparison_sides, ["tabela", "step"], *presence_aggs
    ).filter("in_new AND in_old")
    labels = comparison_sides.selectExpr(
        "tabela", "step", "is_new", "explode(labels) AS label"
    )
    changed_labels = summarize(
        labels, ["tabela", "step", "label"], *presence_aggs
    ).filter("in_new != in_old")
    return join_lookup(
        changed_labels, comparable_lists, ["tabela", "step"], "left_semi", reduced=True
    ).selectExpr(
        f"{releases.label_of('step')} AS versao",
        "tabela",
        "label",
        f"{releases.label_of('step - 1')} AS prior_versao",
        "IF(in_new, 'added', 'dropped') AS change",
    )
