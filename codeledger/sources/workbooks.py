"""Distributed workbook decoding, from a ``path, versao, content`` DataFrame to rows of strings.

A compressed sheet is not splittable, and one sheet may hold most of a release. To avoid skew, the
first stage only unzips each file and splits its sheets into blocks, which are then shuffled and
parsed across all executors. A corrupt file never fails a task; it is reported in ``error``.
"""

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from codeledger.frames import summarize
from codeledger.functions.names import (
    DEFAULT_FILE_MARKER,
    is_ignored,
    resolve_sheet_list_number,
    classify_sheet,
)
from codeledger.operators.joins import join_lookup
from codeledger.sources.scratch import materialize
from codeledger.sources.xlsx import CorruptWorkbookError, Workbook, read_rows

BLOCK_BYTES = 1 << 20

_SHEET_SCHEMA = {
    "path": pa.string(),
    "versao": pa.string(),
    "position": pa.int32(),
    "sheet_name": pa.string(),
}
_LISTING_SCHEMA = {**_SHEET_SCHEMA, "error": pa.string()}
_BLOCK_FIELDS = {
    "xml": pa.binary(),
    "rows_before": pa.int64(),
    "string_ids": pa.list_(pa.int32()),
    "strings_xml": pa.binary(),
    "date_styles": pa.list_(pa.string()),
    "is_1904": pa.bool_(),
}
_BLOCKS_SCHEMA = {
    **_LISTING_SCHEMA,
    "block_no": pa.int32(),
    "block": pa.struct(_BLOCK_FIELDS),
}
_PARSED_SCHEMA = {
    **_LISTING_SCHEMA,
    "used_columns": pa.list_(pa.int32()),
    "sheet_id": pa.string(),
    "of_list": pa.string(),
    "row_idx": pa.int64(),
    "cells": pa.list_(pa.string()),
}


class DecodedWorkbooks(NamedTuple):
    """The sheet listing and decoded rows returned by ``decode_sheets``.

    ``listing`` has the ``list_sheets`` columns plus ``sheet_id``. ``rows`` has
    ``sheet_id, row_idx, cells`` for every non-empty data sheet row, plus ``of_list``, the sheet's
    code list. Filtering on ``of_list`` skips reading the materialized cells of other lists.
    """

    listing: DataFrame
    rows: DataFrame


def list_sheets(files: DataFrame, marker: str = DEFAULT_FILE_MARKER) -> DataFrame:
    """Return ``path, versao, position, sheet_name, error`` per sheet, without reading any cells.

    Ignored files are excluded. Every other file produces at least one row; a file that cannot be
    opened or has no sheets produces a single row with a null ``position``.
    """
    return _flat_map_batches(
        _filter_ignored_files(files, marker), _list_sheets, _LISTING_SCHEMA
    )


def decode_sheets(
    files: DataFrame, marker: str = DEFAULT_FILE_MARKER, block_bytes: int = BLOCK_BYTES
) -> DecodedWorkbooks:
    """Decode each data sheet to text once, dropping columns that are entirely empty."""
    is_data_sheet = f"coalesce({classify_sheet('sheet_name')} = 'data', true)"
    blocks = (
        _flat_map_batches(
            _filter_ignored_files(files, marker),
            partial(_split_file_into_blocks, block_bytes=block_bytes),
            _BLOCKS_SCHEMA,
        )
        .selectExpr(
            *_SHEET_SCHEMA,
            "md5(to_json(struct(versao, path, position))) AS sheet_id",
            f"{resolve_sheet_list_number('path', 'sheet_name', marker)} AS of_list",
            "block_no",
            f"IF({is_data_sheet}, block, NULL) AS block",
            f"IF({is_data_sheet}, error, NULL) AS error",
        )
        .repartition("sheet_id", "block_no")
    )
    parsed = materialize(
        _flat_map_batches(blocks, _parse_block, _PARSED_SCHEMA), "cells"
    )
    listing = summarize(
        parsed.where("row_idx IS NULL").selectExpr(
            "*", "explode_outer(used_columns) AS used"
        ),
        ["sheet_id", *_SHEET_SCHEMA],
        "min(error) AS error",
        "sort_array(collect_set(used)) AS used_columns",
    )
    listing = materialize(listing, "sheets")
    rows = parsed.where("row_idx IS NOT NULL").selectExpr(
        "sheet_id", "row_idx", "cells", "of_list"
    )
    return DecodedWorkbooks(
        listing.drop("used_columns"), _drop_empty_columns(rows, listing)
    )


def _drop_empty_columns(rows: DataFrame, listing: DataFrame) -> DataFrame:
    sheets_with_gaps = listing.where("array_max(used_columns) >= size(used_columns)")
    joined = join_lookup(
        rows, sheets_with_gaps.select("sheet_id", "used_columns"), ["sheet_id"], "left"
    )
    cells_expr = (
        "coalesce(transform(used_columns, used -> get(cells, used)), cells) AS cells"
    )
    return joined.selectExpr("sheet_id", "row_idx", cells_expr, "of_list")


def _filter_ignored_files(files: DataFrame, marker: str) -> DataFrame:
    return files.where(f"NOT {is_ignored('path', marker)}").selectExpr(
        "path", "versao", "content"
    )


def _flat_map_batches(
    df: DataFrame,
    expand_row: Callable[[dict], Iterable[list[dict]]],
    output_fields: dict[str, pa.DataType],
) -> DataFrame:
    """Flat-map each row to record batches, holding one file or block in Python at a time."""
    schema = pa.schema(output_fields)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                for records in expand_row(batch.slice(index, 1).to_pylist()[0]):
                    yield pa.RecordBatch.from_pylist(records, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _open_workbook(file: dict) -> tuple[Workbook | None, list[dict]]:
    """Return the workbook (``None`` if it is corrupt or has no sheets) and its listing rows."""
    file_metadata = {"path": file["path"], "versao": file["versao"]}
    try:
        workbook = Workbook(file["content"])
    except CorruptWorkbookError as error:
        return None, [{**file_metadata, "error": str(error)}]
    sheets = [
        {**file_metadata, "position": position, "sheet_name": name, "member": member}
        for position, (name, member) in enumerate(workbook.sheets, start=1)
    ]
    return (workbook, sheets) if sheets else (None, [file_metadata])


def _list_sheets(file: dict) -> Iterator[list[dict]]:
    yield _open_workbook(file)[1]


def _split_file_into_blocks(file: dict, block_bytes: int) -> Iterator[list[dict]]:
    workbook, sheets = _open_workbook(file)
    if workbook is None:
        yield sheets
        return
    for sheet in sheets:
        try:
            for block_no, block in enumerate(
                workbook.blocks(sheet["member"], block_bytes)
            ):
                yield [{**sheet, "block_no": block_no, "block": block}]
        except CorruptWorkbookError as error:
            yield [{**sheet, "error": str(error)}]


def _parse_block(sheet: dict) -> Iterator[list[dict]]:
    """Yield a block's rows, plus a summary row (null ``row_idx``) with used columns and any error."""
    # Parsing allocates many small objects with no reference cycles, so GC passes would be wasted.
    gc.disable()
    try:
        rows = list(read_rows(**sheet["block"])) if sheet["block"] else []
    except CorruptWorkbookError as error:
        rows, sheet = [], {**sheet, "error": str(error)}
    finally:
        gc.enable()
    records = [
        {
            "sheet_id": sheet["sheet_id"],
            "of_list": sheet["of_list"],
            "row_idx": row_idx,
            "cells": list(map(cells.get, range(max(cells) + 1))),
        }
        for row_idx, cells in rows
    ]
    used_columns = set().union(*(cells for _, cells in rows))
    yield [*records, {**sheet, "used_columns": list(used_columns)}]
