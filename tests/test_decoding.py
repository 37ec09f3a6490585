"""Reading workbooks. The damaged files here are made up for the tests."""

from contextlib import suppress
from datetime import datetime

import pytest

from codeledger.queries.workbooks import decode_workbook_cells
from codeledger.sources import xlsx
from codeledger.sources.workbooks import decode_sheets
from codeledger.sources.xlsx import CorruptWorkbookError, Workbook, read_rows
from tests.support.compare import assert_rows
from tests.support.tables import make_df, write_tables
from tests.support.workbooks import SPREADSHEET_NS, RawCell, file_row, workbook


def read_sheet(
    sheet, block_bytes: int = 1 << 20, **options
) -> dict[int, dict[int, str]]:
    book = Workbook(workbook({"Itens": sheet}, **options))
    blocks = book.blocks(book.sheets[0][1], block_bytes)
    return dict(row for block in blocks for row in read_rows(**block))


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (" 007 <&>\n", " 007 <&>\n"),
        ("", None),
        ("a_x000D_b _x005F_x000D_", "a\rb _x000D_"),
        (10101012, "10101012"),
        (RawCell("", "<v>5.0</v>"), "5"),
        (RawCell("", "<v>1.2345678E7</v>"), "12345678"),
        (RawCell("", "<v>1E+21</v>"), "1000000000000000000000"),
        (RawCell('t="n"', "<v>-1.5E-7</v>"), "-0.00000015"),
        (RawCell("", "<v>0.10000000000000001</v>"), "0.1"),
        (RawCell("", "<v>-0</v>"), "0"),
        (RawCell('s="1"', "<v>41192</v>"), "2012-10-10 00:00:00"),
        (RawCell('s="2"', "<v>41192.999999</v>"), "2012-10-11 00:00:00"),
        (RawCell('s="1"', "<v>59</v>"), "1900-02-28 00:00:00"),
        (RawCell('s="1"', "<v>61.5</v>"), "1900-03-01 12:00:00"),
        (RawCell('s="1"', "<v>10101012</v>"), "10101012"),
        (RawCell('s="3"', "<v>41192</v>"), "41192"),
        (RawCell('s="1"'), None),
        (RawCell('t="d"', "<v>2012-10-10T08:30:00.000Z</v>"), "2012-10-10 08:30:00"),
        (RawCell('t="b"', "<v>0</v>"), "false"),
        (RawCell('t="e"', "<f>1/0</f><v>#DIV/0!</v>"), None),
        (RawCell('t="str"', "<f>A1</f><v> saved</v>"), " saved"),
        (RawCell("", "<f>1+1</f><v>2</v>"), "2"),
        (
            RawCell('t="inlineStr"', "<is><r><rPr/><t>a</t></r><r><t>b</t></r></is>"),
            "ab",
        ),
        (RawCell('t="inlineStr"', "<is><t>a</t><rPh><t>phonetic</t></rPh></is>"), "a"),
    ],
)
@pytest.mark.parametrize("shared", [True, False])
def test_decodes_cell_to_text(cell, text, shared):
    assert read_sheet([["x", cell]], shared=shared)[0].get(1) == text


@pytest.mark.parametrize("is_1904", [True, False])
def test_supports_1900_and_1904_date_systems(is_1904):
    rows = read_sheet([[datetime(2024, 2, 29, 23, 59, 59)]], is_1904=is_1904)
    assert rows == {0: {0: "2024-02-29 23:59:59"}}


@pytest.mark.parametrize("block_bytes", [10, 150, 333, 5_000])
def test_rows_are_independent_of_block_size(block_bytes):
    rows = [[f"{n:04}", None, f"term {n % 7}", *[None] * 30, n] for n in range(200)]
    expected = {n: {0: f"{n:04}", 2: f"term {n % 7}", 33: str(n)} for n in range(200)}
    assert read_sheet(rows, block_bytes) == expected


def test_prefixed_xml_with_unnumbered_rows_and_comments():
    unnumbered = "<x:row><x:c><x:v>1</x:v></x:c><x:c/><x:c><x:v>3</x:v></x:c></x:row>"
    numbered = (
        '<x:row r="9"><x:c r="B9"><x:v>4</x:v></x:c><x:c><x:v>5</x:v></x:c></x:row>'
    )
    comment = f"<!-- {numbered * 5} -->"
    rows = f"{unnumbered * 2}{numbered}{comment}{unnumbered}"
    sheet = f'<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData>{rows}</x:sheetData></x:worksheet>'
    expected = {**dict.fromkeys([0, 1, 9], {0: "1", 2: "3"}), 8: {1: "4", 2: "5"}}
    assert read_sheet(sheet, block_bytes=130) == expected


@pytest.mark.parametrize(
    "template",
    [
        '<row r="{n}"><c><v>{n}</v></c></row>',
        """<row spans="1:1" note=' r="7" >'\n r = '{n}'><c><v>{n}</v></c></row>""",
        "<row><c><v>{n}</v></c></row>",
        '<!-- <row r="1"> --><?note <row> ?><row><c><v><![CDATA[{n}]]></v></c></row>',
        '<row><c><f><![CDATA[</sheetData> <row r="1"> <!--]]></f><v>{n}</v></c></row>',
    ],
)
@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16"])
@pytest.mark.parametrize("block_bytes", [37, 1_000])
def test_splits_sheets_into_bounded_blocks(template, encoding, block_bytes):
    rows = "".join(template.format(n=n) for n in range(1, 501))
    sheet = f"""<?xml version="1.0" encoding="{encoding}"?><!-- <sheetData> --><!DOCTYPE a>
        <worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData><rowBreaks/></worksheet>"""
    book = Workbook(workbook({"Itens": sheet.encode(encoding)}))
    blocks = list(book.blocks(book.sheets[0][1], block_bytes))
    assert (
        len(blocks) > 10
        and max(len(block["xml"]) for block in blocks) < 2 * block_bytes + 500
    )
    actual = [row for block in blocks for row in read_rows(**block)]
    assert actual == [(n, {0: str(n + 1)}) for n in range(500)]


def test_byte_corruption_raises_only_corrupt_workbook_error():
    content = workbook({"Itens": [["a", 1, datetime(2020, 1, 1)]]})
    for i in range(len(content)):
        with suppress(CorruptWorkbookError):
            book = Workbook(content[:i] + bytes([content[i] ^ 0x4D]) + content[i + 1 :])
            for block in book.blocks(book.sheets[0][1], 100):
                list(read_rows(**block))


def test_decoder_bug_is_not_reported_as_file_corruption(monkeypatch):
    monkeypatch.setattr(xlsx, "_column_index", {}.__getitem__)
    with pytest.raises(KeyError):
        read_sheet([["a"]])


def test_every_unreadable_file_is_reported(spark, tmp_path):
    paths = [f"TERM {n}.xlsx" for n in range(100, 230)]
    files = [file_row(path, b"no zip") for path in paths]
    files.append(file_row("sound.xlsx", workbook({"Itens": [[1]]})))
    data_dir = write_tables(tmp_path, workbooks=files)
    assert decode_workbook_cells(spark, data_dir, report_dir=data_dir).count() == 1
    assert_rows(spark.read.parquet(f"{data_dir}/unreadable").select("path"), zip(paths))


def test_empty_columns_are_detected_across_all_sheet_blocks(spark):
    sheet = [[None, str(n), None, None, "last"] for n in range(100)] + [
        [None, None, None, "late"]
    ]
    files = make_df(
        spark, "workbooks", [file_row("TERM 1.xlsx", workbook({"Itens": sheet}))]
    )
    rows = decode_sheets(files, block_bytes=300).rows.selectExpr(
        "row_idx", "to_json(cells)"
    )
    expected = [(n, f'["{n}",null,"last"]') for n in range(100)] + [
        (100, '[null,"late",null]')
    ]
    assert_rows(rows, expected)


def test_corruption_is_reported_except_in_non_data_sheets(spark):
    truncated_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData><row r="1">'
    contents = {
        "cut-off sheet": workbook({"Itens": truncated_xml}),
        "unknown string": workbook({"Itens": [[RawCell('t="s"', "<v>7</v>")]]}),
        "no number": workbook({"Itens": [[RawCell("", "<v>seven</v>")]]}),
        "no zip": b"plain text",
        "cut-off cover": workbook({"Capa": truncated_xml, "Itens": [["a"]]}),
    }
    files = make_df(
        spark, "workbooks", [file_row(f"{k}.xlsx", v) for k, v in contents.items()]
    )
    corrupt_files = (
        decode_sheets(files).listing.filter("error IS NOT NULL").select("path")
    )
    assert_rows(corrupt_files, [(f"{name}.xlsx",) for name in list(contents)[:-1]])
