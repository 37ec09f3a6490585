"""A minimal ``.xlsx`` writer for tests."""

import io
from datetime import datetime
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

from tests.support.tables import NOON

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

DATE_LABELS = [
    "Data de início de vigência",
    "Data de fim de vigência",
    "Data de fim de implantação",
]
CORE_HEADER = ["Código do Termo", "Termo", *DATE_LABELS]
DRUG_HEADER = [*CORE_HEADER, "Apresentação", "Laboratório", "REGISTRO ANVISA"]
DEVICE_HEADER = [
    *CORE_HEADER,
    "Modelo",
    "Fabricante",
    "Registro Anvisa",
    "Classe de Risco",
    "NOME TÉCNICO",
]

# Styles 1 and 2 are date formats. Style 3 is numeric, with date letters only in its colour and unit.
_STYLES = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
    <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
    <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
    </styleSheet>"""


class RawCell(NamedTuple):
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str = ""


def workbook(
    sheets: dict[str, list[list] | str | bytes], shared=True, is_1904=False
) -> bytes:
    """Build an ``.xlsx`` file from sheets given as rows of values or as raw worksheet XML."""
    shared_strings: dict[str, int] = {}

    def encode_cell(value) -> RawCell:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)
            return RawCell(
                's="1"', f"<v>{(value - epoch).total_seconds() / 86_400}</v>"
            )
        if not isinstance(value, str):
            return RawCell("", f"<v>{value}</v>")
        if shared:
            return RawCell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        return RawCell('t="inlineStr"', f"<is>{_text_element(value)}</is>")

    def build_sheet_xml(rows: list[list]) -> str:
        parts = []
        for row_number, values in enumerate(rows, start=1):
            cells = (
                (i, encode_cell(value))
                for i, value in enumerate(values)
                if value is not None
            )
            cell_elements = (
                f'<c r="{_column_letters(i)}{row_number}" {attributes}>{content}</c>'
                for i, (attributes, content) in cells
            )
            parts.append(f'<row r="{row_number}">{"".join(cell_elements)}</row>')
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{"".join(parts)}</sheetData></worksheet>'

    members = {
        f"xl/worksheets/s{n}.xml": (
            build_sheet_xml(rows) if isinstance(rows, list) else rows
        )
        for n, rows in enumerate(sheets.values())
    }
    relationships = [("worksheet", name.removeprefix("xl/")) for name in members]
    relationships += [("styles", "/xl/styles.xml"), ("sharedStrings", "strings.xml")]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    strings_xml = "".join(f"<si>{_text_element(text)}</si>" for text in shared_strings)
    members |= {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _links(relationships),
        "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">
            <workbookPr date1904="{int(is_1904)}"/><sheets>{sheets_xml}</sheets></workbook>""",
        "xl/styles.xml": _STYLES,
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in members.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_code_list_workbook(*rows: list, header: list[str] = CORE_HEADER) -> bytes:
    """Build a single-list workbook in the published layout: cover sheet, title above the header."""
    return workbook({"Capa": [], "Itens": [["A title"], [], header, *rows]})


def file_row(path: str, content: bytes, versao: str = "202601") -> dict:
    return {"path": path, "versao": versao, "modified_at": NOON, "content": content}


def write_folder(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def _text_element(text: str) -> str:
    return f'<t xml:space="preserve">{escape(text)}</t>'


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _links(relationships: list[tuple[str, str]]) -> str:
    elements = (
        f'<Relationship Id="r{n}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'
    )
