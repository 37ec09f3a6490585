"""Reference implementation of extraction: parses one file at a time in memory, without Spark."""

import hashlib
import io
import re
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile

from codeledger.model import TARGETS, Target

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def fingerprint(values: list) -> str:
    texts = [
        "__NULL__" if value is None else str(value).strip(WHITESPACE)
        for value in values
    ]
    return hashlib.sha256("\x1f".join(texts).encode()).hexdigest()


def parse_date(cell: str | None) -> date | None:
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", (cell or "")[:10])
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def role(sheet_name: str) -> str:
    patterns = {
        "cover": r"\Acapa",
        "index": r"\A[ií]ndice\Z",
        "metadata": "lista de terminologias",
        "data": "",
    }
    return next(
        key for key, p in patterns.items() if re.search(p, sheet_name.strip().lower())
    )


def read_cells(content: bytes) -> dict[str, dict[tuple[int, int], str]]:
    """Return each sheet's cell text keyed by (row, column). Column indexes skip empty columns."""
    archive = ZipFile(io.BytesIO(content))

    def read_elements(member: str, tag: str) -> list:
        name = member.lstrip("/") if member.startswith("/") else f"xl/{member}"
        return parseString(archive.read(name)).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    members = {}
    for rel in read_elements("_rels/workbook.xml.rels", "Relationship"):
        rel_type = rel.getAttribute("Type").split("/")[-1]
        members[rel_type] = members[rel.getAttribute("Id")] = rel.getAttribute("Target")
    items = (
        read_elements(members["sharedStrings"], "si")
        if "sharedStrings" in members
        else []
    )
    shared_strings = [get_text(item, "t") for item in items]
    styles = read_elements(members["styles"], "cellXfs")[0].getElementsByTagName("xf")
    is_date_style = [
        style.getAttribute("numFmtId") in ("14", "22", "164") for style in styles
    ]
    is_1904 = (
        read_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)

    def decode_cell(cell) -> str:
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(value)]
        if cell_type or not value:
            boolean = str(value == "1").lower()
            return {"inlineStr": get_text(cell, "t"), "str": value, "b": boolean}.get(
                cell_type, ""
            )
        if is_date_style[int(cell.getAttribute("s") or 0)]:
            return str(epoch + timedelta(seconds=round(float(value) * 86_400)))
        return repr(float(value)).removesuffix(".0")

    sheets = {}
    for sheet in read_elements("workbook.xml", "sheet"):
        texts = {}
        for cell in read_elements(members[sheet.getAttribute("r:id")], "c"):
            column_letters, row_number = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            if decode_cell(cell):
                texts[int(row_number) - 1, column_letters.rjust(3)] = decode_cell(cell)
        used_columns = sorted({column for _, column in texts})
        sheets[sheet.getAttribute("name")] = {
            (r, used_columns.index(c)): v for (r, c), v in texts.items()
        }
    return sheets


def normalize(cells: dict[tuple[int, int], str], target: Target) -> list[tuple] | None:
    """Return (code, *content, fingerprint) rows, or None if the sheet is invalid for the target."""
    rows = sorted({row for row, _ in cells})
    header_rows = [
        row for row in rows[:8] if cells.get((row, 0), "").startswith("Código")
    ]
    if not header_rows:
        return None
    labels = []
    while (header_rows[0], len(labels)) in cells:
        labels.append(cells[header_rows[0], len(labels)].strip())
    columns = {
        f: [i for i, label in enumerate(labels) if label in f.accepted_labels]
        for f in target.fields
    }
    matches_schema = all(
        f.required <= len(indexes) <= 1 for f, indexes in columns.items()
    )
    if not matches_schema or len(set(labels)) < len(labels):
        return None
    records = []
    for row in rows:
        if row > header_rows[0] and cells.get((row, 0), "").strip(WHITESPACE):
            texts = {f: cells.get((row, *indexes)) for f, indexes in columns.items()}
            values = [
                parse_date(text) if f.is_date else text for f, text in texts.items()
            ]
            records.append((*values, fingerprint(values[1:])))
    return records


@dataclass
class ParsedFile:
    """Result of parsing one file in isolation. ``rows`` holds each target's rows, including keys."""

    path: str
    versao: str
    is_ignored: bool = False
    sheets: dict[str, dict] = field(default_factory=dict)
    sources: dict[str, str] = field(default_factory=dict)
    routing_faults: list[tuple[str | None, str]] = field(default_factory=list)
    has_faulty_sheet: bool = False
    rows: dict[Target, list[tuple]] = field(
        default_factory=lambda: {t: [] for t in TARGETS}
    )

    @property
    def is_rejected(self) -> bool:
        return bool(self.routing_faults) or self.has_faulty_sheet


def parse_file(path: str, versao: str, content: bytes, **_) -> ParsedFile:
    parsed = ParsedFile(path, versao)
    name = path.split("/")[-1]
    parsed.is_ignored = not re.fullmatch(r"(?!~\$|.*TERM 64).*\.xlsx", name, re.DOTALL)
    if parsed.is_ignored:
        return parsed
    try:
        parsed.sheets = read_cells(content)
    except BadZipFile:
        parsed.routing_faults = [(None, "unreadable")]
        return parsed

    is_combined = "Demais terminologias" in name
    prefix = "Tab" if is_combined else "TERM"
    list_numbers = {
        sheet: re.findall(f"{prefix} ([0-9]+)", sheet if is_combined else name)
        for sheet in parsed.sheets
        if role(sheet) == "data"
    }
    if is_combined:
        parsed.routing_faults = [
            (sheet, "unnumbered_sheet")
            for sheet in list_numbers
            if not list_numbers[sheet]
        ]
    elif len(list_numbers) != 1 or not all(list_numbers.values()):
        parsed.routing_faults = [
            (None, "sheet_count" if len(list_numbers) != 1 else "unknown_file")
        ]
    if not parsed.routing_faults:
        parsed.sources = {sheet: matches[0] for sheet, matches in list_numbers.items()}

    for sheet, tabela in parsed.sources.items():
        for target in TARGETS:
            if target.tabela in (None, tabela):
                records = normalize(parsed.sheets[sheet], target)
                parsed.has_faulty_sheet |= records is None
                parsed.rows[target] += [
                    (versao, tabela, *record) for record in records or []
                ]
    return parsed
