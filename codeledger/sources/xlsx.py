"""The two XLSX reading steps that Spark has no built-in support for. Both run inside tasks.

``Workbook`` unzips a file and splits its sheets into self-contained blocks, which is fast.
``read_rows`` parses one block, which is slow, so Spark distributes the blocks across the cluster.
"""

import codecs
import io
import posixpath
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache, cached_property, partial
from lzma import LZMAError
from math import isfinite
from xml.etree.ElementTree import Element, ParseError, canonicalize, fromstring
from zipfile import BadZipFile, ZipFile

# Errors the zip and XML libraries raise for a corrupt, truncated or encrypted file.
_LIBRARY_ERRORS = (
    *(BadZipFile, zlib.error, LZMAError, ParseError),
    *(EOFError, OSError, LookupError, ValueError, RuntimeError),
)

# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_DECORATION = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_DATE_PLACEHOLDER = re.compile("[dmyhs]", re.IGNORECASE)

_SHEET_OPENING = re.compile(
    rb"(?:[^<]|<!)*+<([\w.:-]++).*?<([\w.-]+:|)sheetData(?:\s[^>]*)?(?<!/)>", re.DOTALL
)
_ATTRIBUTE = rb"""\s+[^\s=>]+\s*=\s*(?:"[^"]*"|'[^']*')"""
_ROW_NUMBER = re.compile(rb"""(?:%b)*?\s+r\s*=\s*["']([0-9]{1,9})""" % _ATTRIBUTE)
# Comments, CDATA and processing instructions, possibly unterminated. Ignore tag-like text in them.
_OPAQUE = re.compile(
    rb"<(?:!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:\]\]>|\Z)|\?.*?(?:\?>|\Z))", re.DOTALL
)
_FIRST_STRING = re.compile(rb"(<(?:\w+:)?si)[\s/>]")
# Any number in a block may be a shared string index. A few false positives cost less than parsing.
_NUMBER = re.compile(rb">\s*+(?:<!\[CDATA\[\s*+)?([0-9]{1,10})")
_ESCAPED_CHARACTER = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")


class CorruptWorkbookError(Exception):
    """Raised for an invalid input file. Any other error from this module indicates a bug."""


class Workbook:
    """An open ``.xlsx`` file. ``sheets`` lists each sheet's name and zip member in tab order."""

    def __init__(self, content: bytes):
        with _wrap_workbook_errors():
            self._zip = ZipFile(io.BytesIO(content))
        workbook_member = dict(self._links("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        rels = self._links(workbook_member)
        defaults = {kind: f"xl/{kind}.xml" for kind in ("sharedStrings", "styles")}
        fallbacks = {
            kind: name
            for kind, name in defaults.items()
            if name in self._zip.namelist()
        }
        self._members = fallbacks | dict(rels.values())
        workbook = _parse_xml(self._read(workbook_member))
        properties = workbook.find("{*}workbookPr")
        self._is_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self.sheets: list[tuple[str, str]] = []
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            _, member = _get_required(rels, _get_required(attributes, "id"))
            if member not in self._zip.namelist():
                raise CorruptWorkbookError(f"the sheet {member} is missing")
            self.sheets.append((_get_required(attributes, "name"), member))

    def blocks(self, member: str, block_bytes: int) -> Iterator[dict]:
        """Yield ``read_rows`` arguments per sheet block, with the shared strings it may use."""
        start_tag, header, items = self._shared_strings
        # Include the last item in every block because it contains the document's closing tag.
        last_item_ids = range(len(items))[-1:]
        for xml, rows_before in _split_at_row_boundaries(
            self._reader(member), block_bytes
        ):
            candidate_ids = map(int, set(_NUMBER.findall(xml))) if items else ()
            string_ids = sorted(
                {n for n in candidate_ids if n < len(items)}.union(last_item_ids)
            )
            yield {
                "xml": xml,
                "rows_before": rows_before,
                "string_ids": string_ids,
                "strings_xml": start_tag.join(
                    [header, *(items[n] for n in string_ids)]
                ),
                "date_styles": self._date_styles,
                "is_1904": self._is_1904,
            }

    def _read(self, member: str) -> bytes:
        return self._reader(member)(-1)

    def _reader(self, member: str) -> Callable[[int], bytes]:
        """Return a function that reads about n bytes of a member, transcoding UTF-16 to UTF-8."""
        with _wrap_workbook_errors():
            stream = self._zip.open(member)
            head = stream.peek(256)
            if head.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
                stream = codecs.EncodedFile(stream, "utf-8", "utf-16")
                if declaration := re.match(
                    r"<\?xml[^>]*>", head.decode("utf-16", "ignore")
                ):
                    stream.read(declaration.end())
        return _wrap_workbook_errors()(stream.read)

    def _links(self, member: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``member`` to its type and target zip member."""
        folder, name = posixpath.split(member)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        rels = {}
        for rel in (
            _parse_xml(self._read(rels_path))
            if rels_path in self._zip.namelist()
            else ()
        ):
            rel_id, rel_type, target = (
                _get_required(rel.attrib, key) for key in ("Id", "Type", "Target")
            )
            path = posixpath.normpath(posixpath.join(folder, target))
            rels[rel_id] = posixpath.basename(rel_type), path.lstrip("/")
        return rels

    @cached_property
    def _shared_strings(self) -> tuple[bytes, bytes, list[bytes]]:
        """The unparsed shared string table, split into (item start tag, header, items)."""
        member = self._members.get("sharedStrings")
        xml = self._read(member) if member else b"<sst/>"
        if b"<!" in xml:
            with _wrap_workbook_errors():
                xml = canonicalize(xml).encode()
        match = _FIRST_STRING.search(xml)
        start_tag = match[1] if match else b"<si"
        header, *items = xml.split(start_tag)
        return start_tag, header, items

    @cached_property
    def _date_styles(self) -> list[str]:
        if "styles" not in self._members:
            return []
        styles = _parse_xml(self._read(self._members["styles"]))
        is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            placeholders = _FORMAT_DECORATION.sub(
                "", custom_format.get("formatCode", "")
            )
            is_date[custom_format.get("numFmtId")] = bool(
                _DATE_PLACEHOLDER.search(placeholders)
            )
        format_ids = (
            style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return [
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date.get(format_id)
        ]


@contextmanager
def _wrap_workbook_errors() -> Iterator[None]:
    """Re-raise library errors as ``CorruptWorkbookError``. Wrap only library calls on file data."""
    try:
        yield
    except _LIBRARY_ERRORS as error:
        raise CorruptWorkbookError(repr(error)) from error


def _parse_xml(xml: bytes) -> Element:
    with _wrap_workbook_errors():
        return fromstring(xml)


def _get_required[T](mapping: Mapping[str, T], key: str) -> T:
    if key not in mapping:
        raise CorruptWorkbookError(f"{key!r} is missing")
    return mapping[key]


def _split_at_row_boundaries(
    read: Callable[[int], bytes], block_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Yield well-formed XML blocks of about ``block_bytes``, each with the preceding row number."""
    header = buffer = b""
    rows_before = 0
    while chunk := read(max(block_bytes, len(buffer) // 2)):
        masked = _OPAQUE.sub(lambda match: b" " * len(match[0]), buffer)
        if not header and (header_match := _SHEET_OPENING.match(masked)):
            (root, prefix), end = header_match.groups(), header_match.end()
            header, buffer, masked = buffer[:end], buffer[end:], masked[end:]
        if header:
            row_tag, end_tag = b"<%brow" % prefix, b"</%bsheetData" % prefix
            offsets = _find_tag_offsets_reversed(masked.partition(end_tag)[0], row_tag)
            if split_at := next(offsets, 0):
                yield b"%b%b%b></%b>" % (
                    header,
                    buffer[:split_at],
                    end_tag,
                    root,
                ), rows_before
                matches = (
                    _ROW_NUMBER.match(masked, offset + len(row_tag))
                    for offset in offsets
                )
                buffer = buffer[split_at:]
                rows_before = _last_row_number(matches, rows_before)
        buffer += chunk
    yield header + buffer, rows_before


def _find_tag_offsets_reversed(xml: bytes, tag: bytes) -> Iterator[int]:
    offset = len(xml)
    while (offset := xml.rfind(tag, 0, offset)) >= 0:
        next_byte = xml[offset + len(tag) : offset + len(tag) + 1]
        if next_byte.isspace() or next_byte in (b">", b"/"):
            yield offset


def _last_row_number(
    reversed_matches: Iterator[re.Match | None], rows_before: int
) -> int:
    """Return a block's last row number. An unnumbered row takes the previous number plus one."""
    n_unnumbered = 0
    for match in reversed_matches:
        if match:
            return int(match[1]) + n_unnumbered
        n_unnumbered += 1
    return rows_before + n_unnumbered


def read_rows(
    xml: bytes,
    rows_before: int,
    string_ids: list[int],
    strings_xml: bytes,
    date_styles: list[str],
    is_1904: bool,
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield (zero-based row index, cell text by column) for each non-empty row of a block."""
    shared_strings = dict(
        zip(string_ids, map(_join_text_runs, _parse_xml(strings_xml)))
    )
    formatters = dict.fromkeys(
        date_styles, cache(partial(_format_date, is_1904=is_1904))
    )
    sheet = _parse_xml(xml)
    namespace = sheet.tag[: sheet.tag.find("}") + 1]
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"

    def get_cell_text(cell: Element) -> str | None:
        cell_type = cell.get("t")
        value = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            return "".join(map(_join_text_runs, cell.findall(inline_tag)))
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            try:
                return shared_strings[int(value)]
            except (KeyError, ValueError):
                raise CorruptWorkbookError(
                    f"there is no shared string {value!r}"
                ) from None
        if cell_type == "str":
            return _unescape_text(value)
        if cell_type == "b":
            return "true" if value in ("1", "true") else "false"
        if cell_type == "d":
            return value.replace("T", " ")[:19] if "T" in value else f"{value} 00:00:00"
        return formatters.get(cell.get("s", "0"), _format_number)(value)

    column_indexes: dict[str, int] = {}
    row_number = rows_before
    for row in sheet.iter(f"{namespace}row"):
        row_ref, column, texts = row.get("r"), -1, {}
        if row_ref is not None and not (row_ref.isdecimal() and len(row_ref) < 10):
            raise CorruptWorkbookError(f"no row is numbered {row_ref!r}")
        row_number = int(row_ref) if row_ref else row_number + 1
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in column_indexes:
                column_indexes[letters] = _column_index(letters)
            column = column_indexes.get(letters, column + 1)
            if text := get_cell_text(cell):
                texts[column] = text
        if texts:
            yield row_number - 1, texts


def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Za-z]{1,3}", letters):
        raise CorruptWorkbookError(f"no column is called {letters!r}")
    digits = (ord(letter) - ord("A") + 1 for letter in reversed(letters.upper()))
    return sum(digit * 26**place for place, digit in enumerate(digits)) - 1


def _join_text_runs(string: Element) -> str:
    """Return the text of a plain or rich text string, excluding phonetic hints."""
    text = ""
    for child in string:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return _unescape_text(text)


def _unescape_text(text: str) -> str:
    """Decode escaped control characters such as ``_x000D_``."""
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_number(value: str) -> float:
    try:
        return float(value)
    except ValueError:
        raise CorruptWorkbookError(f"a number cell holds {value!r}") from None


def _format_number(value: str) -> str:
    if value.isdigit():
        return value.lstrip("0") or "0"
    number = _parse_number(value)
    return format(Decimal(repr(number)).normalize(), "f") if number else "0"


def _format_date(value: str, is_1904: bool) -> str:
    days = _parse_number(value)
    if not isfinite(days):
        return _format_number(value)
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        return (epoch + timedelta(seconds=(days * 86_400 + 0.5) // 1)).isoformat(" ")
    except OverflowError:
        return _format_number(value)
