"""SQL expressions for parsing and classifying a release's file and sheet names."""

import re

from codeledger.functions.text import is_one_of, literal, trim_label

# The publisher's naming conventions. A file holds one list ("<marker> 22 - ....xlsx") or, if it is
# the combined workbook, one list per sheet ("Tab 23"). List 64 only duplicates other lists.
DEFAULT_FILE_MARKER = "TERM"
WORKBOOK_SUFFIX = ".xlsx"
LOCK_FILE_PREFIX = "~$"
SUBMISSION_LIST = "64"
COMBINED_WORKBOOK = "Demais terminologias"
SHEET_MARKER = "Tab"

# Lowercase name patterns of sheets that contain no codes.
COVER_PREFIX = "capa"
INDEX_NAMES = ("índice", "indice")
METADATA_PHRASE = "lista de terminologias"


def file_name(path: str) -> str:
    """Return the base name of ``path``; folder names never affect classification."""
    return f"substring_index({path}, '/', -1)"


def extract_list_number(name: str, marker: str) -> str:
    """Return the digits of the first ``<marker> <digits>`` match, with leading zeros, or null."""
    pattern = literal(f"{re.escape(marker)} ([0-9]+)")
    return f"nullif(regexp_extract({name}, {pattern}, 1), '')"


def classify_file(name: str, marker: str) -> str:
    """Classify a file by its base name."""
    return f"""CASE
        WHEN NOT endswith({name}, {literal(WORKBOOK_SUFFIX)}) THEN 'not_workbook'
        WHEN startswith({name}, {literal(LOCK_FILE_PREFIX)}) THEN 'lock'
        WHEN contains({name}, {literal(f"{marker} {SUBMISSION_LIST}")}) THEN 'submission'
        WHEN contains({name}, {literal(COMBINED_WORKBOOK)}) THEN 'multi'
        WHEN {extract_list_number(name, marker)} IS NOT NULL THEN 'single'
        ELSE 'unknown' END"""


def is_ignored(path: str, marker: str) -> str:
    """True for a file that is never opened. An unknown workbook is a fault, not ignored."""
    return f"({classify_file(file_name(path), marker)} IN ('not_workbook', 'lock', 'submission'))"


def is_combined(path: str, marker: str) -> str:
    """True for the workbook that holds one list per sheet."""
    return f"({classify_file(file_name(path), marker)} = 'multi')"


def resolve_sheet_list_number(path: str, sheet_name: str, marker: str) -> str:
    """Extract the list number from the sheet name (combined workbook) or else the file name."""
    from_sheet = extract_list_number(sheet_name, SHEET_MARKER)
    from_file = extract_list_number(file_name(path), marker)
    return f"IF({is_combined(path, marker)}, {from_sheet}, {from_file})"


def classify_sheet(sheet_name: str) -> str:
    """Classify a sheet as ``cover``, ``index``, ``metadata`` or ``data``; null for a null name."""
    name = f"lower({trim_label(sheet_name)})"
    return f"""CASE
        WHEN startswith({name}, {literal(COVER_PREFIX)}) THEN 'cover'
        WHEN {is_one_of(name, INDEX_NAMES)} THEN 'index'
        WHEN contains({name}, {literal(METADATA_PHRASE)}) THEN 'metadata'
        WHEN {sheet_name} IS NOT NULL THEN 'data' END"""
