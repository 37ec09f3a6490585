"""SQL expressions for text: quoting, Unicode trimming and normalization for matching."""

import unicodedata
from collections.abc import Iterable

# The characters with the Unicode White_Space property. Spark's own trim removes only U+0020.
_WHITESPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
# The four ASCII separator control characters are also trimmed from labels and sheet names.
LABEL_PADDING = WHITESPACE + "\x1c\x1d\x1e\x1f"


def _build_letter_folding_map() -> dict[str, str]:
    """Map each uppercase or accented Latin letter to its lowercase ASCII base letter."""
    chars = map(chr, range(ord("A"), ord("\N{ANGSTROM SIGN}") + 1))
    bases = {char: unicodedata.normalize("NFD", char)[0].lower() for char in chars}
    return {
        char: base
        for char, base in bases.items()
        if "a" <= base <= "z" and char != base
    }


_LETTER_FOLDING_MAP = _build_letter_folding_map()


def literal(text: str | None) -> str:
    """Quote ``text`` as a SQL string literal, escaping any character that could be SQL syntax."""
    if text is None:
        return "CAST(NULL AS STRING)"
    escaped = (c if c.isalnum() or c in " _-" else f"\\U{ord(c):08X}" for c in text)
    return f"'{''.join(escaped)}'"


def literal_array(texts: Iterable[str]) -> str:
    """Format ``texts`` as a SQL array of string literals."""
    return f"CAST(array({', '.join(map(literal, texts))}) AS ARRAY<STRING>)"


def is_one_of(text: str, values: Iterable[str]) -> str:
    """True if ``text`` is in ``values``, in a form that supports predicate pushdown."""
    in_list = ", ".join(map(literal, values))
    return f"{text} IN ({in_list})" if in_list else "false"


def trimmed(text: str) -> str:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def trim_label(text: str) -> str:
    """Trim the padding from a column label or sheet name."""
    return f"btrim({text}, {literal(LABEL_PADDING)})"


def is_blank(text: str) -> str:
    """True for null, empty or whitespace-only text; never evaluates to null."""
    return f"coalesce({trimmed(text)} = '', true)"


def is_digits(text: str) -> str:
    """True if ``text`` is one or more ASCII digits and nothing else."""
    return rf"regexp_like({text}, r'\A[0-9]+\z')"


def strip_leading_zeros(text: str) -> str:
    return f"TRIM(LEADING '0' FROM {text})"


def normalize_code(code: str) -> str:
    """Keep only the ASCII letters and digits of a code, and strip its leading zeros."""
    return strip_leading_zeros(f"regexp_replace({code}, '[^A-Za-z0-9]+', '')")


def fold_case_and_accents(text: str) -> str:
    """Lowercase the Latin letters in ``text`` and strip precomposed and combining accents."""
    chars = literal("".join(_LETTER_FOLDING_MAP))
    bases = literal("".join(_LETTER_FOLDING_MAP.values()))
    return rf"translate(regexp_replace({text}, r'\p{{M}}+', ''), {chars}, {bases})"


def words(text: str) -> str:
    """Tokenize ``text`` into alphanumeric words, in order, after folding case and accents."""
    return f"regexp_extract_all({fold_case_and_accents(text)}, '[a-z0-9]+', 0)"


def word_set(text: str) -> str:
    """Return the distinct words of ``text``, sorted so that equal sets are equal arrays."""
    return f"sort_array(array_distinct({words(text)}))"
