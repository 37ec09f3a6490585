"""Format-preserving pseudonymization of PII in text, implemented in pure Spark SQL.

A value that passes its format's validation is parsed into a vector of mixed-radix symbols. A keyed
Feistel network permutes the vector, and the result is rendered in the value's original format.
The pseudonym therefore has the same length as the value, passes validation and is consistent
across documents, without requiring a lookup table or a shuffle.
"""

import hashlib
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEISTEL_PASSES = 10
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# Factors of 73,049, the number of days in the supported date range.
DAY_RADICES = (17, 4297)
# Country codes by international bank account number length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}


class PiiFormat(NamedTuple):
    """A PII format. Its SQL expressions may reference the matched ``value`` and its ``digits`` array."""

    kind: str
    pattern: str
    valid: str
    symbols: str
    radices: str
    # SQL that renders the pseudonym from the ``permuted`` symbols.
    written: str


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``body`` with ``value`` computed once and bound to ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _extract_digits(text: str) -> str:
    return f"transform(regexp_extract_all({text}, '[0-9]', 0), digit -> int(digit))"


def _array_sum(numbers: str) -> str:
    return f"aggregate({numbers}, 0, (total, number) -> total + number)"


def _replace_digits(digits: str) -> str:
    """Return SQL that replaces the digits in ``value`` and preserves all other characters."""
    parts_expr = f"zip_with(split(value, '[0-9]'), {digits}, (gap, d) -> concat_ws('', gap, string(d)))"
    return f"array_join({parts_expr}, '')"


def _with_luhn_digit(digits: str) -> str:
    doubled_expr = (
        "transform(reverse(body), (d, i) -> IF(i % 2 = 0, 2 * d - IF(d > 4, 9, 0), d))"
    )
    return _let(
        "body", digits, f"array_append(body, pmod(-{_array_sum(doubled_expr)}, 10))"
    )


def _with_mod_11_digits(digits: str) -> str:
    weighted_sum_expr = _array_sum("transform(reverse(body), (d, i) -> d * (i + 2))")
    append_digit_expr = f"array_append(body, 10 * {weighted_sum_expr} % 11 % 10)"
    return f"aggregate(array(1, 2), {digits}, (body, turn) -> {append_digit_expr})"


def _with_mod_97_digits(iban: str) -> str:
    rotated_expr = (
        "regexp_extract_all(substring(body, 5) || left(body, 2) || '00', '[0-9A-Z]', 0)"
    )
    remainder_expr = f"aggregate({rotated_expr}, 0, (rest, c) -> int(string(rest) || conv(c, 36, 10)) % 97)"
    return _let(
        "body", iban, f"overlay(body, format_string('%02d', 98 - {remainder_expr}), 3)"
    )


def _date_format(pattern: str, parse_format: str) -> PiiFormat:
    date_expr = f"try_to_date(array_join(digits, ''), '{parse_format}')"
    offset_expr = f"datediff({date_expr}, DATE '{FIRST_DAY}')"
    new_date_expr = (
        f"date_add(DATE '{FIRST_DAY}', permuted[0] * {DAY_RADICES[1]} + permuted[1])"
    )
    return PiiFormat(
        "date",
        pattern,
        valid=f"{date_expr} BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'",
        symbols=f"array(int({offset_expr} DIV {DAY_RADICES[1]}), {offset_expr} % {DAY_RADICES[1]})",
        radices=f"array{DAY_RADICES}",
        written=_replace_digits(
            _extract_digits(f"date_format({new_date_expr}, '{parse_format}')")
        ),
    )


_LOCAL_PART = "regexp_extract_all(substring_index(value, '@', 1), '.', 0)"
_ALPHABET_START = (
    "ascii(CASE WHEN c RLIKE '[a-z]' THEN 'a' WHEN c RLIKE '[A-Z]' THEN 'A'"
    " WHEN c RLIKE '[0-9]' THEN '0' ELSE c END)"
)
_ALPHABET_SIZE = (
    "CASE WHEN c RLIKE '[A-Za-z]' THEN 26 WHEN c RLIKE '[0-9]' THEN 10 ELSE 1 END"
)
EMAIL = PiiFormat(
    "email",
    r"[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    valid="substring_index(value, '@', 1) RLIKE '[A-Za-z0-9]'",
    symbols=f"transform({_LOCAL_PART}, c -> ascii(c) - {_ALPHABET_START})",
    radices=f"transform({_LOCAL_PART}, c -> {_ALPHABET_SIZE})",
    written=f"""array_join(zip_with({_LOCAL_PART}, permuted,
        (c, symbol) -> IF(c RLIKE '[A-Za-z0-9]', char({_ALPHABET_START} + symbol), c)), '')
        || '@' || substring_index(value, '@', -1)""",
)
CARD = PiiFormat(
    "card",
    r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    valid=f"digits[0] > 1 AND digits = {_with_luhn_digit('slice(digits, 1, size(digits) - 1)')}",
    symbols="slice(digits, 2, size(digits) - 2)",
    radices="array_repeat(10, size(digits) - 2)",
    written=_replace_digits(_with_luhn_digit("array_prepend(permuted, digits[0])")),
)
IBAN = PiiFormat(
    "iban",
    "|".join(
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
    valid=f"size(digits) > 2 AND value = {_with_mod_97_digits('value')}",
    symbols="slice(digits, 3, size(digits) - 2)",
    radices="array_repeat(10, size(digits) - 2)",
    written=_with_mod_97_digits(_replace_digits("concat(array(0, 0), permuted)")),
)
CPF = PiiFormat(
    "cpf",
    r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}",
    valid=f"digits = {_with_mod_11_digits('slice(digits, 1, 9)')}",
    symbols="slice(digits, 1, 9)",
    radices="array_repeat(10, 9)",
    written=_replace_digits(_with_mod_11_digits("permuted")),
)
SSN = PiiFormat(
    "ssn",
    r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    valid="NOT value RLIKE '^(000|666|9)|-00-|0000$'",
    symbols="""array(int(left(value, 3)) - IF(value > '666', 2, 1),
        int(substring(value, 5, 2)) - 1, int(right(value, 4)) - 1)""",
    radices="array(898, 99, 9999)",
    written="""format_string('%03d-%02d-%04d',
        permuted[0] + IF(permuted[0] >= 665, 2, 1), permuted[1] + 1, permuted[2] + 1)""",
)
# Each octet keeps its digit count by staying within 0 to 9, 10 to 99, or 100 to 255.
_OCTETS = "split(value, '[.]')"
_MIN_OCTET = "element_at(array(0, 10, 100), length(octet))"
IP_ADDRESS = PiiFormat(
    "ip_address",
    r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    valid=f"forall({_OCTETS}, octet -> int(octet) >= {_MIN_OCTET} AND int(octet) < 256)",
    symbols=f"transform({_OCTETS}, octet -> int(octet) - {_MIN_OCTET})",
    radices=f"transform({_OCTETS}, octet -> element_at(array(10, 90, 156), length(octet)))",
    written=f"array_join(zip_with({_OCTETS}, permuted, (octet, s) -> {_MIN_OCTET} + s), '.')",
)
_NATIONAL_DIGITS = "least(10, size(digits) - 1 + int(size(digits) = 10))"
PHONE = PiiFormat(
    "phone",
    r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[1-9][0-9]{0,2}[ -]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ -]?[0-9]{2,5}){1,4}",
    valid="size(digits) >= 8 AND size(digits) <= 15",
    symbols=f"slice(digits, -{_NATIONAL_DIGITS}, 10)",
    radices=f"array_repeat(10, {_NATIONAL_DIGITS})",
    written=_replace_digits(
        "concat(slice(digits, 1, size(digits) - size(permuted)), permuted)"
    ),
)
YEAR_FIRST_DATE = _date_format(r"[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}", "yyyyMMdd")
DAY_FIRST_DATE = _date_format(r"[0-9]{2}[./-][0-9]{2}[./-][0-9]{4}", "ddMMyyyy")
MONTH_FIRST_DATE = _date_format(DAY_FIRST_DATE.pattern, "MMddyyyy")

# The first format that validates a value takes precedence, so 03/04/2020 is parsed as 3 April.
FORMATS = (
    EMAIL,
    CARD,
    IBAN,
    CPF,
    SSN,
    IP_ADDRESS,
    PHONE,
    YEAR_FIRST_DATE,
    DAY_FIRST_DATE,
    MONTH_FIRST_DATE,
)
PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))


def pseudonymize(
    docs: DataFrame, secret: str, formats: tuple[PiiFormat, ...] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` and list the replacements in ``pseudonyms`` (``kind, value``).

    Card numbers keep their first digit, IBANs their letters, phone numbers any prefix before the
    last ten digits, and email addresses their domain. Separators are ignored, so a card or date
    gets the same pseudonym regardless of formatting. Numbers that fail validation or are part of a
    longer token are left unchanged.

    Rows are processed independently, with no length limit. Null and empty texts are unchanged and
    have no pseudonyms. Other columns pass through, but an existing ``pseudonyms`` column is
    overwritten. A key derived from ``secret`` appears in the query plan, so protect Spark's logs
    as you would the secret.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = f"r'{_candidate_pattern(formats)}'"
    replacement_expr = _let(
        "digits", _extract_digits("value"), _replacement_sql(formats, key)
    )
    interleaved_expr = f"zip_with(split(text, {pattern}), found, (gap, hit) -> concat_ws('', gap, hit.value))"
    rewrite_expr = _let(
        "found",
        f"transform(regexp_extract_all(text, {pattern}, 0), value -> {replacement_expr})",
        f"""named_struct('text', array_join({interleaved_expr}, ''),
            'pseudonyms', filter(found, hit -> hit.kind IS NOT NULL))""",
    )
    passthrough_expr = "named_struct('text', text, 'pseudonyms', array())"
    # Use a generator so the rewrite runs once, however many later expressions read its two fields.
    results = docs.selectExpr("struct(*) AS document", "text").selectExpr(
        "document",
        f"inline(array(IF(text RLIKE '[0-9@]', {rewrite_expr}, {passthrough_expr})))",
    )
    document = F.col("document").withField("text", F.col("text"))
    document = document.withField("pseudonyms", F.col("pseudonyms"))
    return results.select(document.alias("document")).select("document.*")


def _candidate_pattern(formats: tuple[PiiFormat, ...]) -> str:
    number_pattern = "|".join(
        dict.fromkeys(fmt.pattern for fmt in formats if fmt is not EMAIL)
    )
    # Skip numbers that are part of a word, version or decimal. A time may follow a date.
    standalone_pattern = (
        rf"(?=[0-9+(]|[A-Z][A-Z][0-9])(?<![A-Za-z0-9])(?<![0-9]\.)(?:{number_pattern})"
        r"(?:(?![A-Za-z0-9]|\.[0-9])|(?=T[0-9]))"
    )
    email_pattern = rf"(?<![\p{{L}}0-9._%+-]){EMAIL.pattern}"
    return "|".join(
        [email_pattern] * (EMAIL in formats)
        + [standalone_pattern] * bool(number_pattern)
    )


def _replacement_sql(formats: tuple[PiiFormat, ...], key: str) -> str:
    def build_when_clause(fmt: PiiFormat) -> str:
        permuted_expr = _let(
            "radices", fmt.radices, _feistel_permute(fmt.symbols, f"{key}:{fmt.kind}")
        )
        pseudonym_expr = _let("permuted", permuted_expr, fmt.written)
        return f"""WHEN IF(value RLIKE r'^(?:{fmt.pattern})$', {fmt.valid}, false)
            THEN named_struct('kind', '{fmt.kind}', 'value', {pseudonym_expr})"""

    passthrough_expr = "named_struct('kind', string(NULL), 'value', value)"
    return (
        f"CASE {' '.join(map(build_when_clause, formats))} ELSE {passthrough_expr} END"
    )


def _feistel_permute(symbols: str, tweaked_key: str) -> str:
    """Return SQL for the keyed permutation of ``symbols`` within their ``radices``.

    The even and odd positions form the two halves. Each round adds a keyed hash of one half to the
    other, modulo the radices, and can be inverted by subtracting the same hash.
    """
    other_half_expr = "array_join(filter(state, (other, j) -> j % 2 != turn % 2), ',')"
    message_expr = f"concat_ws(':', '{tweaked_key}', array_join(radices, ','), turn, i, {other_half_expr})"
    round_hash_expr = f"bigint(conv(left(sha2({message_expr}, 256), 15), 16, 10))"
    return f"""aggregate(sequence(1, {FEISTEL_PASSES}), {symbols}, (state, turn) -> transform(state,
        (symbol, i) -> IF(i % 2 = turn % 2, int((symbol + {round_hash_expr}) % radices[i]), symbol)))"""
