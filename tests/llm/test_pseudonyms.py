"""Tests that pseudonyms are format-preserving, one-to-one and depend only on value and secret.

All cards, accounts, addresses, numbers, dates and secrets here are synthetic test data.
"""

import hashlib
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from codeledger.llm.pseudonyms import FEISTEL_PASSES, pseudonymize
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.compare import assert_rows


def luhn_holds(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def cpf_holds(number: str) -> bool:
    digits = [int(digit) for digit in re.sub(r"\D", "", number)]
    remainders = [
        sum(d * (n + 1 - i) for i, d in enumerate(digits[:n])) % 11 for n in (9, 10)
    ]
    return digits[9:] == [
        0 if remainder < 2 else 11 - remainder for remainder in remainders
    ]


def iban_holds(account: str) -> bool:
    rotated = (account[4:] + account[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1


VALUES = {
    "4111111111111111": ("card", luhn_holds),
    "4111 1111 1111 1111": ("card", luhn_holds),
    "3782-822463-10005": ("card", luhn_holds),
    "GB82WEST12345698765432": ("iban", iban_holds),
    "GB82 WEST 1234 5698 7654 32": ("iban", iban_holds),
    "DE89 3704 0044 0532 0130 00": ("iban", iban_holds),
    "FR1420041010050500013M02606": ("iban", iban_holds),
    "111.444.777-35": ("cpf", cpf_holds),
    "667-45-6789": (
        "ssn",
        re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)....").fullmatch,
    ),
    "192.0.2.44": ("ip_address", IPv4Address),
    "+1 (202) 555-0143": ("phone", lambda value: value.startswith("+1 (")),
    "202.555.0143": ("phone", bool),
    "+44 20 7946 0958": ("phone", lambda value: value.startswith("+44 ")),
    "2024-02-29": ("date", date.fromisoformat),
    "29/02/2024": ("date", lambda value: datetime.strptime(value, "%d/%m/%Y")),
    "02/29/2024": ("date", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    "Ana.Lima+7@mail.example.com": (
        "email",
        lambda value: value.endswith("@mail.example.com"),
    ),
}


def pseudonymize_texts(spark, texts: list[str], secret: str = "made up") -> list[str]:
    rows = (
        pseudonymize(documents(spark, enumerate(texts)), secret)
        .orderBy("doc_id")
        .collect()
    )
    return [row.text for row in rows]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    return dict(zip(VALUES, pseudonymize_texts(spark, list(VALUES))))


@pytest.mark.parametrize("value", VALUES)
def test_pseudonym_is_different_valid_value_with_same_format(pseudonyms, value):
    pseudonym, (_, is_valid) = pseudonyms[value], VALUES[value]
    assert (
        pseudonym != value and shape(pseudonym) == shape(value) and is_valid(pseudonym)
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert pseudonyms["+1 (202) 555-0143"][-4:] == pseudonyms["202.555.0143"][-4:]
    account = pseudonyms["GB82 WEST 1234 5698 7654 32"]
    assert (
        account.replace(" ", "") == pseudonyms["GB82WEST12345698765432"]
        and "WEST" in account
    )
    new_date = date.fromisoformat(pseudonyms["2024-02-29"])
    assert pseudonyms["29/02/2024"] == f"{new_date:%d/%m/%Y}"
    assert pseudonyms["02/29/2024"] == f"{new_date:%m/%d/%Y}"


def test_replaces_values_throughout_long_text(spark, pseudonyms):
    filler = generate_text(1, 30_000)

    def build_text(values) -> str:
        return (
            f"{filler}\n("
            + "), ou;".join(values)
            + f"!! {filler} "
            + ". ".join(values)
            + "."
        )

    actual = pseudonymize(
        documents(spark, [(1, build_text(VALUES))]), "made up"
    ).first()
    assert actual.text == build_text(pseudonyms.values())
    assert actual.pseudonyms == 2 * [
        (VALUES[value][0], pseudonym) for value, pseudonym in pseudonyms.items()
    ]


def test_different_secret_produces_different_pseudonyms(spark, pseudonyms):
    assert set(pseudonymize_texts(spark, list(VALUES), "also made up")).isdisjoint(
        pseudonyms.values()
    )


def test_invalid_values_are_unchanged(spark):
    texts = [
        "4111111111111112 and 111.444.777-36 and 666-12-3456 and 123-00-4567",
        "256.1.1.1 or 01.2.3.4 or version 1.2.3.4.5 or 2023-02-29 or 1899-12-31 or 13/13/2020",
        "id4111111111111111 4111111111111111x 0.4111111111111111 +1 23 45 a@b costs 1,250.00",
        "GB83WEST12345698765432 GB82WEST123456987654321 GB82WEST1234569876543 NO00ABCDEFGHIJK",
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_pseudonymization_permutes_value_domain(spark):
    addresses = [".".join(f"{n:04}") for n in range(10_000)]
    dates = [str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73_049, 24)]
    new_addresses, new_dates = map(
        str.split, pseudonymize_texts(spark, [" ".join(addresses), " ".join(dates)])
    )
    assert sorted(new_addresses) == addresses != new_addresses
    assert len(set(map(date.fromisoformat, new_dates))) == len(dates)


def test_pseudonym_is_reversible_with_secret(pseudonyms):
    digits = [int(digit) for digit in re.sub(r"\D", "", pseudonyms["202.555.0143"])]
    prefix = f"{hashlib.sha256(b'made up').hexdigest()}:phone:{','.join(['10'] * 10)}"
    for round_num in range(FEISTEL_PASSES, 0, -1):
        other_half = ",".join(map(str, digits[1 - round_num % 2 :: 2]))
        for pos in range(round_num % 2, 10, 2):
            digest = hashlib.sha256(
                f"{prefix}:{round_num}:{pos}:{other_half}".encode()
            ).hexdigest()
            digits[pos] = (digits[pos] - int(digest[:15], 16)) % 10
    assert "".join(map(str, digits)) == "2025550143"


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_pii_pass_through(spark, rows):
    docs = documents(spark, rows)
    result_df = pseudonymize(docs.selectExpr("*", "1 AS pseudonyms"), "made up")
    assert result_df.columns == [*docs.columns, "pseudonyms"]
    assert_rows(result_df.drop("pseudonyms"), docs.collect())
    assert result_df.filter("size(pseudonyms) != 0").isEmpty()
