import re
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codeledger.frames import local_frame
from codeledger.functions.dates import parse_date
from codeledger.functions.fingerprint import fingerprint
from codeledger.functions.names import (
    classify_file,
    extract_list_number,
    classify_sheet,
)
from codeledger.functions.text import normalize_code, is_digits, literal_array, word_set
from codeledger.model import TERMS
from tests.support import plain_extract
from tests.support.tables import make_df

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
texts = st.text(
    st.sampled_from(plain_extract.WHITESPACE + "\x1f\u200b")
    | st.characters(codec="utf-8")
)


def evaluate(spark, expression: str, values) -> list:
    df = local_frame(spark, [(value,) for value in values], {"value": "string"})
    return [row[0] for row in df.selectExpr(expression).collect()]


def fingerprints(spark, *rows: dict) -> list[str]:
    hashed = make_df(spark, "stored_terms", rows).selectExpr(fingerprint(TERMS))
    return [row[0] for row in hashed.collect()]


def test_fingerprint_format_is_pinned(spark):
    row = {"termo": "Curativo simples", "inicio_vigencia": date(2020, 3, 1)}
    expected = "3729745639934599375953627860124881b54307f5933b09c365fac6bedc8453"
    assert fingerprints(spark, row) == [expected]


@few_examples
@given(
    st.lists(
        st.tuples(*[st.none() | texts] * 2, *[st.none() | st.dates()] * 3), min_size=20
    )
)
def test_fingerprint_matches_hashlib(spark, contents):
    rows = [dict(zip(TERMS.content_columns, values)) for values in contents]
    assert fingerprints(spark, *rows) == [
        plain_extract.fingerprint(values) for values in contents
    ]


@pytest.mark.parametrize(
    ("edit", "is_change"),
    [
        ({"termo": "\t Gaze estéril\xa0\n"}, False),
        ({"codigo": "2", "versao": "202601"}, False),
        ({"descricao": "__NULL__"}, False),
        ({"descricao": ""}, True),
        ({"termo": "gaze estéril"}, True),
        ({"termo": "Gaze estéril\u200b"}, True),
        ({"termo": unicodedata.normalize("NFD", "Gaze estéril")}, True),
        ({"termo": None, "descricao": "Gaze estéril"}, True),
    ],
)
def test_fingerprint_change_detection(spark, edit, is_change):
    row = {"termo": "Gaze estéril"}
    before, after = fingerprints(spark, row, row | edit)
    assert (before != after) == is_change


def test_parse_date_requires_year_month_day_prefix(spark):
    valid_dates = ["2012-01-05", "2012-1-5", "2012-01-05 08:30:00", "2012-01-05T08:30"]
    invalid_dates = [
        "2012-02-30",
        "05/01/2012",
        "41192",
        "2012",
        " 2012-01-05",
        "12-01-05",
        "2012-1-5 00:00",
        "2012-1-05\n",
        "0000-01-01",
        "",
        None,
    ]
    assert set(evaluate(spark, parse_date("value"), valid_dates)) == {date(2012, 1, 5)}
    assert set(evaluate(spark, parse_date("value"), invalid_dates)) == {None}


@few_examples
@given(
    st.lists(
        texts | st.sampled_from(["'", "\\", "${spark.app.name}", "--", "%_"]),
        min_size=20,
    )
)
def test_arbitrary_text_round_trips_as_sql_literal(spark, values):
    assert spark.sql(f"SELECT {literal_array(values)}").first()[0] == values


def test_word_set_matches_nfd_normalization(spark):
    def get_expected_words(text: str) -> list[str]:
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", text)
            if unicodedata.category(c)[0] != "M"
        )
        return sorted(set(re.findall("[a-z0-9]+", "".join(base_chars).lower())))

    code_points = [
        n for n in range(0xD800) if n < 0x370 or unicodedata.decomposition(chr(n))
    ]
    samples = [f"X{chr(code_point)}1 x" for code_point in code_points]
    assert evaluate(spark, word_set("value"), samples) == list(
        map(get_expected_words, samples)
    )


def test_is_digits_requires_only_ascii_digits(spark):
    actual = evaluate(
        spark, is_digits("value"), ["007", "7\n", "", "\u0663", "1.0", None]
    )
    assert actual == [True, False, False, False, False, None]


def test_normalize_code(spark):
    actual = evaluate(spark, normalize_code("value"), ["00.120-3 ", "0a0", "000", "é"])
    assert actual == ["1203", "a0", "", ""]


def test_publisher_prefix_is_matched_literally(spark):
    names = [
        "C.L 018 x.xlsx",
        "CxL 18.xlsx",
        "C.L 640.xlsx",
        "TERM 18.xlsx",
        "~$C.L 1.xlsx",
    ]
    file_types = evaluate(spark, classify_file("value", "C.L"), names)
    assert file_types == ["single", "unknown", "submission", "unknown", "lock"]
    assert evaluate(spark, extract_list_number("value", "C.L"), names[:2]) == [
        "018",
        None,
    ]


def test_sheet_roles(spark):
    names = [
        "\x1f CAPA 2",
        "ÍNDICE ",
        "indice",
        "Índice 2",
        "A Lista de Terminologias",
        "Tab 1",
    ]
    roles = evaluate(spark, classify_sheet("value"), names)
    assert roles == ["cover", "index", "index", "data", "metadata", "data"]
