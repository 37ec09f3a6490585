"""Small test cases with hand-computed results. All terms and claims are synthetic."""

from datetime import date

import pytest

from codeledger.frames import local_frame
from codeledger.operators.coding import compute_suggestion_accuracy
from codeledger.operators.risk import compute_holdout_accuracy
from codeledger.queries import catalog, claims, history, quality, sheets
from codeledger.sources.inputs import SCHEMAS
from tests.support.compare import assert_rows
from tests.support.tables import row, write_tables
from tests.support.workbooks import CORE_HEADER

JAN, MAR, MAY = "202501", "202503", "202505"
START, END = date(2025, 1, 10), date(2025, 1, 20)
TERMS = [
    row("1", versao=JAN, inicio_vigencia=START, fim_vigencia=END, descricao=" "),
    row("2", versao=JAN, descricao="text"),
    row("02", versao=JAN, termo=" padded"),
    row("2", versao=MAR, termo="renamed"),
    row(
        "1", versao=MAY, inicio_vigencia=START, fim_vigencia=END, fim_implantacao=START
    ),
    row("7", versao=JAN, tabela="20"),
    row("7", versao=MAY, tabela="20"),
    row("9", "core", versao=MAY, tabela="19", inicio_vigencia=END, fim_vigencia=START),
]
DRUGS = [
    row("7", "a", versao=JAN, tabela="20", apresentacao="Bolsa", laboratorio="Alfa"),
    row("7", "b", versao=MAY, tabela="20", apresentacao="Bolsa", laboratorio="Beta"),
]
DEVICES = [row("9", "device", versao=MAY, tabela="19", modelo="M9", fabricante="Gama")]
# Audit cases for list 22: billed code and service date, then expected release, verdict and term.
AUDITS = [
    (None, START, JAN, "incomplete", None),
    ("1", None, None, "incomplete", None),
    ("2", date(2024, 12, 31), None, "no_release", None),
    ("2", date(2025, 1, 1), JAN, "valid", "term 2"),
    ("2", date(2025, 2, 28), JAN, "valid", "term 2"),
    ("2", date(2025, 3, 1), MAR, "valid", "renamed"),
    ("2", date(2025, 5, 1), MAY, "not_listed", None),
    ("1 ", START, JAN, "not_listed", None),
    ("1", date(2025, 1, 9), JAN, "not_yet_valid", "term 1"),
    ("1", START, JAN, "valid", "term 1"),
    ("1", END, JAN, "valid", "term 1"),
    ("1", date(2025, 1, 21), JAN, "expired", "term 1"),
]
RULES = [
    (1, None, "termo", "trimmed", None),
    (2, "22", "codigo", "max_length", 1),
    (3, None, "fim_vigencia", "not_before_start", None),
    (4, "19", "descricao", "required", None),
    (5, None, "no such field", "required", None),
]
SHEETS = {
    (1, "22"): [
        ["A title"],
        [*CORE_HEADER, "Sigla"],
        ["1", "Um", *[None] * 3, " UM"],
        ["2", "II"],
    ],
    (2, "23"): [CORE_HEADER, ["1", "Um"], [" ", "No code"]],
    (3, "018"): [CORE_HEADER],
    (4, "24"): [["No header"]],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    billed_items = [("22", code, day) for code, day, *_ in AUDITS]
    billed_items += [("20", "7", None), ("19", "9", None)]
    claim_lines = [
        {"line_id": line_id, "tabela": tabela, "codigo": code, "service_date": day}
        for line_id, (tabela, code, day) in enumerate(billed_items)
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        stored_terms=TERMS,
        stored_drugs=DRUGS,
        stored_devices=DEVICES,
        claim_lines=claim_lines + claim_lines[:4],
        term_rules=[dict(zip(SCHEMAS["term_rules"], rule)) for rule in RULES],
        sheets=[
            {"sheet_id": sheet_id, "versao": MAY, "tabela": tabela}
            for sheet_id, tabela in SHEETS
        ],
        sheet_rows=[
            {"sheet_id": sheet_id, "row_idx": 3 * index, "cells": cells}
            for (sheet_id, _), rows in SHEETS.items()
            for index, cells in enumerate(rows)
        ],
    )


def test_claim_audit_verdicts_and_boundary_dates(spark, data):
    audit_df = claims.audit_claims_as_of(spark, data).filter(f"line_id < {len(AUDITS)}")
    assert_rows(audit_df, [(line_id, *case[2:]) for line_id, case in enumerate(AUDITS)])


def test_volumes_and_open_procedures(spark, data):
    volumes_df = catalog.volume_per_terminology(spark, data)
    assert volumes_df.collect() == [("22", 5, 1), ("20", 2, 2), ("19", 1, 3)]
    expected = [(JAN, "2", "term 2"), (JAN, "02", " padded"), (MAR, "2", "renamed")]
    assert_rows(catalog.open_procedures(spark, data), expected)


def test_catalogs(spark, data):
    jan_drug = (JAN, "20", "7", "term 7", "Bolsa", "Alfa")
    may_drug = (MAY, "20", "7", "term 7", "Bolsa", "Beta")
    assert_rows(
        catalog.drug_catalog(spark, data), [(*jan_drug, None), (*may_drug, None)]
    )
    assert_rows(catalog.drug_preview(spark, data, count=1), [(1, *jan_drug)])
    attributes = ("M9", "Gama", None, None, None)
    device = (MAY, "19", "9", "term 9", END, START, *attributes, "core", "device")
    assert_rows(catalog.device_catalog(spark, data), [device])


def test_lookups(spark, data):
    billed_df = catalog.code_lookup(spark, data).select(
        "codigo", "found", "laboratorio", "modelo"
    )
    matched = [
        ("1", True, None, None),
        ("7", True, "Beta", None),
        ("9", True, None, "M9"),
    ]
    assert_rows(
        billed_df, [*matched, ("2", False, None, None), ("1 ", False, None, None)]
    )
    lookup_df = catalog.lookup_one_code(
        spark, data, [("20", "7"), ("22", "7"), ("22", "02")]
    )
    expected = [(JAN, "7", "Alfa"), (MAY, "7", "Beta"), (JAN, "02", None)]
    assert_rows(lookup_df.select("versao", "codigo", "laboratorio"), expected)


@pytest.mark.parametrize(
    ("day", "in_rollout"), [(9, None), (10, True), (20, False), (21, None)]
)
def test_validity_includes_both_bounds(spark, data, day, in_rollout):
    is_valid = in_rollout is not None
    current_df = catalog.current_terms(spark, data, date(2025, 1, day)).select(
        "codigo", "in_rollout"
    )
    assert_rows(current_df, [("7", False)] + [("1", in_rollout)] * is_valid)
    valid_df = catalog.terms_valid_on_date(spark, data, date(2025, 1, day)).select(
        "codigo"
    )
    assert_rows(valid_df, zip(["2", "02", "2", "7", "7"] + ["1", "1"] * is_valid))


def test_list_missing_from_intermediate_release(spark, data):
    expected = [(target, "20", MAR, MAY, 1) for target in ("termo", "medicamento")]
    assert_rows(history.missing_lists(spark, data), expected)
    history_df = history.drug_history(spark, data)
    history_df = history_df.select(
        "from_versao", "to_versao", "version_no", "is_current", "laboratorio"
    )
    assert_rows(history_df, [(JAN, JAN, 1, False, "Alfa"), (MAY, MAY, 2, True, "Beta")])


def test_quality_reports(spark, data):
    variants_df = quality.lookalike_codes(spark, data).select(
        "versao", "codigo", "n_variants"
    )
    assert_rows(variants_df, [(JAN, "2", 2), (JAN, "02", 2)])
    violations_df = quality.terminology_rules(spark, data).select("rule_id", "codigo")
    assert_rows(violations_df, [(1, "02"), (2, "02"), (3, "9"), (4, "9")])
    fill_rates_df = quality.column_fill_rates(spark, data).filter(
        f"versao = '{JAN}' AND tabela = '22'"
    )
    assert_rows(
        fill_rates_df.select("field", "n_rows", "n_filled", "n_blank", "fill_rate"),
        [
            ("termo", 3, 3, 0, 1.0),
            ("descricao", 3, 2, 1, 2 / 3),
            ("inicio_vigencia", 3, 1, 0, 1 / 3),
            ("fim_vigencia", 3, 1, 0, 1 / 3),
            ("fim_implantacao", 3, 0, 0, 0.0),
        ],
    )


def test_sheet_reports(spark, data):
    assert_rows(
        sheets.extra_attributes(spark, data), [(1, 6, "Sigla", MAY, "22", "1", " UM")]
    )
    core_header = "|".join(CORE_HEADER)
    layouts = [
        (f"{core_header}|Sigla", 1, 1, "22", 2),
        (core_header, 2, 2, "018", 1),
        ("", 1, 1, "24", 0),
    ]
    assert_rows(sheets.header_shapes(spark, data).drop("versao"), layouts)


def test_accuracy_reports_exclude_unlabelled_and_training_rows(spark):
    suggestions = [
        (True, True),
        (True, True),
        (True, True),
        (True, False),
        (False, None),
    ]
    schema = dict.fromkeys(["labelled", "is_correct"], "boolean")
    assert_rows(
        compute_suggestion_accuracy(local_frame(spark, suggestions, schema)),
        [(4, 0.75)],
    )

    held_out = [("I", "I"), ("II", "II"), ("II", "III"), (None, "IV")]
    predictions = [(True, *pair, "I") for pair in held_out] + [(False, "I", "I", "I")]
    class_schema = dict.fromkeys(
        ["predicted_class", "true_class", "commonest_class"], "string"
    )
    actual_df = compute_holdout_accuracy(
        local_frame(spark, predictions, {"held_out": "boolean", **class_schema})
    )
    assert_rows(actual_df, [(4, 0.5, 0.25)])
