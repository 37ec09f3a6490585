"""The searches, estimates and models. The products and makers are made up for the tests."""

from datetime import date, datetime
from itertools import combinations
from random import Random

import pytest

from codeledger.frames import local_frame
from codeledger.model import TERMS
from codeledger.operators.coding import suggest_codes
from codeledger.operators.components import connected_components
from codeledger.operators.duplicates import find_duplicate_devices
from codeledger.operators.label_hints import propose_fields
from codeledger.operators.layouts import find_layouts
from codeledger.operators.quality import estimate_distinct_counts
from codeledger.operators.risk import RISK_CLASSES, predict_risk_classes
from codeledger.operators.similarity import find_nearest
from codeledger.queries import claims, history_sql, quality, quality_sql, sheets
from tests.support.compare import assert_rows, connect_duckdb
from tests.support.tables import make_df, row
from tests.support.workbooks import CORE_HEADER, DRUG_HEADER


@pytest.mark.parametrize("threshold", [0.7, 0.45])
def test_find_nearest_matches_brute_force_at_any_text_length(spark, threshold):
    rng = Random(5)
    vocabulary = [f"w{n}" for n in range(60)]

    def perturb(words: list[str]) -> list[str]:
        sampled = rng.sample(words, round(len(words) * rng.uniform(0.6, 1)))
        return sorted({*sampled, *rng.sample(vocabulary, rng.randrange(4))})

    base_texts = [rng.sample(vocabulary, rng.randrange(35)) for _ in range(40)]
    examples = [
        (rng.choice("ab"), perturb(rng.choice(base_texts)), str(n)) for n in range(300)
    ]
    texts = [
        (rng.choice("ab"), perturb(rng.choice(base_texts)), str(n)) for n in range(400)
    ]
    similarities = {
        (text_id, answer): len({*words} & {*example_words})
        / len({*words, *example_words})
        for scope, words, text_id in texts
        for example_scope, example_words, answer in examples
        if scope == example_scope and words
    }
    best_scores = {}
    for (text_id, _), similarity in similarities.items():
        if similarity >= best_scores.get(text_id, threshold):
            best_scores[text_id] = similarity

    schema = {"scope": "string", "words": "array<string>"}
    matches = find_nearest(
        local_frame(spark, texts, {**schema, "text_id": "string"}),
        local_frame(spark, examples, {**schema, "answer": "string"}),
        threshold,
    ).collect()
    assert sorted((match.text_id, match.similarity) for match in matches) == sorted(
        best_scores.items()
    )
    assert all(
        similarities[match.text_id, match.answer] == match.similarity
        for match in matches
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(80)]
    star = [("s", f"s{n}") for n in range(50)] * 2
    ring = [(f"r{n}", f"r{(n + 1) % 9}") for n in range(9)]
    edges_df = local_frame(
        spark, [*chain, *star, *ring, ("x", "x")], {"a": "string", "b": "string"}
    )
    labels_df = connected_components(edges_df)
    grouped = labels_df.selectExpr("left(node, 1) AS shape", "component").groupBy(
        "shape", "component"
    )
    assert_rows(grouped.count().drop("component"), [("c", 81), ("s", 51), ("r", 9)])
    assert labels_df.select("component").distinct().count() == 3


def test_duplicate_devices_exclude_variants_of_the_same_family(spark):
    listings = {
        "1": ("Parafuso ósseo cortical 4X20MM", "PO-20", "Alfa Médica Ltda.", "100"),
        "2": ("Tornillo 4 x 20 mm", "po 20 R2", "Another maker", " 100"),
        "3": (
            "CORTICAL PARAFUSO OSSEO ESTERIL 4X20MM",
            "PO20",
            "ALFA  MEDICA",
            "ISENTO",
        ),
        "4": ("Parafuso ósseo cortical 4X20MM", None, None, "100"),
        "other size": ("Parafuso ósseo cortical 4X25MM", "PO-20", "Alfa Médica", "100"),
        "other product": ("Fio guia 4X20MM", "PO-20", "Alfa Médica", "N/A"),
        "model 1.5": ("Broca longa 2MM", "B 1.5", "Beta", "200"),
        "model 15": ("Broca longa 2MM", "B 15", "Beta", "200"),
        "either model": ("Broca longa 2MM", None, "Beta", "200"),
        "vague": ("Broca", "N/A", "Beta", "200"),
        "vague too": ("Broca", "N/A", "Beta", "200"),
    }
    columns = ("termo", "modelo", "fabricante", "registro_anvisa")
    rows = [
        row(
            code,
            versao="2" if code == "3" else "1",
            tabela="19",
            **dict(zip(columns, values)),
        )
        for code, values in listings.items()
    ]
    terms_df = make_df(spark, "stored_terms", rows)
    devices_df = make_df(spark, "stored_devices", rows)
    duplicates_df = find_duplicate_devices(terms_df, devices_df)
    assert_rows(
        duplicates_df.select("codigo", "product_codigo", "n_codes"),
        [(c, "3", 4) for c in "1234"],
    )


def linked_pairs(spark, listings: dict[str, tuple]) -> set[tuple[str, str]]:
    columns = ("termo", "modelo", "fabricante", "registro_anvisa")
    rows = [
        row(code, tabela="19", **dict(zip(columns, values)))
        for code, values in listings.items()
    ]
    terms_df = make_df(spark, "stored_terms", rows)
    devices_df = make_df(spark, "stored_devices", rows)
    duplicates = sorted(
        find_duplicate_devices(terms_df, devices_df)
        .select("codigo", "product_codigo")
        .collect()
    )
    return {
        (a, b)
        for (a, product_a), (b, product_b) in combinations(duplicates, 2)
        if product_a == product_b
    }


def test_linking_tolerates_typos_in_manufacturers_and_non_numeric_models(spark):
    listings = {
        "a1": ("Cateter balão 3MM", "CB-3", "Alfa Medica", None),
        "a2": ("Cateter balão 3MM", "CB-3", "Alfa Medca", None),
        "a3": ("Cateter balão 3MM", "CB-3", "AlfaMedica", None),
        "rival": ("Cateter balão 3MM", "CB-3", "Beta Medica", None),
        "f1": ("Sonda flexível", "Flexline", "Gama", "300"),
        "f2": ("Sonda flexível", "Flexline", "Gama", "300"),
        "f3": ("Sonda flexível", "Flexlnie", "Gama", "300"),
        "small": ("Sonda flexível", "Flexline S", "Gama", "300"),
        "medium": ("Sonda flexível", "Flexline M", "Gama", "300"),
    }
    expected = {
        pair for group in "af" for pair in combinations([group + n for n in "123"], 2)
    }
    assert linked_pairs(spark, listings) == expected


def test_injected_duplicates_are_found_with_high_precision_and_recall(spark):
    rng = Random(0)

    def make_word() -> str:
        return "".join(
            rng.choice("bdfglmnprtvz") + rng.choice("aeiou") for _ in range(4)
        )

    def add_typo(text: str) -> str:
        index = rng.choice(
            [n for n, letter in enumerate(text[:17]) if letter.isalpha()]
        )
        return text[:index] + rng.choice(["", "x", text[index] * 2]) + text[index + 1 :]

    manufacturers = [f"{make_word()} {make_word()} Ltda" for _ in range(12)]
    listings = {}
    for family in range(100):
        base_term = f"{make_word()} {make_word()} {make_word()}"
        manufacturer = rng.choice(manufacturers)
        for size in range(10, 13):
            termo = f"{base_term} {size}MM"
            model = f"M-{family} {size}" if family % 3 else make_word()
            listings[f"{family} {size}"] = (termo, model, manufacturer, str(family))
            listings[f"rival {family} {size}"] = (
                termo,
                model,
                f"{make_word()} SA",
                f"9{family:04}",
            )
            listings[f"{family} {size} again"] = (
                rng.choice([termo.upper(), add_typo(termo), f"{termo} kit"]),
                rng.choice([model.replace("-", ""), f"{model} R2"]),
                rng.choice(
                    [
                        add_typo(manufacturer),
                        manufacturer.removesuffix(" Ltda").replace(" ", ""),
                    ]
                ),
                rng.choice([str(family), "ISENTO", None]),
            )
    expected = {
        (code.removesuffix(" again"), code) for code in listings if "again" in code
    }
    actual = linked_pairs(spark, listings)
    assert len(actual & expected) >= 0.99 * len(actual) and len(
        actual & expected
    ) >= 0.95 * len(expected)


def test_duplicate_devices_include_recoded_devices(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    duplicates = quality.resolve_duplicate_devices(spark, data_dir).collect()
    product_by_code = {device.codigo: device.product_codigo for device in duplicates}
    recoded = connect_duckdb(data_dir).sql(history_sql.RECODED_TERMS).fetchall()
    pairs = [(old, new) for _, tabela, old, new, _ in recoded if tabela == "19"]
    assert sum(
        product_by_code.get(old, old) == product_by_code.get(new) for old, new in pairs
    ) >= 0.9 * len(pairs)
    assert max(device.n_codes for device in duplicates) <= 8


def test_unknown_labels_are_mapped_by_name_or_by_content(spark):
    def make_data_row(n: int) -> list[str]:
        drug_cells = [f"Frasco {n} ml", f"Laboratório {'ABC'[n % 3]}", f"{n:013}"]
        return [
            f"{n:08}",
            f"Soro tipo {n}",
            "2020-01-01",
            "",
            "2020-06-01",
            *drug_cells,
            "?!",
            f"{n:08}",
        ]

    headers = [
        DRUG_HEADER,
        [
            CORE_HEADER[0],
            "TERMO",
            *CORE_HEADER[2:],
            "Embalagem",
            "Quem faz",
            "Registro Anvisa",
        ],
        [*DRUG_HEADER, "Nota", "Código anterior"],
    ]
    sheet_metadata = [
        {"sheet_id": n, "versao": "1", "tabela": "20"} for n in range(len(headers))
    ]
    sheet_rows = [
        {"sheet_id": sheet_id, "row_idx": n, "cells": make_data_row(n) if n else header}
        for sheet_id, header in enumerate(headers)
        for n in range(20)
    ]
    rows_df = make_df(spark, "sheet_rows", sheet_rows)
    proposals_df = propose_fields(
        rows_df, find_layouts(make_df(spark, "sheets", sheet_metadata), rows_df)
    )
    assert {proposal.label: proposal.field for proposal in proposals_df.collect()} == {
        "TERMO": "termo",
        "Embalagem": "apresentacao",
        "Quem faz": "laboratorio",
        "Registro Anvisa": "registro_anvisa",
        "Nota": None,
        "Código anterior": None,
    }


def test_risk_model_beats_majority_class_baseline_on_held_out_families(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    latest_release_sql = "FROM stored_devices QUALIFY versao = max(versao) OVER ()"
    class_by_code = dict(
        connect_duckdb(data_dir)
        .sql(f"SELECT codigo, classe_risco {latest_release_sql}")
        .fetchall()
    )
    held_out = quality.predict_risk_class(spark, data_dir).filter("held_out").collect()
    true_classes = [class_by_code[device.codigo] for device in held_out]
    n_correct = sum(
        device.predicted_class == class_by_code[device.codigo] for device in held_out
    )
    assert len(held_out) >= 1_000
    assert n_correct >= max(map(true_classes.count, RISK_CLASSES)) + 0.3 * len(held_out)


def test_held_out_labels_do_not_leak_into_training(spark):
    def predict(*devices: tuple) -> list:
        rows = [
            row(
                str(n),
                nome_tecnico="Stent",
                registro_anvisa=registration,
                classe_risco=risk_class,
            )
            for n, (registration, risk_class) in enumerate(devices)
        ]
        empty_terms_df = make_df(spark, "stored_terms", [])
        predictions_df = predict_risk_classes(
            make_df(spark, "stored_devices", rows), empty_terms_df
        )
        return sorted(
            predictions_df.select("held_out", "predicted_class", "confidence").collect()
        )

    baseline = predict(("1", "III"), ("10", "I"), ("15", "I"), ("20", None))
    assert [prediction[:2] for prediction in baseline] == [
        (False, "III"),
        (True, "III"),
        (True, "III"),
    ]
    assert baseline == predict(("1", "III"), ("10", "IV"), ("15", "II"), ("20", "iv"))
    assert predict(("10", "I")) == [(True, None, None)]


def test_suggested_codes_meet_accuracy_threshold_on_later_lines(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    billed = connect_duckdb(data_dir).sql(
        "SELECT line_id, true, tabela, codigo FROM claim_lines"
    )
    suggested = claims.suggest_claim_codes(spark, data_dir).filter("labelled").collect()
    assert len(suggested) >= 1_000
    assert len(set(map(tuple, suggested)) & set(billed.fetchall())) >= 0.8 * len(
        suggested
    )


def test_suggestions_train_only_on_lines_before_cutoff(spark):
    before_cutoff = datetime(2025, 9, 30, 23, 59)
    cutoff = datetime(2025, 10, 1)
    billed = [
        ("hemog.", "1", before_cutoff),
        ("HEMOG", "2", cutoff),
        ("raio torax urgente", None, cutoff),
        ("rxt", "2", cutoff),
        (" ", "2", cutoff),
    ]
    lines = [
        {
            "line_id": n,
            "tabela": "22",
            "codigo": code,
            "item_text": text,
            "received_at": received_at,
        }
        for n, (text, code, received_at) in enumerate(billed)
    ]
    terms = [row("1", termo="Hemograma"), row("2", termo="Raio X de tórax")]
    suggestions_df = suggest_codes(
        make_df(spark, "claim_lines", lines),
        make_df(spark, "stored_terms", terms),
        date(2025, 10, 1),
    )
    expected = [(1, True, "1"), (2, False, "2"), (3, True, None)]
    assert_rows(
        suggestions_df.select("line_id", "labelled", "suggested_codigo"), expected
    )


def test_suggestions_return_nearest_term_at_any_text_length(spark):
    def make_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}w{n}" for n in range(n_words))

    terms = {f"t{n}": make_text(f"t{n}", n) for n in (10, 11, 12, 13, 14, 40)}
    expected = {f"{term_text} two more": code for code, term_text in terms.items()}
    terms |= {"nearer": make_text("s", 9), "further": f"{make_text('s', 4)} x y"}
    expected |= {make_text("t10", 7): "t10", make_text("s", 6): "nearer"}
    expected |= {make_text("t40", 16): "t40", make_text("t40", 15): None}
    cutoff = datetime(2025, 10, 1)
    lines = [
        {"line_id": n, "item_text": t, "received_at": cutoff}
        for n, t in enumerate(expected)
    ]
    terms_df = make_df(
        spark, "stored_terms", [row(code, termo=t) for code, t in terms.items()]
    )
    suggestions_df = suggest_codes(
        make_df(spark, "claim_lines", lines), terms_df, cutoff.date()
    )
    assert_rows(
        suggestions_df.select("line_id", "suggested_codigo"),
        enumerate(expected.values()),
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = (
        connect_duckdb(data_dir).sql(quality_sql.EXACT_DISTINCT_COUNTS).fetchall()
    )
    profile = quality.approx_distinct_profile(spark, data_dir).collect()
    assert sorted(tuple(approx_row)[:-1] for approx_row in profile) == sorted(
        row[:-1] for row in exact_counts
    )
    for approx_row, exact_row in zip(sorted(profile), sorted(exact_counts)):
        assert approx_row[-1] == pytest.approx(exact_row[-1], rel=0.03)


def test_distinct_counts_exclude_nulls_and_include_empty_strings(spark):
    terms_df = make_df(spark, "stored_terms", [row("1", termo=""), row("2", termo="")])
    profile_df = estimate_distinct_counts({TERMS: terms_df}).filter(
        "field IN ('termo', 'descricao')"
    )
    assert_rows(
        profile_df.select("field", "approx_distinct"),
        [("termo", 1), ("descricao", 0)] * 2,
    )


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (quality.predict_risk_class, ["tabela", "codigo"]),
        (quality.resolve_duplicate_devices, ["tabela", "codigo"]),
        (claims.suggest_claim_codes, ["line_id"]),
        (quality.resolve_partner_devices, ["tabela", "codigo"]),
        (sheets.map_unknown_labels, ["tabela", "label"]),
        (sheets.map_partner_labels, ["tabela", "label"]),
    ],
)
def test_models_return_one_row_per_key(spark, data_dir, query, key):
    key_values = query(spark, data_dir).select(*key).collect()
    assert len(set(key_values)) == len(key_values)
