"""Small, randomized tables of synthetic test data in which nearly every row is an edge case.

Values are drawn from small pools to produce key collisions, code churn and boundary dates.
"""

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from codeledger.model import TARGETS, TERMS, Target
from codeledger.sources.inputs import SCHEMAS, STAGED_TABLES, STORED_TABLES
from tests.support.plain_extract import fingerprint
from tests.support.tables import NOON
from tests.support.workbooks import (
    CORE_HEADER,
    DEVICE_HEADER,
    DRUG_HEADER,
    RawCell,
    file_row,
    make_code_list_workbook,
    workbook,
)

STORED_RELEASES = [
    "",
    "202401",
    "2024013",
    "202403",
    "202413",
    "202503",
    "202601",
    "3/é=%41 *",
]
LISTS = ["18", "018", "19", "20", "22", "", " 19"]
CODES = [
    "1",
    "01",
    "1 ",
    " 1",
    "0",
    "",
    "A-1",
    "a1",
    "7\n",
    "é",
    "\U0001f600",
    "\uff5e",
]
TERM_TEXTS = [
    "Sonda fina",
    " Sonda fina\xa0",
    "sonda FINA",
    "Cate\u0301ter de 12 mm",
    "Catéter de 12 mm",
    "",
    "\u3000",
    "a b c d e f g h i j k l",
    "Luva\u200b",
    "12",
    "__NULL__",
    'it\'s ${x} \\ "y"',
]
DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2025, 3, 15),
    date(2025, 6, 30),
    date(2025, 12, 31),
    date(2026, 1, 15),
    date(9999, 12, 30),
    None,
    None,
]
VALUES = {
    "termo": TERM_TEXTS,
    "fabricante": [
        "Alfa Ltda",
        "ALFA",
        " Alfa Ltda\t",
        "Beta",
        "Gama",
        "Delta",
        "",
        None,
    ],
    "registro_anvisa": [*map(str, range(10, 40)), " 10", "010", "ISENTO", "", None],
    "classe_risco": ["I", "II", "III", "IV", "ii", "III ", "", None],
}
CELLS = [
    "1",
    "01",
    " 2",
    "Sonda",
    " ",
    "\xa0",
    "",
    None,
    None,
    "Código",
    "2012-1-5",
    "2012-01-05T08:30",
    "2012-1-5 00:00",
    "2012-02-30",
    "0000-01-01",
    "1500-02-28",
    "10/10/2012",
    "41192",
    " 2012-01-05",
]
EXTRA_LABELS = ["Sigla", "", "TERMO", "descricao", "Descrição detalhada", 'a"b|c', None]
INVALID_LABELS = ["Grupo", "Termo", "Código", "Sigla", "modelo"]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    sheets, sheet_rows = _make_sheets(rng)
    return {
        **_make_stored_and_staged_tables(rng),
        "sheets": sheets,
        "sheet_rows": sheet_rows,
        "workbooks": _make_workbooks(rng),
        "claim_lines": _make_claim_lines(rng),
        "withdrawals": _make_withdrawals(rng),
        "term_rules": _make_rules(rng),
    }


def _record(rng: Random, target: Target, key: tuple) -> dict:
    values = {
        f.name: rng.choice(
            DAYS if f.is_date else VALUES.get(f.name, [*TERM_TEXTS[:7], None])
        )
        for f in target.content
    }
    row_hash = rng.choice(["a", "a", "a", "a ", "", fingerprint(list(values.values()))])
    staged_at = NOON + timedelta(hours=rng.randrange(2))
    key_columns = dict(zip(("versao", "tabela", "codigo"), key))
    return {**key_columns, **values, "row_hash": row_hash, "staged_at": staged_at}


def _make_stored_and_staged_tables(rng: Random) -> dict[str, list[dict]]:
    def sample(items, fraction: float) -> list:
        return [item for item in items if rng.random() < fraction]

    stored_keys = sample(product(STORED_RELEASES, LISTS, CODES), 0.6)
    clean_keys = sample(
        product(["", "202402", "202409", "202601"], LISTS[1:], CODES), 0.6
    )
    dirty_keys = list(product(["202403", "4 new"], LISTS, [*CODES, None]))
    tables = {}
    for target in TARGETS:
        fraction = 0.8 if target.is_extension else 1
        target_keys = [
            sample((key for key in keys if target.tabela in (None, key[1])), fraction)
            for keys in (stored_keys, clean_keys, rng.choices(dirty_keys, k=200))
        ]
        if target.is_extension:
            target_keys[0] += [
                ("202503", target.tabela, "no core"),
                ("no core", target.tabela, "1"),
            ]
            target_keys[2] += [("only extensions", target.tabela, "1")]
        stored_rows, clean_rows, dirty_rows = (
            [_record(rng, target, key) for key in keys] for keys in target_keys
        )
        dirty_rows += [
            {**row, "termo": None} for row in sample(dirty_rows, 0.1)
        ] + sample(dirty_rows, 0.1)
        tables[STORED_TABLES[target]] = stored_rows
        tables[STAGED_TABLES[target]] = clean_rows + dirty_rows
    tables["staged_terms"].append(
        {**_record(rng, TERMS, ("202503", "19", "1")), "termo": None}
    )
    return tables


def _make_header(rng: Random, tabela: str, is_sound: bool) -> list:
    first, *others = {"19": DEVICE_HEADER, "20": DRUG_HEADER}.get(tabela, CORE_HEADER)
    others = others[: rng.randint(4, len(others))] + [rng.choice(EXTRA_LABELS[:-1])]
    rng.shuffle(others)
    if not is_sound:
        first = rng.choice([first, first, "Código", " Código", "código"])
        others[rng.randrange(len(others))] = rng.choice(INVALID_LABELS + EXTRA_LABELS)
    elif rng.random() < 0.3:
        first, others = "Código anterior", [*others, first]
    padded = [label and rng.choice(["", "\t", "\xa0"]) + label for label in others]
    return [first, *padded, *rng.choice([[], [None, "Termo"]])]


def _make_grid(rng: Random, tabela: str, is_sound: bool) -> list[list]:
    preamble = rng.choices(
        [["Title"], [None, "Note"], [""], [None], []], k=rng.randrange(8)
    )
    if not is_sound:
        preamble += [["More"]] * rng.randrange(7)
    body = [
        rng.choices(CELLS, k=rng.randrange(14)) for _ in range(rng.choice([0, 4, 12]))
    ]
    return [*preamble, _make_header(rng, tabela, is_sound), *body]


def _make_sheets(rng: Random) -> tuple[list[dict], list[dict]]:
    sheets = []
    rows = [{"sheet_id": -1, "row_idx": 0, "cells": CORE_HEADER}]
    for sheet_id in range(70):
        versao = rng.choice(["202402", "202601", "faulty"])
        tabela = rng.choice(LISTS)
        sheets.append(
            dict(zip(SCHEMAS["sheets"], (sheet_id, versao, tabela, "a.xlsx", "Itens")))
        )
        grid = _make_grid(rng, tabela, is_sound=versao != "faulty")
        if versao == "faulty" and rng.random() < 0.1:
            grid = []
        elif (versao, tabela) in (("202601", "20"), ("202402", "22")):
            grid = [_make_header(rng, tabela, is_sound=True)]
        rows += [
            {"sheet_id": sheet_id, "row_idx": 3 * n, "cells": c}
            for n, c in enumerate(grid)
        ]
    rng.shuffle(rows)
    return sheets, rows


def _make_workbooks(rng: Random) -> list[dict]:
    def make_workbook(sheets: dict[str, str], is_sound: bool = True) -> bytes:
        typed_cells = [
            7,
            2.5,
            datetime(2012, 10, 10, 8, 30),
            RawCell('t="b"', "<v>1</v>"),
            RawCell('s="1"'),
        ]
        grids = {}
        for name, tabela in sheets.items():
            grid = [*_make_grid(rng, tabela, is_sound), rng.choices(typed_cells, k=15)]
            grids[name] = [
                [None, *(" " if cell == "" else cell for cell in row)] for row in grid
            ]
        return workbook(grids, shared=rng.random() < 0.5, is_1904=rng.random() < 0.5)

    combined_name = "TERM - Demais terminologias.xlsx"
    combined_sheets = {
        " CAPA 2": "",
        "ÍNDICE\xa0": "",
        "Tab 19 Tab 3": "19",
        "b Tab 018": "",
        "a Tab 9": "",
    }
    unique_rows = [[code, "Sonda", "2024-01-01"] for code in ("1", "01", "1 ", "new")]
    releases = {
        "202601": {
            "TERM 19.xlsx": make_code_list_workbook(*unique_rows),
            "TERM 5.xlsx": make_code_list_workbook(),
        },
        "3/é=%41 *": {
            "TERM 20.xlsx": make_code_list_workbook(),
            "_TERM 018.xlsx": make_code_list_workbook(*unique_rows),
        },
        "dirty rows": {
            f"TERM 64/{combined_name}": make_workbook(
                {**combined_sheets, "A Lista de Terminologias": ""}
            ),
            "a/b/TERM 19 TERM 20.xlsx": make_workbook({"Itens": "19"}),
            "a b/TERM 19.xlsx": make_workbook({"Itens": "19"}),
            "TERM x TERM 20.xlsx": make_workbook({"Itens": "20"}),
            "TERM 18.xlsx": make_workbook({"c": ""}),
            f"TERM {'9' * 25}.xlsx": make_workbook({"Itens": ""}),
            "TERM 640.xlsx": b"ignored",
            "TERM 22.XLSX": b"ignored",
        },
        "faulty sheets": {
            f"{n}/TERM 19.xlsx": make_workbook({"Itens": "19"}, False) for n in range(6)
        },
        "faulty files": {
            combined_name: make_workbook(
                {"Tab 1": "", "tab 2": "", "i\u0301ndice": ""}
            ),
            "TERM 1.xlsx": make_workbook({"a": "", "b": ""}),
            "TERM 2.xlsx": make_workbook({"Capa": ""}),
            "TERM 3.xlsx": b"",
            "TERM 4.xlsx": make_workbook({"a": ""})[:300],
            "TERM 5.xlsx": make_workbook({"a": ""}),
            "TERM 6.xlsx": make_workbook({}),
            "term 7.xlsx": make_workbook({"a": ""}),
        },
        "nothing": {"~$TERM 1.xlsx": b"lock"},
        "only a cover": {combined_name: make_workbook({"Capa": ""})},
    }
    return [
        file_row(f"{versao}/{name}", content, versao)
        for versao, files in releases.items()
        for name, content in files.items()
    ]


def _make_claim_lines(rng: Random) -> list[dict]:
    texts = [
        *TERM_TEXTS,
        None,
        "fina, SONDA",
        "cateter 12 mm",
        "a b c d e f g h i x y",
        "?",
    ]
    lines = [
        {
            "line_id": line_id,
            "claim_id": rng.randrange(40),
            "provider_id": rng.choice([1, 2, 3, None]),
            "tabela": rng.choice([*LISTS, "19", "99", None]),
            "codigo": rng.choice([*CODES, "001", "A.1", "-", "9", None, None, None]),
            "item_text": rng.choice(texts),
            "service_date": rng.choice(DAYS),
            "received_at": datetime(2025, 10, 1)
            + timedelta(hours=rng.randint(-50, 50)),
            "quantity": rng.choice([1, 2, 2**31 - 1, None]),
            "amount_cents": rng.choice([100, -30, 10**12, None]),
        }
        for line_id in range(600)
    ]
    return lines + rng.choices(lines, k=50) + lines[:1] * 300


def _make_withdrawals(rng: Random) -> list[dict]:
    keys = rng.choices(
        list(product([*STORED_RELEASES, None], LISTS, [*CODES, None])), k=100
    )
    keys += [
        *product(["202401"], LISTS, CODES),
        *product(["202503"], ["20"], [*CODES, "no core"]),
    ]
    return [
        dict(zip(SCHEMAS["withdrawals"], (n, *key, NOON))) for n, key in enumerate(keys)
    ]


def _make_rules(rng: Random) -> list[dict]:
    kinds = [
        "required",
        "digits",
        "trimmed",
        "max_length",
        "not_before_start",
        "unknown",
    ]
    pairs = list(product(["codigo", *TERMS.content_columns, "sigla", "versao"], kinds))
    return [
        {
            "rule_id": n,
            "tabela": rng.choice([None, "18", "", "99"]),
            "field": field,
            "kind": kind,
            "max_chars": rng.choice([None, 1, 10]),
        }
        for n, (field, kind) in enumerate(pairs * 2)
    ]
