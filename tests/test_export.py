"""Tests that CSV export is lossless and uses the dialect expected by bulk loaders."""

from datetime import date
from itertools import product
from pathlib import Path

from codeledger.model import DRUGS, TERMS
from codeledger.plans.export import CsvExport, export_releases
from tests.support.compare import assert_rows
from tests.support.tables import make_df, row, staged


def export(spark, folder: Path, terms, drugs=()):
    csv_export = CsvExport(spark, str(folder))
    empty_terms = make_df(spark, "stored_terms", [])
    return csv_export, export_releases(
        staged(spark, terms, drugs), empty_terms, csv_export
    )


def test_csv_output_matches_expected_bytes(spark, tmp_path):
    terms = [
        row("007", termo=' a "b",\\', descricao="", inicio_vigencia=date(2020, 3, 1)),
        row("8 ", termo="x\r\né"),
    ]
    export(spark, tmp_path, terms)
    (csv_path,) = tmp_path.glob("termo/release=202601/*.csv")
    assert csv_path.read_bytes().decode() == (
        "versao,tabela,codigo,termo,descricao,"
        "inicio_vigencia,fim_vigencia,fim_implantacao,row_hash\n"
        '202601,22,007," a ""b"",\\","",2020-03-01,,,h\n'
        '202601,22,8 ,"x\r\né",,,,,h\n'
    )


def test_edge_case_values_round_trip(spark, tmp_path):
    fragments = [
        "",
        " ",
        "\t",
        "\r",
        "\n",
        '"',
        ",",
        "\\",
        "#",
        "\0",
        "\ufeff",
        "e\u0301",
        "\\N",
    ]
    texts = sorted(set(map("".join, product(fragments, repeat=3)))) + ["x" * 32_000]
    terms = [row(text, text, termo=text, descricao=text) for text in texts]
    terms += [
        row("1", versao=versao, fim_vigencia=date(1, 1, 1))
        for versao in ("", "#1", " a/b")
    ]
    csv_export, result = export(spark, tmp_path, terms)
    assert not result.rejections
    assert_rows(
        csv_export.table(TERMS).read(), make_df(spark, "stored_terms", terms).collect()
    )


def test_rerun_overwrites_files_and_removes_rejected_release(spark, tmp_path):
    drug = row("1", tabela="20")
    older_term = row("1", versao="202512")
    export(spark, tmp_path, [drug, older_term], [drug])
    csv_export, result = export(
        spark, tmp_path, [drug, row("2"), older_term, older_term]
    )
    assert result.rejections == {"202512": ["duplicate_key in 2 termo rows"]}
    assert_rows(csv_export.table(TERMS).read().select("codigo"), [("1",), ("2",)])
    assert (
        csv_export.table(DRUGS).read().isEmpty()
        and len(list(tmp_path.rglob("*.csv"))) == 1
    )
