"""Tests for the jobs that read from a release folder."""

import json
from datetime import date, datetime

import pytest

from codeledger import cli
from codeledger.model import DEVICES, DRUGS, TERMS
from codeledger.plans.drills import fail_extract_during_write
from codeledger.plans.extract import extract_release, read_sheet
from codeledger.plans.ingest import ingest_release
from codeledger.plans.inspection import check_release_folder
from codeledger.sources.filesystem import FileSystem
from codeledger.sources.folders import scan_release
from codeledger.sources.tables import Staging, Store, fault_table
from tests.support.compare import assert_rows
from tests.support.tables import get_parquet_mtimes
from tests.support.workbooks import (
    DATE_LABELS,
    DEVICE_HEADER,
    DRUG_HEADER,
    make_code_list_workbook,
    workbook,
    write_folder,
)

NO_DATES = [None] * 3
RELEASE = {
    "TERM 018 - taxas.xlsx": make_code_list_workbook(
        ["007", "Diária", datetime(2020, 3, 1)], ["8", "Taxa"]
    ),
    "TERM 20.xlsx": make_code_list_workbook(
        ["1", "Soro", *NO_DATES, "Bolsa", "Alfa"], header=DRUG_HEADER
    ),
    "vol [1]/TERM 19 a.xlsx": make_code_list_workbook(
        ["1", "Pino", *NO_DATES, "P1"], header=DEVICE_HEADER
    ),
    "_vol 2/TERM 19 b.xlsx": make_code_list_workbook(["2", "Placa"]),
    "TERM - Demais terminologias.xlsx": workbook(
        {
            "Índice": [["x"]],
            "Tab 63": [["Código", "Grupo", *DATE_LABELS], [1, "Exames"]],
        }
    ),
    "~$TERM 20.xlsx": b"",
    "TERM 64.xlsx": b"never opened",
    "notes.txt": b"never opened",
}


@pytest.fixture
def folder(tmp_path) -> str:
    return write_folder(tmp_path / "release {1}", RELEASE)


@pytest.fixture
def staging(spark, tmp_path) -> Staging:
    return Staging(spark, str(tmp_path / "new" / "staging"))


def test_ingest_loads_release_and_is_idempotent(spark, folder, staging, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    first_run = ingest_release(spark, folder, "202601", staging.root, store.root)
    assert [row[3:] for row in first_run.rows()] == [(6, 0, 0), (1, 0, 0), (2, 0, 0)]
    stored_dfs = store.read()
    assert_rows(
        stored_dfs[TERMS].select("tabela", "codigo", "termo", "inicio_vigencia"),
        [
            ("018", "007", "Diária", date(2020, 3, 1)),
            ("018", "8", "Taxa", None),
            ("20", "1", "Soro", None),
            ("19", "1", "Pino", None),
            ("19", "2", "Placa", None),
            ("63", "1", "Exames", None),
        ],
    )
    assert_rows(stored_dfs[DRUGS].select("codigo", "laboratorio"), [("1", "Alfa")])
    assert_rows(
        stored_dfs[DEVICES].select("codigo", "modelo"), [("1", "P1"), ("2", None)]
    )

    mtimes_before = get_parquet_mtimes(store.root)
    second_run = ingest_release(spark, folder, "202601", staging.root, store.root)
    assert [row[3:] for row in second_run.rows()] == [(0, 0, 6), (0, 0, 1), (0, 0, 2)]
    assert get_parquet_mtimes(store.root) == mtimes_before


def test_read_sheet_uses_header_labels_as_column_names(spark, tmp_path):
    header = ["Código ", "Sigla", "SIGLA", "N.º", None, "Unlabelled"]
    content = make_code_list_workbook(
        ["007", "a", "A", 1, "x"], [" ", "no code"], ["8"], header=header
    )
    path = f"{write_folder(tmp_path, {'any.xlsx': content})}/any.xlsx"
    sheet_df = read_sheet(spark, path, "Itens")
    assert sheet_df.columns == ["Código", "Sigla", "SIGLA", "N.º"]
    assert_rows(sheet_df, [("007", "a", "A", "1"), ("8", None, None, None)])
    with pytest.raises(ValueError, match="one readable data sheet"):
        read_sheet(spark, path, "Capa")


def test_scan_finds_all_workbooks_including_hidden_and_empty_files(spark, tmp_path):
    names = [
        "a 100%.xlsx",
        "_b.xlsx",
        ".c.xlsx",
        "_d/.e/e.xlsx",
        "_f=1/g.xlsx",
        "h=1/i.xlsx",
    ]
    files = {**{name: name.encode() for name in names}, "empty.xlsx": b""}
    scanned_df = scan_release(spark, write_folder(tmp_path / "_in", files), "1")
    assert_rows(
        scanned_df.selectExpr("substring_index(path, '/_in/', -1)", "content"),
        files.items(),
    )


def test_scan_rejects_file_names_unsupported_by_jvm_encoding(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FileSystem, "_name_encoding", lambda self: "ANSI_X3.4-1968")
    with pytest.raises(FileNotFoundError, match="fármacos.*UTF-8"):
        scan_release(
            spark, write_folder(tmp_path, {"TERM 20 - fármacos.xlsx": b"x"}), "1"
        )


def test_check_reports_empty_folder_as_not_ready_and_raises_on_missing_folder(
    spark, tmp_path
):
    report_dir = str(tmp_path / "report")
    empty_dir = write_folder(tmp_path / "bare", {})
    assert check_release_folder(spark, empty_dir, "1", report_dir) == (
        "1",
        0,
        0,
        0,
        0,
        0,
        0,
        False,
    )
    assert_rows(
        fault_table(spark, report_dir).read().select("fault"), [("no_sources",)]
    )
    assert (
        cli.main(
            ["check", "--folder", empty_dir, "--release", "1", "--report", report_dir]
        )
        == 1
    )
    with pytest.raises(FileNotFoundError):
        check_release_folder(spark, str(tmp_path / "absent"), "1", report_dir)


def test_corrected_release_overwrites_only_its_own_partitions(
    spark, folder, staging, tmp_path
):
    extract_release(spark, folder, "202601", staging.root)
    corrected = {
        "TERM 018.xlsx": make_code_list_workbook(["9", "Nova"]),
        "TERM 20.xlsx": make_code_list_workbook(),
    }
    extract_release(
        spark, write_folder(tmp_path / "again", corrected), "202601", staging.root
    )
    staged_dfs = staging.read()
    expected = [("018", "9"), ("19", "1"), ("19", "2"), ("63", "1")]
    assert_rows(staged_dfs[TERMS].select("tabela", "codigo"), expected)
    assert (staged_dfs[DRUGS].count(), staged_dfs[DEVICES].count()) == (0, 2)


def test_failed_write_preserves_existing_partitions(spark, folder, staging, tmp_path):
    old_files = {"TERM 19.xlsx": make_code_list_workbook(["0", "Antigo"])}
    extract_release(
        spark, write_folder(tmp_path / "old", old_files), "202601", staging.root
    )
    fail_extract_during_write(scan_release(spark, folder, "202601"), staging)
    assert_rows(staging.table(TERMS).read().select("termo"), [("Antigo",)])
    assert staging.table(DEVICES).read().count() == 2

    # A killed process cannot clean up, so simulate the truncated file it would leave behind.
    partial_files = {
        "termo/.spark-staging-1/versao=202601/tabela=19/part-0.parquet": b"PAR1"
    }
    write_folder(tmp_path / "new" / "staging", partial_files)
    extract_release(spark, folder, "202601", staging.root)
    assert staging.table(TERMS).read().count() == 6


def test_cli_ingest_reports_success_and_validation_failure(
    spark, staging, tmp_path, capsys
):
    def run_ingest(release: str, *rows: list) -> int:
        folder = write_folder(
            tmp_path / release, {"LIST 22.xlsx": make_code_list_workbook(*rows)}
        )
        path_args = [
            "--folder",
            folder,
            "--staging",
            staging.root,
            "--store",
            str(tmp_path / "store"),
        ]
        return cli.main(["ingest", "--release", release, "--mark", "LIST", *path_args])

    assert run_ingest("good", ["1", "Consulta"]) == 0
    assert "termo loaded: 1 inserted" in capsys.readouterr().out
    assert run_ingest("bad", ["1", "Consulta"], ["1", "Consulta"]) == 1
    assert "duplicate_key in 2 termo rows" in capsys.readouterr().err


def test_cli_query_writes_parquet_output(spark, data_root, tmp_path):
    path_args = [
        "--data",
        str(data_root / "sf0.001"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(["query", "drug_preview", *path_args]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20
