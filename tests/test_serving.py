"""Check that the predefined queries run on a loaded store and read only the partitions they need."""

import re
from datetime import datetime

import pytest

from codeledger import cli
from codeledger.plans import serving
from codeledger.plans.ingest import ingest_release
from codeledger.queries import catalog, history, workbooks
from tests.support.compare import assert_rows
from tests.support.tables import write_tables
from tests.support.workbooks import (
    DEVICE_HEADER,
    DRUG_HEADER,
    file_row,
    make_code_list_workbook,
    write_folder,
)

NO_DATES = [None] * 3
ENDED = datetime(2025, 1, 1)
SERUM = ["1", "Soro", *NO_DATES, "Bolsa", "Alfa"]
PINS = [[str(n), f"Pino {n}", *NO_DATES, f"P{n}"] for n in range(40)]
RELEASES = {
    "202512": {
        "TERM 22.xlsx": make_code_list_workbook(
            ["1", "Consulta"], ["2", "Exame", None, ENDED]
        ),
        "TERM 19.xlsx": make_code_list_workbook(*PINS, header=DEVICE_HEADER),
    },
    "202601": {
        "TERM 22.xlsx": make_code_list_workbook(["1", "Visita"]),
        "TERM 19.xlsx": make_code_list_workbook(*PINS, header=DEVICE_HEADER),
        "TERM 20.xlsx": make_code_list_workbook(SERUM, header=DRUG_HEADER),
    },
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("lake")
    for versao, files in RELEASES.items():
        folder = write_folder(root / versao, files)
        ingest_release(
            spark, folder, versao, str(root / "staging"), str(root / "store")
        )
    return str(root / "store")


@pytest.fixture
def folders_read(all_plans):
    """Return a function that extracts the partition filter values from a DataFrame's scans."""

    def get_partition_values(df) -> set[str]:
        filters = re.findall(r"PartitionFilters: (.*)", all_plans(df))
        return {
            re.search(r"(?:section|versao)#\d+[^=]* = ([\w-]+)\)", predicate)[1]
            for predicate in filters
        }

    return get_partition_values


def test_catalog_and_history_queries_on_loaded_store(spark, store):
    volumes_df = catalog.volume_per_terminology(spark, store)
    assert_rows(volumes_df, [("19", 80, 1), ("22", 3, 2), ("20", 1, 3)])
    drugs_df = catalog.drug_catalog(spark, store)
    assert_rows(drugs_df, [("202601", "20", "1", "Soro", "Bolsa", "Alfa", None)])
    procedures_df = catalog.open_procedures(spark, store)
    assert_rows(procedures_df, [("202512", "1", "Consulta"), ("202601", "1", "Visita")])
    changes_df = history.release_diff(spark, store).select("tabela", "codigo", "change")
    assert_rows(
        changes_df,
        [("22", "1", "changed"), ("22", "2", "removed"), ("20", "1", "added")],
    )
    assert history.term_history(spark, store).count() == 44


def test_code_list_and_release_filters_prune_partitions(spark, store, folders_read):
    assert folders_read(catalog.open_procedures(spark, store)) == {"other"}
    assert folders_read(catalog.drug_catalog(spark, store)) == {"20"}
    assert folders_read(spark.sql("SELECT * FROM termo WHERE tabela = '19'")) == {"19"}
    assert folders_read(history.release_diff(spark, store)) == set(RELEASES)


def test_code_lookup_reads_single_bucket(spark, store, folders_read):
    result_df = serving.look_up_code(spark, store, "19", "7")
    expected = [(versao, "Pino 7", "P7", None) for versao in RELEASES]
    assert_rows(result_df.select("versao", "termo", "modelo", "laboratorio"), expected)
    (section,) = folders_read(result_df)
    assert section.startswith("19-")

    release_df = serving.look_up_code(spark, store, "19", "7", "202512")
    assert release_df.count() == 1 and all(
        "202512" in path for path in release_df.inputFiles()
    )
    assert serving.look_up_code(spark, store, "19", "07").isEmpty()
    assert serving.look_up_code(spark, store, "22", "7").isEmpty()


def test_cli_lookup_and_sql_print_results(spark, store, capsys):
    assert cli.main(["lookup", "--store", store, "20", "1"]) == 0
    assert "Bolsa" in capsys.readouterr().out
    assert cli.main(["sql", "--store", store, "SELECT max(modelo) FROM opme"]) == 0
    assert "P9" in capsys.readouterr().out


def test_query_ingested_store_combines_results_of_five_queries(spark, tmp_path):
    files = [
        file_row(f"{versao}/{name}", content, versao)
        for versao, release_files in RELEASES.items()
        for name, content in release_files.items()
    ]
    rejected_file = file_row(
        "TERM 22.xlsx", make_code_list_workbook(["1", "a"], ["1", "b"]), "202602"
    )
    data_dir = write_tables(tmp_path, workbooks=[*files, rejected_file])
    assert_rows(
        workbooks.query_ingested_store(spark, data_dir, code=("22", "2")),
        [
            ("volume", "", "19", "", None, None, None, None, 80),
            ("volume", "", "20", "", None, None, None, None, 1),
            ("volume", "", "22", "", None, None, None, None, 3),
            ("drugs", "202601", "20", "1", "Soro", "Bolsa", "Alfa", None, None),
            ("open", "202512", "22", "1", "Consulta", None, None, None, None),
            ("open", "202601", "22", "1", "Visita", None, None, None, None),
            ("lookup", "202512", "22", "2", "Exame", None, None, None, None),
            ("diff", "202601", "20", "1", "Soro", None, None, "added", None),
            ("diff", "202601", "22", "1", "Visita", None, None, "changed", None),
            ("diff", "202601", "22", "2", "Exame", None, None, "removed", None),
        ],
    )
    assert workbooks.query_ingested_store(spark, write_tables(tmp_path)).collect() == []
