"""Check the workbook queries against a brute-force reference extraction."""

from collections import Counter

import pytest

from codeledger.model import DEVICES, DRUGS, EXTENSIONS, TARGETS, TERMS
from codeledger.queries import streams, workbooks
from codeledger.sources.inputs import STORED_TABLES
from tests.support.compare import assert_rows
from tests.support.plain_extract import ParsedFile, parse_file, role
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def files(data_dir) -> list[ParsedFile]:
    return [parse_file(**row) for row in read_rows(data_dir, "workbooks")]


@pytest.fixture(scope="module")
def extracted(files) -> list[ParsedFile]:
    rejected_releases = {file.versao for file in files if file.is_rejected}
    return [
        file for file in files if file.sources and file.versao not in rejected_releases
    ]


def get_target_rows(files, target):
    return [row for file in files for row in file.rows[target]]


def test_sheet_listing(spark, data_dir, files):
    expected = [
        (file.path, position, file.versao, name, role(name))
        for file in files
        for position, name in enumerate(file.sheets, start=1)
    ]
    assert_rows(workbooks.workbook_sheet_listing(spark, data_dir), expected)


def test_manifest(spark, data_dir, files):
    sources = sorted(
        (file.versao, int(tabela), sheet, file.path.split("/"), tabela)
        for file in files
        for sheet, tabela in file.sources.items()
    )
    part_counts = Counter((s[0], s[-1]) for s in sources)
    seen = Counter()
    expected = []
    for versao, _, sheet, segments, tabela in sources:
        seen.update([versao, (versao, tabela)])
        part = (seen[versao, tabela], part_counts[versao, tabela])
        expected.append(
            (versao, seen[versao], tabela, "/".join(segments), sheet, *part)
        )
    assert_rows(workbooks.release_manifest(spark, data_dir), expected)


def test_routing_faults(spark, data_dir, files):
    faults = [
        (file.versao, file.path, *fault)
        for file in files
        for fault in file.routing_faults
    ]
    nonempty_releases = {
        file.versao for file in files if file.routing_faults or file.sources
    }
    no_source_faults = {
        (file.versao, None, None, "no_sources")
        for file in files
        if file.versao not in nonempty_releases
    }
    assert_rows(
        workbooks.release_routing_faults(spark, data_dir), [*faults, *no_source_faults]
    )


def test_readiness(spark, data_dir, files, extracted):
    def compute_readiness(versao: str) -> tuple:
        release_files = [file for file in files if file.versao == versao]
        list_ids = [
            tabela for file in release_files for tabela in file.sources.values()
        ]
        n_ignored = sum(file.is_ignored for file in release_files)
        n_unroutable = sum(bool(file.routing_faults) for file in release_files)
        is_ready = any(file.versao == versao for file in extracted)
        return (
            versao,
            len(release_files),
            n_ignored,
            n_unroutable,
            len(list_ids),
            len(set(list_ids)),
            is_ready,
        )

    actual_df = workbooks.check_release_folder(spark, data_dir).drop("n_faulty")
    assert_rows(actual_df, map(compute_readiness, {file.versao for file in files}))


def test_workbook_faults_match_rejected_files(spark, data_dir, files):
    faults_df = workbooks.workbook_faults(spark, data_dir).filter("path IS NOT NULL")
    expected = [
        (file.path, file.has_faulty_sheet) for file in files if file.is_rejected
    ]
    assert_rows(faults_df.selectExpr("path", "scope IS NOT NULL").distinct(), expected)


def test_decoded_cells(spark, data_dir, files):
    expected = [
        (file.path, name, *position, text)
        for file in files
        for name, cells in file.sheets.items()
        if role(name) == "data"
        for position, text in cells.items()
    ]
    assert_rows(workbooks.decode_workbook_cells(spark, data_dir), expected)


def test_extracted_core(spark, data_dir, extracted):
    assert_rows(
        workbooks.extract_release(spark, data_dir), get_target_rows(extracted, TERMS)
    )


def test_extracted_extensions(spark, data_dir, extracted):
    drugs = [
        ("medicamento", *row[:5], None, None, row[5], None, None, row[6])
        for row in get_target_rows(extracted, DRUGS)
    ]
    devices = [
        ("opme", *row[:3], None, None, *row[3:])
        for row in get_target_rows(extracted, DEVICES)
    ]
    assert_rows(workbooks.extract_extensions(spark, data_dir), drugs + devices)


def test_resumed_extraction(spark, data_dir, extracted):
    expected = []
    for versao, tabela in {
        (f.versao, tabela) for f in extracted for tabela in f.sources.values()
    }:
        for target in (t for t in TARGETS if t.tabela in (None, tabela)):
            hashes = [
                row[-1]
                for row in get_target_rows(extracted, target)
                if row[:2] == (versao, tabela)
            ]
            hash_bounds = min(hashes, default=None), max(hashes, default=None)
            expected.append((versao, target.name, tabela, len(hashes), *hash_bounds))
    assert_rows(workbooks.resume_stopped_extract(spark, data_dir), expected)


def test_ingest_report(spark, data_dir, files, extracted):
    terms = get_target_rows(extracted, TERMS)
    key_counts = Counter(row[:3] for row in terms)
    invalid_releases = {
        row[0] for row in terms if key_counts[row[:3]] > 1 or None in row[2:4]
    }
    loaded_releases = {file.versao for file in extracted} - invalid_releases
    expected = []
    for target in TARGETS:
        stored = read_rows(data_dir, STORED_TABLES[target])
        stored_hashes = {
            (r["versao"], r["tabela"], r["codigo"]): r["row_hash"] for r in stored
        }
        for versao in {file.versao for file in files}:
            rows = [
                row
                for row in get_target_rows(extracted, target)
                if row[0] == versao in loaded_releases
            ]
            n_inserted = sum(row[:3] not in stored_hashes for row in rows)
            n_unchanged = sum(stored_hashes.get(row[:3]) == row[-1] for row in rows)
            status = "loaded" if versao in loaded_releases else "rejected"
            expected.append(
                (
                    versao,
                    target.name,
                    status,
                    n_inserted,
                    len(rows) - n_inserted - n_unchanged,
                    n_unchanged,
                )
            )
    assert_rows(workbooks.ingest_release(spark, data_dir), expected)


def test_streamed_extraction(spark, data_dir, files):
    expected = []
    for file in files:
        status = (
            "ignored"
            if file.is_ignored
            else "rejected" if file.is_rejected else "staged"
        )
        staged_files = [file] if status == "staged" else []
        hashes = [row[-1] for row in get_target_rows(staged_files, TERMS)]
        n_extensions = sum(
            len(get_target_rows(staged_files, target)) for target in EXTENSIONS
        )
        stats = len(hashes), n_extensions, min(hashes, default=None)
        expected.append((file.path, file.versao, status, *stats))
    assert_rows(streams.stream_workbook_extract(spark, data_dir), expected)
