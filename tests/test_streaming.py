"""Check that streaming jobs match the batch results regardless of arrival order or restarts."""

from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from codeledger.model import KEY_COLUMNS, TARGETS, TERMS
from codeledger.queries import claims_sql, streams_sql
from codeledger.sources.inputs import read_table, stream_table
from codeledger.sources.tables import Staging, Store
from codeledger.streaming.claims import ClaimAudit, WeeklyCodeUsage
from codeledger.streaming.job import BatchPartitionedTable
from codeledger.streaming.terms import CodeTracker, ContinuousUpsert
from codeledger.streaming.workbooks import WorkbookExtraction
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_rows, connect_duckdb
from tests.support.plain_extract import parse_file
from tests.support.tables import arrow_table, write_tables
from tests.support.workbooks import file_row, make_code_list_workbook

TABLES = make_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def whole(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("whole"), **TABLES)


@pytest.fixture
def expected(whole):
    with connect_duckdb(whole) as conn:
        yield lambda statement: conn.sql(statement).fetchall()


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream a table to a job in two randomly ordered halves. The second run fails after a write
    but before its micro-batch is committed, so a third run must recover from the failure.
    """

    def run_with_recovery(table_name: str, job_factory):
        rows = Random(0).sample(TABLES[table_name], len(TABLES[table_name]))
        source_dir = tmp_path / "inbox" / f"{table_name}.parquet"
        source_dir.mkdir(parents=True)
        original_write = BatchPartitionedTable.write

        def write_and_fail(*args):
            original_write(*args)
            raise OSError("a failure made up for the test")

        def run_job():
            job = job_factory(str(tmp_path / "job"))
            job.catch_up(stream_table(spark, str(source_dir.parent), table_name))
            return job

        pq.write_table(arrow_table(table_name, rows[::2]), source_dir / "first.parquet")
        run_job()
        redelivered = rows[:6:2] if table_name == "workbooks" else []
        pq.write_table(
            arrow_table(table_name, rows[1::2] + redelivered),
            source_dir / "second.parquet",
        )
        with (
            patch.object(BatchPartitionedTable, "write", write_and_fail),
            pytest.raises(StreamingQueryException),
        ):
            run_job()
        return run_job()

    return run_with_recovery


def test_workbook_extraction(spark, deliver):
    job = deliver("workbooks", lambda root: WorkbookExtraction(spark, root))
    files = [parse_file(**row) for row in TABLES["workbooks"]]
    file_status_df = job.files().selectExpr("path", "cause IS NOT NULL")
    assert_rows(file_status_df, [(file.path, file.is_rejected) for file in files])
    staged_dfs = Staging(spark, job.staging.root).read()
    for target in TARGETS:
        expected_rows = [
            row for file in files if not file.is_rejected for row in file.rows[target]
        ]
        assert_rows(staged_dfs[target], expected_rows)


def test_workbook_extraction_records_status_of_every_delivery(spark, tmp_path):
    source_dir = tmp_path / "workbooks.parquet"
    source_dir.mkdir()
    workbook_1 = make_code_list_workbook(["1", "One"])
    workbook_2 = make_code_list_workbook(["2", "Two"])
    deliveries = [
        [
            file_row("TERM 21.xlsx", b"made-up damage"),
            *[file_row("TERM 22.xlsx", workbook_1)] * 2,
        ],
        [
            file_row("TERM 21.xlsx", workbook_1),
            file_row("TERM 22.xlsx", workbook_2, "202603"),
        ],
        [file_row("TERM 21.xlsx", workbook_1), file_row("TERM 22.xlsx", workbook_2)],
    ]
    for n, files in enumerate(deliveries):
        pq.write_table(arrow_table("workbooks", files), source_dir / f"{n}.parquet")
        job = WorkbookExtraction(spark, str(tmp_path / "job"))
        job.catch_up(stream_table(spark, str(tmp_path), "workbooks"))

    staged_df = job.staging.table(TERMS).read().select(KEY_COLUMNS)
    assert_rows(
        staged_df, [("202601", "21", "1"), ("202601", "22", "1"), ("202603", "22", "2")]
    )
    assert_rows(job.staged_per_file().select("status", "n_terms"), [("staged", 1)] * 3)
    assert_rows(
        job.arrivals().filter("status != 'staged'").select("path", "status", "cause"),
        [
            ("TERM 21.xlsx", "rejected", "unreadable"),
            ("TERM 22.xlsx", "skipped", "another copy came with it"),
            ("TERM 21.xlsx", "skipped", "already staged"),
            ("TERM 22.xlsx", "skipped", "already staged with other content"),
        ],
    )


def test_continuous_upsert(spark, deliver, whole, expected, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.write({TERMS: read_table(spark, whole, "stored_terms")})
    job = deliver("staged_terms", lambda root: ContinuousUpsert(spark, root, store))
    expected_rows = [row[:-1] for row in expected(streams_sql.STREAM_STAGED_UPSERT)]
    assert_rows(
        store.table(TERMS).read().select(*KEY_COLUMNS, "row_hash"), expected_rows
    )
    assert_rows(
        job.set_aside(), expected("FROM staged_terms WHERE codigo || termo IS NULL")
    )


def test_code_tracker(spark, deliver, expected):
    job = deliver("staged_terms", lambda root: CodeTracker(spark, root))
    assert_rows(job.codes(), expected(streams_sql.STREAM_CODE_TRACKER))


def test_claim_audit(spark, deliver, whole, expected):
    terms_df = read_table(spark, whole, "stored_terms")
    job = deliver("claim_lines", lambda root: ClaimAudit(spark, root, terms_df))
    assert_rows(job.daily_totals(), expected(streams_sql.STREAM_CLAIM_AUDIT))
    expected_findings = [
        row[:3] for row in expected(claims_sql.AUDIT_CLAIMS_AS_OF) if row[2] != "valid"
    ]
    assert_rows(
        job.findings().select("line_id", "versao", "verdict"), expected_findings
    )


def test_weekly_code_usage(spark, deliver, whole, expected):
    job = deliver("claim_lines", lambda root: WeeklyCodeUsage(spark, root))
    usage_df = job.usage(read_table(spark, whole, "stored_terms"))
    assert_rows(usage_df, expected(streams_sql.STREAM_WEEKLY_CODE_USAGE))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
