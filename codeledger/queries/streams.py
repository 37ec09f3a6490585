"""Streaming jobs that run until all available input in a data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from codeledger.model import KEY_COLUMNS, SHUFFLE_KEY_COLUMNS, TERMS
from codeledger.operators.merge import action
from codeledger.queries.copies import copy_store
from codeledger.sources.inputs import read_table, stream_table
from codeledger.sources.scratch import create_scratch_folder
from codeledger.streaming.claims import ClaimAudit, WeeklyCodeUsage
from codeledger.streaming.terms import CodeTracker, ContinuousUpsert
from codeledger.streaming.workbooks import WorkbookExtraction


def stream_workbook_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream workbooks into staging and return the outcome for each file."""
    job = WorkbookExtraction(spark, create_scratch_folder(spark, "workbook-stream"))
    job.catch_up(stream_table(spark, data_dir, "workbooks"))
    return job.staged_per_file().drop("cause")


def stream_staged_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of staged terms into a copy of the store and return each row's merge action."""
    store = copy_store(spark, data_dir, [TERMS])
    job = ContinuousUpsert(spark, create_scratch_folder(spark, "upsert-stream"), store)
    job.catch_up(stream_table(spark, data_dir, "staged_terms"))
    old_hashes = read_table(spark, data_dir, "stored_terms").selectExpr(
        *KEY_COLUMNS, "row_hash AS old_hash"
    )
    new_hashes = job.winners().selectExpr(*KEY_COLUMNS, "row_hash AS new_hash")
    merged = store.table(TERMS).read()
    compared = merged.join(old_hashes, SHUFFLE_KEY_COLUMNS, "left").join(
        new_hashes, SHUFFLE_KEY_COLUMNS, "left"
    )
    return compared.selectExpr(
        *KEY_COLUMNS, "row_hash", f"{action('old_hash', 'new_hash')} AS action"
    )


def stream_code_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest published state of each code, handling out-of-order releases."""
    job = CodeTracker(spark, create_scratch_folder(spark, "code-stream"))
    job.catch_up(stream_table(spark, data_dir, "staged_terms"))
    return job.codes()


def stream_claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a stream of claim lines and return daily totals per verdict."""
    terms = read_table(spark, data_dir, "stored_terms")
    job = ClaimAudit(spark, create_scratch_folder(spark, "audit-stream"), terms)
    job.catch_up(stream_table(spark, data_dir, "claim_lines"))
    return job.daily_totals()


def stream_weekly_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly code usage to show adoption of new codes and continued use of removed ones."""
    job = WeeklyCodeUsage(spark, create_scratch_folder(spark, "usage-stream"))
    job.catch_up(stream_table(spark, data_dir, "claim_lines"))
    return job.usage(read_table(spark, data_dir, "stored_terms"))
