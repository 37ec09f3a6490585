"""Queries that track changes to the code lists across releases."""

from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import union_by_target
from codeledger.model import DRUGS, KEY_COLUMNS, TARGETS, TERMS
from codeledger.operators import diffs, history, succession
from codeledger.operators.releases import Releases
from codeledger.plans.change_log import write_change_log
from codeledger.plans.history_table import HistoryTable, write_history
from codeledger.sources.inputs import read_stored, read_table
from codeledger.sources.scratch import create_scratch_folder


def release_diff(
    spark: SparkSession, data_dir: str, release_pair: tuple[str, str] | None = None
) -> DataFrame:
    """Return codes added, removed or changed between two releases (default: the latest two)."""
    terms = _terms(spark, data_dir)
    old_release, new_release = release_pair or Releases.of(terms).last_step
    return diffs.diff_releases(terms, old_release, new_release, "termo")


def extension_diff(
    spark: SparkSession, data_dir: str, release_pair: tuple[str, str] | None = None
) -> DataFrame:
    """Return drug and device rows that differ between two releases (default: the latest two)."""
    stored = read_stored(spark, data_dir)
    old_release, new_release = release_pair or Releases.of(stored[TERMS]).last_step
    return diffs.diff_extensions(stored, old_release, new_release)


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes to terms, drugs and devices between consecutive releases."""
    stored = read_stored(spark, data_dir)
    releases = Releases.of(stored[TERMS])
    return union_by_target(
        TARGETS,
        lambda target: diffs.find_field_changes(stored[target], releases, target),
    )


def release_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed, changed and reinstated codes per list between consecutive releases."""
    return diffs.compute_churn(*_read_terms_and_releases(spark, data_dir))


def missing_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lists and extensions dropped entirely from a release, and when they reappeared."""
    stored = read_stored(spark, data_dir)
    return diffs.find_missing_lists(stored, Releases.of(stored[TERMS]))


def release_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, verify and return the change feed from which every release can be rebuilt."""
    change_feed = write_change_log(
        read_stored(spark, data_dir), create_scratch_folder(spark, "change-log")
    )
    return change_feed.selectExpr("target", *KEY_COLUMNS, "operation", "row_hash")


def retroactive_validity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retroactive changes to validity dates, which can invalidate earlier audit results."""
    return diffs.find_retroactive_changes(_terms(spark, data_dir))


def term_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of every code."""
    return write_history(
        _terms(spark, data_dir), f"{create_scratch_folder(spark, 'history')}/terms"
    )


def drug_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each drug's packaging, manufacturer and registration."""
    stored = read_stored(spark, data_dir)
    return history.build_history(stored[DRUGS], Releases.of(stored[TERMS]), DRUGS)


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a combined SCD Type 2 history of each device's term and attributes."""
    terms, releases = _read_terms_and_releases(spark, data_dir)
    return history.build_device_history(
        terms, read_table(spark, data_dir, "stored_devices"), releases
    )


def history_after_late_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of the stored releases, then merge in any staged releases it is missing."""
    table = HistoryTable(spark, create_scratch_folder(spark, "history"))
    table.fold_in(_terms(spark, data_dir))
    table.fold_in(
        history.get_latest_hashes(read_table(spark, data_dir, "staged_terms"))
    )
    return table.read()


def code_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each code's lifecycle across releases, identifying removals with no end date."""
    return history.build_lifecycles(*_read_terms_and_releases(spark, data_dir))


def effective_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date ranges in which each code was both published and valid."""
    return history.compute_effective_periods(_terms(spark, data_dir))


def recoded_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that a release reassigned from one code to another."""
    return succession.find_recodings(*_read_terms_and_releases(spark, data_dir))


def code_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from each renumbered code to its final successor."""
    return succession.build_crosswalk(*_read_terms_and_releases(spark, data_dir))


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_terms")


def _read_terms_and_releases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Releases]:
    terms = _terms(spark, data_dir)
    return terms, Releases.of(terms)
