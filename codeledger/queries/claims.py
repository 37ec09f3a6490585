"""Audit claim lines and assign codes to them using the stored releases."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from codeledger.operators import claims, coding
from codeledger.operators.releases import (
    ReleaseCalendar,
    Releases,
    get_latest_snapshot,
    filter_by_release,
)
from codeledger.sources.inputs import read_table
from codeledger.sources.scratch import materialize

log = logging.getLogger(__name__)


def audit_claims_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each claim line against the release in effect on its service date."""
    return claims.audit_as_of(*_read_lines_and_terms(spark, data_dir))


def audit_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim lines whose verdict differs between the service-date and latest releases."""
    return claims.audit_hindsight(*_read_lines_and_terms(spark, data_dir))


def provider_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, claims and amounts that fail the as-of audit, by provider and month."""
    return claims.summarize_by_provider(*_read_lines_and_terms(spark, data_dir))


def release_impact_on_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billing for the codes that the latest staged release removes or changes."""
    lines, terms = _read_lines_and_terms(spark, data_dir)
    staged = read_table(spark, data_dir, "staged_terms")
    candidate_release = Releases.of(staged).latest
    current_release = None if candidate_release is None else Releases.of(terms).latest
    return claims.compute_release_impact(
        lines,
        filter_by_release(terms, current_release),
        filter_by_release(staged, candidate_release),
    )


def device_spend_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate device spend by manufacturer and risk class as of each service date."""
    lines, terms = _read_lines_and_terms(spark, data_dir)
    devices = read_table(spark, data_dir, "stored_devices")
    return claims.compute_device_spend(lines, devices, ReleaseCalendar.of(terms))


def repair_claim_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map billed codes with missing leading zeros or extra punctuation to published codes."""
    return claims.suggest_code_repairs(*_read_lines_and_terms(spark, data_dir))


def frequent_billed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that each account for at least 0.5% of coded claim lines."""
    frequent_codes = claims.find_frequent_codes(
        read_table(spark, data_dir, "claim_lines")
    )
    return frequent_codes.withColumnRenamed("n_lines", "approx_lines")


def billing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billing delay quantiles per code list, to size the audit lookback window."""
    return claims.compute_delay_quantiles(read_table(spark, data_dir, "claim_lines"))


def match_uncoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match uncoded claim lines to codes in the latest release by text similarity."""
    lines, terms = _read_lines_and_terms(spark, data_dir)
    return coding.match_uncoded(lines, get_latest_snapshot(terms))


def suggest_claim_codes(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Suggest a code for each description received on or after ``cutoff`` and log the accuracy."""
    suggestions = coding.suggest_codes(*_read_lines_and_terms(spark, data_dir), cutoff)
    suggestions = materialize(suggestions, "suggestions")
    metrics = coding.compute_suggestion_accuracy(suggestions).first()
    log.info("suggested codes for %d labelled lines: accuracy %.5s", *metrics)
    return suggestions.drop("is_correct")


def _read_lines_and_terms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "claim_lines"), read_table(
        spark, data_dir, "stored_terms"
    )
