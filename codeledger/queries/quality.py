"""Data quality and completeness queries for the loaded data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import union_all
from codeledger.model import CODE_KEY_COLUMNS, DEVICES, TERMS
from codeledger.operators import constraints, makers, quality
from codeledger.operators.duplicates import find_duplicate_devices
from codeledger.operators.releases import get_latest_snapshot
from codeledger.operators.risk import compute_holdout_accuracy, predict_risk_classes
from codeledger.sources.inputs import (
    STAGED_TABLES,
    STORED_TABLES,
    read_stored,
    read_table,
)
from codeledger.sources.scratch import materialize

log = logging.getLogger(__name__)


def fingerprint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and staged rows with a hash mismatch that would cause false or missed changes."""
    return union_all(
        quality.find_hash_mismatches(
            read_table(spark, data_dir, table_name), target
        ).selectExpr(f"'{table_name}' AS source_table", "*")
        for target, table_name in [*STORED_TABLES.items(), *STAGED_TABLES.items()]
    )


def lookalike_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored codes that differ from another only by padding, punctuation or leading zeros."""
    return quality.lookalike_codes(read_table(spark, data_dir, "stored_terms"))


def terminology_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored terms that violate a validation rule set by their code list's maintainers."""
    terms, rules = (
        read_table(spark, data_dir, name) for name in ("stored_terms", "term_rules")
    )
    return quality.find_rule_violations(terms, rules)


def terms_missing_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug and device terms with no extension row, e.g. after an interrupted load."""
    return constraints.find_terms_missing_extension(read_stored(spark, data_dir))


def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's fill rate per release and code list."""
    return quality.compute_fill_rates(read_stored(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, per release and across all releases."""
    return quality.estimate_distinct_counts(read_stored(spark, data_dir))


def registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device registrations with conflicting manufacturers or risk classes within a release."""
    return makers.find_registration_conflicts(
        read_table(spark, data_dir, "stored_devices")
    )


def maker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group device manufacturers into connected components by shared registration numbers."""
    return makers.maker_groups(read_table(spark, data_dir, "stored_devices"))


def resolve_duplicate_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device codes that refer to the same product, across all releases."""
    stored = read_stored(spark, data_dir)
    return find_duplicate_devices(stored[TERMS], stored[DEVICES]).drop(
        "is_published", "n_published"
    )


def resolve_partner_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partner device codes that duplicate a published product or another partner entry."""
    stored = read_stored(spark, data_dir)
    partner_devices = read_table(spark, data_dir, "partner_devices")
    duplicates = find_duplicate_devices(stored[TERMS], stored[DEVICES], partner_devices)
    return duplicates.filter("NOT is_published").drop("is_published")


def predict_risk_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a risk class for the latest devices without a valid one, and log holdout accuracy."""
    stored = read_stored(spark, data_dir)
    predictions = predict_risk_classes(
        get_latest_snapshot(stored[DEVICES]), stored[TERMS]
    )
    predictions = materialize(predictions, "risk-classes")
    metrics = compute_holdout_accuracy(predictions).first()
    log.info(
        "risk classes of %d held-out devices: accuracy %.5s, baseline %.5s", *metrics
    )
    return predictions.selectExpr(
        *CODE_KEY_COLUMNS, "held_out", "predicted_class", "confidence"
    )
