"""Check the primary key, not-null and foreign key constraints that Parquet does not enforce.

Staged rows are not yet validated, so any number of them may share a key. They are always
aggregated by key before a join.
"""

from pyspark.sql import DataFrame

from codeledger.frames import union_by_target, summarize
from codeledger.functions.text import literal
from codeledger.model import (
    EXTENSIONS,
    KEY_COLUMNS,
    SHUFFLE_KEY_COLUMNS,
    TERMS,
    TargetFrames,
    Target,
)
from codeledger.operators.joins import join_lookup


def lacks_required_value(target: Target) -> str:
    """Return a SQL predicate that is true if any of the target's non-nullable columns is null."""
    return f"({' OR '.join(f'{name} IS NULL' for name in target.not_null_columns)})"


def find_duplicate_keys(staged: TargetFrames) -> DataFrame:
    """Return the duplicate keys in each target, flagging those with conflicting hashes."""
    key_hashes = union_by_target(
        staged, lambda target: staged[target].selectExpr(*KEY_COLUMNS, "row_hash")
    )
    counts = summarize(
        key_hashes.filter("codigo IS NOT NULL"),
        ["target", *KEY_COLUMNS],
        "count(*) AS n_rows",
        "count(DISTINCT row_hash) AS n_hashes",
    )
    return counts.filter("n_rows > 1").selectExpr("*", "n_hashes > 1 AS conflicting")


def count_required_nulls(staged: TargetFrames) -> DataFrame:
    """Count the nulls in each non-nullable column, by target and release."""

    def count_nulls(target: Target) -> DataFrame:
        checks_sql = ", ".join(
            f"struct('{name}' AS field, count(*) AS n_rows, count_if({name} IS NULL) AS n_null)"
            for name in target.not_null_columns
        )
        counts = summarize(staged[target], ["versao"], f"array({checks_sql}) AS checks")
        return counts.selectExpr("versao", "inline(checks)")

    return union_by_target(staged, count_nulls).selectExpr("*", "n_null = 0 AS passed")


def find_orphan_keys(staged: TargetFrames, stored_terms: DataFrame) -> DataFrame:
    """Return the staged extension keys that have no staged or stored core row."""
    extension_keys = union_by_target(
        EXTENSIONS, lambda target: staged[target].selectExpr(*KEY_COLUMNS)
    )
    counts = summarize(
        extension_keys.filter("codigo IS NOT NULL"),
        ["target", *KEY_COLUMNS],
        "count(*) AS n_rows",
    )
    core_keys = (
        staged[TERMS]
        .selectExpr(*KEY_COLUMNS)
        .distinct()
        .union(stored_terms.selectExpr(*KEY_COLUMNS))
    )
    return counts.join(core_keys, SHUFFLE_KEY_COLUMNS, "left_anti").selectExpr(
        "target", *KEY_COLUMNS, "n_rows"
    )


def validate_staged_keys(
    staged_rows: DataFrame, target: Target, core: DataFrame
) -> DataFrame:
    """Return one row per staged key with its rejection ``reason``, which is null for valid keys.

    ``n_rows`` counts the key's rows and ``n_null`` those missing a required value. A valid key has
    exactly one row, whose content is included. ``core`` is the parent table that extension keys
    must exist in.
    """
    key_summary = summarize(
        staged_rows,
        SHUFFLE_KEY_COLUMNS,
        "count(*) AS n_rows",
        f"count_if({lacks_required_value(target)}) AS n_null",
        f"min(struct(row_hash, {', '.join(target.content_columns)})) AS content",
    )
    is_orphan = "false"
    if target.is_extension:
        key_summary = key_summary.join(
            core.selectExpr(*KEY_COLUMNS, "true AS in_core"),
            SHUFFLE_KEY_COLUMNS,
            "left",
        )
        is_orphan = "in_core IS NULL"
    reason_sql = f"""CASE
        WHEN n_null = n_rows THEN 'null_value'
        WHEN n_rows > 1 THEN 'duplicate_key'
        WHEN {is_orphan} THEN 'orphan' END AS reason"""
    return key_summary.selectExpr(
        *KEY_COLUMNS, "content.*", "n_rows", "n_null", reason_sql
    )


def get_rejected_rows(
    staged_rows: DataFrame, target: Target, validated_keys: DataFrame
) -> DataFrame:
    """Return the rows whose keys failed ``validate_staged_keys``, each with its first ``reason``."""
    rejected_keys = validated_keys.filter("reason IS NOT NULL").selectExpr(
        *KEY_COLUMNS, "reason"
    )
    joined = join_lookup(
        staged_rows, rejected_keys, SHUFFLE_KEY_COLUMNS, "left", reduced=True
    )
    reason_sql = f"IF({lacks_required_value(target)}, 'null_value', reason) AS reason"
    return joined.selectExpr(*staged_rows.columns, reason_sql).filter(
        "reason IS NOT NULL"
    )


def find_terms_missing_extension(tables: TargetFrames) -> DataFrame:
    """Return drug and device terms with no extension row, and the last release that had one."""

    def union_terms_and_extension(target: Target) -> DataFrame:
        terms = tables[TERMS].selectExpr(*KEY_COLUMNS, "termo", "false AS is_extension")
        extension = tables[target].selectExpr(
            *KEY_COLUMNS, "NULL AS termo", "true AS is_extension"
        )
        return terms.union(extension).filter(f"tabela = {literal(target.tabela)}")

    # A code has at most two rows per release. The window frame includes rows of the same release.
    last_seen_sql = """max(IF(is_extension, versao, NULL))
        OVER (PARTITION BY codigo, tabela ORDER BY versao) AS last_seen_versao"""
    return (
        union_by_target(EXTENSIONS, union_terms_and_extension)
        .selectExpr("*", last_seen_sql)
        .filter("NOT is_extension AND last_seen_versao IS DISTINCT FROM versao")
        .selectExpr(*KEY_COLUMNS, "target", "termo", "last_seen_versao")
    )
