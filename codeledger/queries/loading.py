"""Queries for loading staged data: constraint checks, upserts, deletes and database loads."""

from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import local_frame, union_by_target, summarize, union_all
from codeledger.model import (
    EXTENSION_COLUMNS,
    EXTENSIONS,
    KEY_COLUMNS,
    SHUFFLE_KEY_COLUMNS,
    TARGETS,
    TERMS,
    Target,
)
from codeledger.operators import constraints, merge
from codeledger.operators.merge import ACTIONS
from codeledger.operators.releases import Releases
from codeledger.plans import load, quarantine
from codeledger.plans.drills import fail_load_after_core
from codeledger.plans.export import CsvExport, export_releases
from codeledger.plans.outcomes import ReleaseRejected
from codeledger.plans.withdraw import withdraw
from codeledger.queries.copies import copy_staging_and_store, copy_staging, copy_store
from codeledger.sources.database import embedded_database
from codeledger.sources.inputs import read_staged, read_stored, read_table
from codeledger.sources.scratch import materialize, create_scratch_folder
from codeledger.sources.tables import Store


def staging_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged tables to staging folders, read them back and summarize each slice."""
    staging = copy_staging(spark, data_dir)
    slice_key = ["versao", "target", "tabela"]
    slice_stats = summarize(
        union_by_target(TARGETS, lambda target: staging.table(target).read()),
        slice_key,
        "count(*) AS n_rows",
        "min(codigo) AS min_codigo",
        "max(codigo) AS max_codigo",
        "min(inicio_vigencia) AS first_start",
    )
    releases = {target: staging.releases(target) for target in TARGETS}
    missing_slices = [
        (versao, target.name, target.tabela, 0)
        for target in EXTENSIONS
        for versao in set().union(*releases.values()) - releases[target]
    ]
    schema = {**dict.fromkeys(slice_key, "string"), "n_rows": "bigint"}
    return union_all([slice_stats, local_frame(spark, missing_slices, schema)])


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, counting changes and constraint violations per staged code list."""
    staged = read_staged(spark, data_dir)
    return merge.preview_load(
        staged, read_stored(spark, data_dir), Releases.of(*staged.values())
    )


def load_release(
    spark: SparkSession, data_dir: str, versao: str = "202601"
) -> DataFrame:
    """Load one release from staging folders into a copy of the store, and report per target."""
    staging, store = copy_staging_and_store(spark, data_dir, versao)
    try:
        report = load.load_release(spark, staging.root, versao, store.root)
    except ReleaseRejected as exc:
        report = exc.outcome
    return _add_row_counts(
        report.to_frame(spark).drop("versao"), _sizes(store, "target")
    )


def reload_release(
    spark: SparkSession, data_dir: str, versao: str = "202409"
) -> DataFrame:
    """Load one release twice. The load is idempotent, so the second run writes nothing."""
    staged = read_staged(spark, data_dir)
    store = copy_store(spark, data_dir)

    def load_once(run_number: int) -> DataFrame:
        report = load.load_releases(staged, store, [versao]).to_frame(spark)
        row_counts = materialize(_sizes(store, "target"), "sizes")
        return _add_row_counts(
            report.selectExpr(f"{run_number} AS run", "target", *ACTIONS), row_counts
        )

    return load_once(1).union(load_once(2))


def backfill_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged releases, old and new, and return the stored keys and row hashes."""
    store = copy_store(spark, data_dir)
    load.load_releases(read_staged(spark, data_dir), store)
    rows = union_by_target(TARGETS, lambda target: store.table(target).read())
    return rows.selectExpr("target", *KEY_COLUMNS, "row_hash")


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a load between the core and extension writes, then rerun it and report on the rerun."""
    staged = read_staged(spark, data_dir)
    store = copy_store(spark, data_dir)
    fail_load_after_core(staged, store)
    report = load.load_releases(staged, store).to_frame(spark)
    return _add_row_counts(report, _sizes(store, "versao", "target"))


def load_to_database(
    spark: SparkSession, data_dir: str, versao: str = "202601"
) -> DataFrame:
    """Upsert a staged release over its stored version in an embedded database; return the rows.

    The database is only visible to this process, so the query requires local mode. On a cluster,
    call ``plans.load.load_into_database`` with a database that the executors can reach.
    """
    with embedded_database(spark) as database:
        database.create_tables()
        load.copy_to_database(read_stored(spark, data_dir), versao, database)
        load.load_into_database(read_staged(spark, data_dir), database, [versao])

        def read_target_rows(target: Target) -> DataFrame:
            first_value_expr = f"{target.content_columns[0]} AS first_value"
            return database.read(target).selectExpr(
                *KEY_COLUMNS, first_value_expr, "row_hash"
            )

        return materialize(union_by_target(TARGETS, read_target_rows), "database-rows")


def export_release_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid staged releases as CSV files for a bulk loader, and read them back."""
    export = CsvExport(spark, create_scratch_folder(spark, "csv"))
    stored_terms = read_table(spark, data_dir, "stored_terms")
    export_releases(read_staged(spark, data_dir), stored_terms, export)
    return union_by_target(TARGETS, export.read().get).selectExpr(
        "target", *KEY_COLUMNS, *TERMS.content_columns, *EXTENSION_COLUMNS, "row_hash"
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all staged releases, quarantine the rest, and count the outcomes."""
    return _load_valid_rows(spark, data_dir, TARGETS)[1].to_frame(spark)


def upsert_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid staged core rows and return the merged table with each row's action."""
    return _read_merged_rows(*_load_valid_rows(spark, data_dir, (TERMS,)), TERMS)


def upsert_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid drug and device rows after their core rows and return both merged tables."""
    store, report = _load_valid_rows(spark, data_dir, TARGETS)
    rows = union_by_target(
        EXTENSIONS, lambda target: _read_merged_rows(store, report, target)
    )
    return rows.selectExpr(
        "target", *KEY_COLUMNS, *EXTENSION_COLUMNS, "row_hash", "action"
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete withdrawn keys from a copy of the store; count rows per code list before and after."""
    stored = read_stored(spark, data_dir)
    store = copy_store(spark, data_dir)
    deleted = withdraw(store, read_table(spark, data_dir, "withdrawals"))
    group_columns = ["target", "versao", "tabela"]
    before = union_by_target(TARGETS, stored.get).selectExpr(
        *group_columns, "1 AS n_before"
    )
    after = union_by_target(TARGETS, store.read().get).selectExpr(
        *group_columns, "1 AS n_after"
    )
    agg_exprs = (
        f"sum({name}) AS {name}" for name in ("n_before", "n_deleted", "n_after")
    )
    return summarize(
        union_all([before, deleted, after]), group_columns, *agg_exprs
    ).fillna(0)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations in staging, classified as exact or conflicting duplicates."""
    return constraints.find_duplicate_keys(read_staged(spark, data_dir))


def required_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the not-null constraints of every staged release."""
    return constraints.count_required_nulls(read_staged(spark, data_dir))


def orphan_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged drug and device keys that would violate the foreign key to the core table."""
    stored_terms = read_table(spark, data_dir, "stored_terms")
    return constraints.find_orphan_keys(read_staged(spark, data_dir), stored_terms)


def reload_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale stored rows that a corrected release omits and a reload does not delete."""
    return merge.leftovers(read_staged(spark, data_dir), read_stored(spark, data_dir))


def ignored_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged edits, such as padding, that a load skips because the row hash is unchanged."""
    staged = read_table(spark, data_dir, "staged_terms")
    return merge.ignored_edits(staged, read_table(spark, data_dir, "stored_terms"))


def _sizes(store: Store, *group_columns: str) -> DataFrame:
    return summarize(
        union_by_target(TARGETS, store.read().get),
        group_columns,
        "count(*) AS rows_after",
    )


def _add_row_counts(report: DataFrame, row_counts: DataFrame) -> DataFrame:
    joined = report.join(row_counts, row_counts.drop("rows_after").columns, "left")
    return joined.selectExpr(*report.columns, "coalesce(rows_after, 0) AS rows_after")


def _load_valid_rows(
    spark: SparkSession, data_dir: str, targets: tuple[Target, ...]
) -> tuple[Store, quarantine.RowReport]:
    staged = read_staged(spark, data_dir)
    store = copy_store(spark, data_dir, targets)
    quarantine_sink = quarantine.Quarantine(
        spark, create_scratch_folder(spark, "quarantine")
    )
    batch = {target: staged[target] for target in targets}
    return store, quarantine.load_with_quarantine(batch, store, quarantine_sink)


def _read_merged_rows(
    store: Store, report: quarantine.RowReport, target: Target
) -> DataFrame:
    merged = (
        store.table(target)
        .read()
        .join(report.actions[target], SHUFFLE_KEY_COLUMNS, "left")
    )
    return merged.selectExpr(*target.columns, "coalesce(action, 'kept') AS action")
