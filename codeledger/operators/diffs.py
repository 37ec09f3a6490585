"""Detect changes between releases.

Most codes are retired by omission rather than by an end date, so retirements can only be detected
by comparing snapshots. Comparisons across all releases need a single shuffle by code. A code has
at most one row per release, so window partitions stay small.
"""

from pyspark.sql import DataFrame

from codeledger.frames import union_by_target, summarize
from codeledger.functions.fingerprint import canonical_text
from codeledger.model import (
    CODE_KEY_COLUMNS,
    EXTENSIONS,
    KEY_COLUMNS,
    SHUFFLE_CODE_COLUMNS,
    TERMS,
    TargetFrames,
    Target,
)
from codeledger.operators.releases import ReleaseCalendar, Releases, filter_by_release

CODE_WINDOW = "OVER (PARTITION BY codigo, tabela ORDER BY release_no)"
# Predicates on ``add_lag_lead_columns`` output: the code is missing from the adjacent release.
ABSENT_IN_PRIOR_RELEASE = "(prior_no IS DISTINCT FROM release_no - 1)"
ABSENT_IN_NEXT_RELEASE = "(next_no IS DISTINCT FROM release_no + 1)"


def add_lag_lead_columns(
    df: DataFrame, releases: Releases, *lag_columns: str
) -> DataFrame:
    """Add ``release_no``, plus ``prior_no`` and ``next_no`` for the code's adjacent appearances.

    For each of ``lag_columns``, also add its value in the previous appearance as ``prior_<name>``.
    """
    numbered = releases.restrict(df).selectExpr(
        "*", f"{releases.number_of('versao')} AS release_no"
    )
    return numbered.selectExpr(
        "*",
        f"lag(release_no) {CODE_WINDOW} AS prior_no",
        f"lead(release_no) {CODE_WINDOW} AS next_no",
        *(f"lag({name}) {CODE_WINDOW} AS prior_{name}" for name in lag_columns),
    )


def diff_releases(
    df: DataFrame, old: str | None, new: str | None, *value_columns: str
) -> DataFrame:
    """Return added, removed and changed codes with their old and new ``value_columns``."""

    def select_snapshot(versao: str | None, prefix: str) -> DataFrame:
        columns = (f"{name} AS {prefix}_{name}" for name in value_columns)
        return filter_by_release(df, versao).selectExpr(
            *CODE_KEY_COLUMNS, *columns, f"row_hash AS {prefix}_hash"
        )

    change_type = """CASE WHEN old_hash IS NULL THEN 'added' WHEN new_hash IS NULL THEN 'removed'
        ELSE 'changed' END AS change"""
    diff_columns = (
        f"{prefix}_{name}"
        for name in (*value_columns, "hash")
        for prefix in ("old", "new")
    )
    return (
        select_snapshot(old, "old")
        .join(select_snapshot(new, "new"), SHUFFLE_CODE_COLUMNS, "full")
        .filter("old_hash IS DISTINCT FROM new_hash")
        .selectExpr(*CODE_KEY_COLUMNS, change_type, *diff_columns)
    )


def diff_extensions(
    tables: TargetFrames, old: str | None, new: str | None
) -> DataFrame:
    """Diff both extension tables. ``core_same`` flags codes whose core row is unchanged."""

    def diff_target(target: Target) -> DataFrame:
        df = tables[target].withColumnRenamed(target.maker, "maker")
        return diff_releases(df, old, new, "maker")

    old_terms, new_terms = (
        filter_by_release(tables[TERMS], versao).selectExpr(
            *CODE_KEY_COLUMNS, "row_hash"
        )
        for versao in (old, new)
    )
    unchanged_terms = old_terms.join(
        new_terms, [*SHUFFLE_CODE_COLUMNS, "row_hash"], "left_semi"
    )
    return (
        union_by_target(EXTENSIONS, diff_target)
        .join(
            unchanged_terms.selectExpr(*CODE_KEY_COLUMNS, "true AS core_same"),
            SHUFFLE_CODE_COLUMNS,
            "left",
        )
        .selectExpr(
            "target", *CODE_KEY_COLUMNS, "change", "old_maker", "new_maker", "core_same"
        )
        .fillna({"core_same": False})
    )


def find_field_changes(df: DataFrame, releases: Releases, target: Target) -> DataFrame:
    """Return one row per field whose trimmed value differs from the prior release, ignoring hashes."""
    columns = target.content_columns
    normalized = df.selectExpr(
        *KEY_COLUMNS, *(f"{canonical_text(f)} AS {f.name}" for f in target.content)
    )
    field_structs = ", ".join(
        f"struct('{name}' AS field, prior_versao, prior_{name} AS old_value, {name} AS new_value)"
        for name in columns
    )
    return (
        add_lag_lead_columns(normalized, releases, "versao", *columns)
        .filter(f"NOT {ABSENT_IN_PRIOR_RELEASE}")
        .selectExpr(*KEY_COLUMNS, f"inline(array({field_structs}))")
        .filter("old_value IS DISTINCT FROM new_value")
    )


def compute_churn(terms: DataFrame, releases: Releases) -> DataFrame:
    """Count added, removed, changed, unchanged and returned codes per list and release transition."""
    lagged = add_lag_lead_columns(
        terms.selectExpr(*KEY_COLUMNS, "row_hash"), releases, "row_hash"
    )
    current_event = f"""CASE
        WHEN prior_no IS NULL THEN 'first'
        WHEN {ABSENT_IN_PRIOR_RELEASE} THEN 'returned'
        WHEN prior_row_hash = row_hash THEN 'unchanged'
        ELSE 'changed' END"""
    removal_event = f"IF({ABSENT_IN_NEXT_RELEASE}, 'removed', NULL)"
    events = lagged.selectExpr(
        "tabela",
        f"stack(2, release_no, {current_event}, release_no + 1, {removal_event}) AS (step, event)",
    )
    counts = summarize(
        events.filter(f"event IS NOT NULL AND step BETWEEN 2 AND {len(releases)}"),
        ["step", "tabela"],
        "count_if(event IN ('first', 'returned')) AS added",
        "count_if(event = 'removed') AS removed",
        "count_if(event = 'changed') AS changed",
        "count_if(event = 'unchanged') AS unchanged",
        "count_if(event = 'returned') AS returned",
    )
    return counts.selectExpr(
        f"{releases.label_of('step')} AS versao",
        "tabela",
        f"{releases.label_of('step - 1')} AS prior_versao",
        "* EXCEPT (step, tabela)",
    )


def find_missing_lists(tables: TargetFrames, releases: Releases) -> DataFrame:
    """Find lists and extensions that are present in one release but entirely absent from the next.

    This usually indicates an omitted file rather than a retired list, and causes every bill that
    references the list to fail.
    """
    df = releases.restrict(union_by_target(tables, tables.get))
    release_no = releases.number_of("versao")
    return (
        summarize(df, ["target", "tabela", "versao"], "count(*) AS n_rows_before")
        .selectExpr(
            "target",
            "tabela",
            f"{releases.label_of(f'{release_no} + 1')} AS missing_from",
            "lead(versao) OVER (PARTITION BY target, tabela ORDER BY versao) AS back_in",
            "n_rows_before",
        )
        .filter("missing_from IS DISTINCT FROM back_in")
    )


def find_retroactive_changes(terms: DataFrame) -> DataFrame:
    """Find validity date changes where the old or new date precedes the release's start date."""
    calendar = ReleaseCalendar.of(terms)
    date_columns = ("inicio_vigencia", "fim_vigencia")
    field_structs = ", ".join(
        f"struct('{name}' AS field, prior_{name} AS old_date, {name} AS new_date)"
        for name in date_columns
    )
    days_back = (
        f"datediff({calendar.start_of('release_no')}, least(old_date, new_date))"
    )
    return (
        add_lag_lead_columns(
            terms.selectExpr(*KEY_COLUMNS, *date_columns), calendar, *date_columns
        )
        .filter(f"NOT {ABSENT_IN_PRIOR_RELEASE}")
        .selectExpr(*KEY_COLUMNS, "release_no", f"inline(array({field_structs}))")
        .selectExpr(
            *KEY_COLUMNS, "field", "old_date", "new_date", f"{days_back} AS days_back"
        )
        .filter("old_date IS DISTINCT FROM new_date AND days_back > 0")
    )


def build_change_feed(df: DataFrame, releases: Releases, target: Target) -> DataFrame:
    """Convert snapshots to insert, update and delete events. Only deletes have no payload."""
    payload = f"struct({', '.join(target.content_columns)}, row_hash)"
    upsert_op = f"""CASE WHEN {ABSENT_IN_PRIOR_RELEASE} THEN 'insert'
        WHEN prior_row_hash != row_hash THEN 'update' END"""
    delete_op = (
        f"IF({ABSENT_IN_NEXT_RELEASE} AND release_no < {len(releases)}, 'delete', NULL)"
    )
    events = f"stack(2, release_no, {upsert_op}, {payload}, release_no + 1, {delete_op}, NULL)"
    return (
        add_lag_lead_columns(df, releases, "row_hash")
        .selectExpr(*CODE_KEY_COLUMNS, f"{events} AS (step, operation, content)")
        .filter("operation IS NOT NULL")
        .selectExpr(
            f"{releases.label_of('step')} AS versao",
            *CODE_KEY_COLUMNS,
            "operation",
            "content.*",
        )
    )


def replay_change_feed(feed: DataFrame, releases: Releases) -> DataFrame:
    """Rebuild every snapshot from a change feed that has a ``target`` column."""
    release_no = releases.number_of("versao")
    superseded_no = f"""lead({release_no}, 1, {len(releases) + 1})
        OVER (PARTITION BY codigo, tabela, target ORDER BY versao)"""
    data_columns = [
        name for name in feed.columns if name not in ("versao", "operation")
    ]
    return (
        feed.selectExpr("*", f"{superseded_no} AS superseded_no")
        .filter("operation != 'delete'")
        .selectExpr(
            *data_columns,
            f"explode(sequence({release_no}, superseded_no - 1)) AS release_no",
        )
        .selectExpr(f"{releases.label_of('release_no')} AS versao", *data_columns)
    )
