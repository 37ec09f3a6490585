"""Build SCD Type 2 histories, lifecycle summaries and effective periods for each code."""

from itertools import groupby

from pyspark.sql import DataFrame

from codeledger.frames import summarize, union_all
from codeledger.functions.text import literal
from codeledger.model import (
    CODE_KEY_COLUMNS,
    DEVICES,
    KEY_COLUMNS,
    SHUFFLE_KEY_COLUMNS,
    TERMS,
    Target,
)
from codeledger.operators.constraints import lacks_required_value
from codeledger.operators.diffs import (
    ABSENT_IN_PRIOR_RELEASE,
    CODE_WINDOW,
    add_lag_lead_columns,
)
from codeledger.operators.releases import ReleaseCalendar, Releases

RUN_KEY = [*CODE_KEY_COLUMNS, "from_versao", "to_versao"]


def find_state_runs(
    df: DataFrame, releases: Releases, *tracked_columns: str
) -> DataFrame:
    """Return a code's first row in each run of consecutive releases with equal ``tracked_columns``.

    The output has the columns from ``add_lag_lead_columns`` plus ``from_versao``, ``to_versao`` and
    ``version_no``. A run ends at the appearance before the next run, so no extra grouping is needed.
    """
    has_changed = " OR ".join(
        f"({name} IS DISTINCT FROM prior_{name})" for name in tracked_columns
    )
    run_starts = (
        add_lag_lead_columns(df, releases, *tracked_columns)
        .selectExpr(
            "*", "max(release_no) OVER (PARTITION BY codigo, tabela) AS last_no"
        )
        .filter(f"{ABSENT_IN_PRIOR_RELEASE} OR {has_changed}")
    )
    return run_starts.selectExpr(
        "*",
        "versao AS from_versao",
        f"{releases.label_of(f'coalesce(lead(prior_no) {CODE_WINDOW}, last_no)')} AS to_versao",
        f"row_number() {CODE_WINDOW} AS version_no",
    )


def build_history(
    df: DataFrame, releases: Releases, target: Target = TERMS
) -> DataFrame:
    """Build a target's SCD Type 2 history. A run starts when the hash changes or a code reappears."""
    return find_state_runs(df, releases, "row_hash").selectExpr(
        *RUN_KEY,
        "version_no",
        f"to_versao = {literal(releases.latest)} AS is_current",
        *target.content_columns,
        "row_hash",
    )


def build_device_history(
    terms: DataFrame, devices: DataFrame, releases: Releases
) -> DataFrame:
    """Build a combined history of term and device hashes. ``opened_by`` says why each run started."""
    core = terms.selectExpr(*KEY_COLUMNS, "termo", "row_hash AS term_hash")
    extension = devices.selectExpr(
        *KEY_COLUMNS, "fabricante", "classe_risco", "row_hash AS device_hash"
    )
    value_columns = ["termo", "fabricante", "classe_risco", "term_hash", "device_hash"]
    # Union and aggregate to shuffle once. A join would shuffle by key, and the windows again by code.
    combined = union_all([core, extension]).filter(
        f"tabela = {literal(DEVICES.tabela)}"
    )
    aggregations = (f"max({name}) AS {name}" for name in value_columns)
    states = summarize(
        combined.repartition("codigo"), SHUFFLE_KEY_COLUMNS, *aggregations
    )
    opened_by = f"""CASE
        WHEN prior_no IS NULL THEN 'first'
        WHEN {ABSENT_IN_PRIOR_RELEASE} THEN 'return'
        WHEN device_hash <=> prior_device_hash THEN 'term'
        WHEN term_hash = prior_term_hash THEN 'device'
        ELSE 'both' END AS opened_by"""
    history = find_state_runs(
        states.filter("term_hash IS NOT NULL"), releases, "term_hash", "device_hash"
    )
    return history.selectExpr(
        "codigo", "from_versao", "to_versao", opened_by, *value_columns
    )


def get_latest_hashes(staged_terms: DataFrame) -> DataFrame:
    """Return the hash of the latest staged row per key, ignoring rows missing a required value."""
    valid_terms = staged_terms.filter(f"NOT {lacks_required_value(TERMS)}")
    return summarize(
        valid_terms,
        SHUFFLE_KEY_COLUMNS,
        "max(struct(staged_at, row_hash)).row_hash AS row_hash",
    )


def merge_snapshots(
    history: DataFrame,
    existing_releases: Releases,
    snapshots: DataFrame,
    new_releases: Releases,
) -> DataFrame:
    """Incrementally merge snapshots of ``new_releases`` into a history of ``existing_releases``.

    A new release may fall inside existing runs. Those runs are split around it, its rows become
    single-release intervals, and adjacent intervals with the same hash are merged.
    """
    releases = Releases([*existing_releases.labels, *new_releases.labels])
    overlap_bounds = [
        f"greatest({releases.number_of('from_versao')}, span[0]) AS first_no",
        f"least({releases.number_of('to_versao')}, span[1]) AS last_no",
    ]
    existing_intervals = (
        history.selectExpr(
            "*",
            f"explode({_contiguous_ranges_sql(existing_releases, releases)}) AS span",
        )
        .selectExpr(*CODE_KEY_COLUMNS, "row_hash", *overlap_bounds)
        .filter("first_no <= last_no")
    )
    release_no = releases.number_of("versao")
    new_intervals = new_releases.restrict(snapshots).selectExpr(
        *CODE_KEY_COLUMNS,
        "row_hash",
        f"{release_no} AS first_no",
        f"{release_no} AS last_no",
    )
    merged = _merge_adjacent_intervals(
        existing_intervals.union(new_intervals), "first_no", "last_no", "row_hash"
    )
    return merged.selectExpr(
        *CODE_KEY_COLUMNS,
        f"{releases.label_of('first_no')} AS from_versao",
        f"{releases.label_of('last_no')} AS to_versao",
        "row_hash",
    )


def _contiguous_ranges_sql(subset: Releases, releases: Releases) -> str:
    """Build SQL for the first and last number of each contiguous ``subset`` range in ``releases``."""
    ranges = []
    for in_subset, group in groupby(
        enumerate(releases.labels, 1), lambda item: item[1] in subset.labels
    ):
        release_numbers = [release_no for release_no, _ in group]
        if in_subset:
            ranges.append(f"array({release_numbers[0]}, {release_numbers[-1]})")
    return f"CAST(array({', '.join(ranges)}) AS ARRAY<ARRAY<INT>>)"


def _merge_adjacent_intervals(
    intervals: DataFrame, start_column: str, end_column: str, *match_columns: str
) -> DataFrame:
    """Merge a code's disjoint, inclusive intervals that are adjacent with equal ``match_columns``."""
    window = f"OVER (PARTITION BY codigo, tabela ORDER BY {start_column})"
    continues_run = " AND ".join(
        [
            f"lag({end_column}) {window} = {start_column} - 1",
            *(f"lag({c}) {window} = {c}" for c in match_columns),
        ]
    )
    numbered = intervals.selectExpr(
        "*", f"IF({continues_run}, 0, 1) AS opens"
    ).selectExpr("*", f"sum(opens) {window} AS run_no")
    return summarize(
        numbered,
        [*CODE_KEY_COLUMNS, "run_no", *match_columns],
        f"min({start_column}) AS {start_column}",
        f"max_by({end_column}, {start_column}) AS {end_column}",
    ).drop("run_no")


def build_lifecycles(terms: DataFrame, releases: Releases) -> DataFrame:
    """Return one lifecycle row per code. Codes removed without an end date are marked ``vanished``."""
    df = terms.selectExpr(
        *KEY_COLUMNS, "row_hash", "fim_vigencia IS NOT NULL AS has_end"
    )
    lifecycles = summarize(
        add_lag_lead_columns(df, releases, "row_hash"),
        CODE_KEY_COLUMNS,
        "min(release_no) AS first_no",
        "max(release_no) AS last_no",
        "count(*) AS n_releases",
        "count_if(prior_no < release_no - 1) AS n_returns",
        "count_if(prior_row_hash != row_hash) AS n_changes",
        "max_by(has_end, release_no) AS has_end",
    )
    return lifecycles.selectExpr(
        *CODE_KEY_COLUMNS,
        f"{releases.label_of('first_no')} AS first_versao",
        f"{releases.label_of('last_no')} AS last_versao",
        "n_releases",
        "n_returns",
        "n_changes",
        f"{releases.label_of('last_no + 1')} AS removed_in",
        f"""CASE WHEN last_no = {len(releases)} THEN 'listed' WHEN has_end THEN 'ended'
            ELSE 'vanished' END AS status""",
    )


def compute_effective_periods(terms: DataFrame) -> DataFrame:
    """Return the maximal date ranges in which a code was both valid and in the active release."""
    calendar = ReleaseCalendar.of(terms)
    release_no = calendar.number_of("versao")
    release_end_date = f"date_sub({calendar.start_of(f'{release_no} + 1')}, 1)"
    # greatest and least skip nulls, so a null bound is treated as open-ended.
    intervals = calendar.restrict(terms).selectExpr(
        *CODE_KEY_COLUMNS,
        f"greatest({calendar.start_of(release_no)}, inicio_vigencia) AS usable_from",
        f"least({release_end_date}, fim_vigencia) AS usable_to",
    )
    intervals = intervals.filter("usable_to IS NULL OR usable_from <= usable_to")
    return _merge_adjacent_intervals(intervals, "usable_from", "usable_to")
