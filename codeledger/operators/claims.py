"""Audit claim lines against the code lists in effect on the service date.

A line may be delivered more than once, always as an exact duplicate, so ``distinct`` on the needed
columns deduplicates with map-side aggregation. Billing is heavily skewed towards a few codes, so
lines are either aggregated before the join to terms, or joined with ``join_lookup``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from codeledger.frames import summarize, union_all
from codeledger.functions.text import normalize_code, literal, trimmed
from codeledger.model import CODE_KEY_COLUMNS, KEY_COLUMNS, SHUFFLE_KEY_COLUMNS
from codeledger.operators.joins import join_lookup
from codeledger.operators.releases import ReleaseCalendar, Releases
from codeledger.sources.scratch import materialize, materialize_if_large

HAS_CODE = "(tabela IS NOT NULL AND codigo IS NOT NULL)"
IS_COMPLETE = f"({HAS_CODE} AND service_date IS NOT NULL)"
_HAS_JOIN_KEY = f"({HAS_CODE} AND versao IS NOT NULL)"
_VALIDITY = "struct(inicio_vigencia, fim_vigencia)"


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select ``line_id`` and ``columns``, dropping duplicate rows."""
    return lines.selectExpr("line_id", *columns).distinct()


def sum_or_zero(column: str) -> str:
    """Return SQL that sums ``column``, treating nulls as 0 and keeping the column name."""
    return f"coalesce(sum({column}), 0) AS {column}"


def _verdict_sql(validity: str) -> str:
    return f"""CASE
        WHEN NOT {IS_COMPLETE} THEN 'incomplete'
        WHEN versao IS NULL THEN 'no_release'
        WHEN {validity} IS NULL THEN 'not_listed'
        WHEN service_date < {validity}.inicio_vigencia THEN 'not_yet_valid'
        WHEN service_date > {validity}.fim_vigencia THEN 'expired'
        ELSE 'valid' END"""


def validate_lines(
    lines: DataFrame, terms: DataFrame, calendar: ReleaseCalendar, *term_columns: str
) -> DataFrame:
    """Add the ``versao`` in effect on each line's service date and the resulting ``verdict``.

    ``term_columns`` are added from the matching core row. Lines without a code or a release
    bypass the join. ``lines`` is scanned several times, so it should be a narrow table.
    """
    versioned_lines = _with_effective_release(lines, calendar)
    term_lookup = terms.selectExpr(
        *KEY_COLUMNS, f"{_VALIDITY} AS validity", *term_columns
    )
    joined = join_lookup(
        versioned_lines.filter(_HAS_JOIN_KEY), term_lookup, SHUFFLE_KEY_COLUMNS, "left"
    )
    return union_all(
        [joined, versioned_lines.filter(f"NOT {_HAS_JOIN_KEY}")]
    ).selectExpr(
        *versioned_lines.columns,
        f"{_verdict_sql('validity')} AS verdict",
        *term_columns,
    )


def get_billed_terms(
    lines: DataFrame, terms: DataFrame, calendar: ReleaseCalendar
) -> DataFrame:
    """Return the keys and validity dates of only the terms needed to validate ``lines``.

    Other releases are not read. If the lines have few distinct keys, the terms are filtered during
    the scan, without a shuffle.
    """
    keys = (
        _with_effective_release(lines, calendar)
        .filter(_HAS_JOIN_KEY)
        .select(SHUFFLE_KEY_COLUMNS)
        .distinct()
    )
    keys = materialize(keys, "billed-keys")
    billed_terms = (
        Releases.of(keys).restrict(terms).join(keys, SHUFFLE_KEY_COLUMNS, "left_semi")
    )
    return materialize_if_large(
        billed_terms.select(*KEY_COLUMNS, "inicio_vigencia", "fim_vigencia"), "terms"
    )


def _with_effective_release(lines: DataFrame, calendar: ReleaseCalendar) -> DataFrame:
    return lines.selectExpr("*", f"{calendar.in_force('service_date')} AS versao")


def audit_as_of(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each line's verdict and term as of its service date, unaffected by later releases."""
    unique_lines = materialize_if_large(
        deduplicate_lines(lines, *CODE_KEY_COLUMNS, "service_date"), "lines"
    )
    validated = validate_lines(unique_lines, terms, ReleaseCalendar.of(terms), "termo")
    return validated.select("line_id", "versao", "verdict", "termo")


def audit_hindsight(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the lines whose verdict would differ if audited against only the latest release.

    Only codes missing from a release or with changed validity dates can differ, so only those are joined.
    """
    calendar = ReleaseCalendar.of(terms)
    validities_sql = (
        f"map_from_entries(collect_list(struct(versao, {_VALIDITY}))) AS validities"
    )
    changed_codes = summarize(
        calendar.restrict(terms), CODE_KEY_COLUMNS, validities_sql
    ).filter(
        f"size(validities) < {len(calendar)} OR size(array_distinct(map_values(validities))) > 1"
    )
    versioned_lines = lines.filter(IS_COMPLETE).selectExpr(
        "line_id",
        *CODE_KEY_COLUMNS,
        "service_date",
        f"{calendar.in_force('service_date')} AS versao",
    )
    latest_release = literal(calendar.latest)
    earlier_lines = versioned_lines.filter(f"versao < {latest_release}")
    verdicts = join_lookup(
        earlier_lines, changed_codes, CODE_KEY_COLUMNS, reduced=True
    ).selectExpr(
        "line_id",
        "versao",
        f"{_verdict_sql('validities[versao]')} AS verdict_then",
        f"{_verdict_sql(f'validities[{latest_release}]')} AS verdict_now",
    )
    return verdicts.filter("verdict_then != verdict_now").distinct()


def summarize_by_provider(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Aggregate the lines, claims and amounts that fail validation, by provider and service month."""
    provider_lines = lines.filter(
        "provider_id IS NOT NULL AND service_date IS NOT NULL"
    )
    columns = [
        "claim_id",
        "provider_id",
        *CODE_KEY_COLUMNS,
        "service_date",
        "amount_cents",
    ]
    unique_lines = materialize_if_large(
        deduplicate_lines(provider_lines, *columns), "lines"
    )
    validated = validate_lines(
        unique_lines, terms, ReleaseCalendar.of(terms)
    ).selectExpr(
        "*",
        "trunc(service_date, 'MONTH') AS month_start",
        "verdict != 'valid' AS is_invalid",
    )
    totals = summarize(
        validated,
        ["provider_id", "month_start"],
        "count(*) AS n_lines",
        "count_if(is_invalid) AS n_invalid",
        "count(DISTINCT IF(is_invalid, claim_id, NULL)) AS n_claims_hit",
        "sum(IF(is_invalid, coalesce(amount_cents, 0), 0)) AS invalid_cents",
    )
    return totals.selectExpr("*", "n_invalid / n_lines AS invalid_share")


def compute_release_impact(
    lines: DataFrame, current: DataFrame, candidate: DataFrame
) -> DataFrame:
    """Return billing totals for codes in the ``current`` snapshot that ``candidate`` drops or changes.

    The candidate is not validated; a code counts as changed if any of its rows has a different hash.
    """
    candidate_hashes = summarize(
        candidate,
        CODE_KEY_COLUMNS,
        "min(row_hash) AS min_hash",
        "max(row_hash) AS max_hash",
    )
    affected_codes = (
        current.join(candidate_hashes, CODE_KEY_COLUMNS, "left")
        .filter("min_hash IS NULL OR min_hash != row_hash OR max_hash != row_hash")
        .selectExpr(
            *CODE_KEY_COLUMNS, "IF(min_hash IS NULL, 'removed', 'changed') AS change"
        )
    )
    billing_totals = summarize(
        deduplicate_lines(
            lines.filter(HAS_CODE), *CODE_KEY_COLUMNS, "provider_id", "amount_cents"
        ),
        CODE_KEY_COLUMNS,
        "count(*) AS n_lines",
        "count(DISTINCT provider_id) AS n_providers",
        sum_or_zero("amount_cents"),
    )
    return affected_codes.join(billing_totals, CODE_KEY_COLUMNS, "left").fillna(0)


def compute_device_spend(
    lines: DataFrame, devices: DataFrame, calendar: ReleaseCalendar
) -> DataFrame:
    """Aggregate device spend by manufacturer and risk class as of the service date."""
    unique_lines = deduplicate_lines(
        lines.filter(IS_COMPLETE),
        f"{calendar.in_force('service_date')} AS versao",
        *CODE_KEY_COLUMNS,
        "quantity",
        "amount_cents",
    )
    sum_exprs = (sum_or_zero("quantity"), sum_or_zero("amount_cents"))
    return summarize(
        summarize(
            unique_lines, SHUFFLE_KEY_COLUMNS, "count(*) AS n_lines", *sum_exprs
        ).join(devices, SHUFFLE_KEY_COLUMNS),
        [
            f"coalesce({trimmed('fabricante')}, '') AS maker",
            f"coalesce({trimmed('classe_risco')}, '') AS risk_class",
        ],
        sum_or_zero("n_lines"),
        "count(DISTINCT tabela, codigo) AS n_codes",
        *sum_exprs,
    )


def suggest_code_repairs(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each billed but unpublished code, with its unique normalized match in its list, if any."""
    billed_codes = lines.filter(HAS_CODE).selectExpr(*CODE_KEY_COLUMNS, "line_id")
    occurrences = billed_codes.union(
        terms.selectExpr(*CODE_KEY_COLUMNS, "NULL AS line_id")
    )
    codes = summarize(
        occurrences,
        CODE_KEY_COLUMNS,
        "count(DISTINCT line_id) AS n_lines",
        "any(line_id IS NULL) AS is_published",
    )
    codes = materialize_if_large(
        codes.selectExpr("*", f"{normalize_code('codigo')} AS bare"), "codes"
    )
    published = codes.filter("is_published")
    unpublished = codes.filter("NOT is_published")
    candidates = summarize(
        published,
        ["tabela", "bare"],
        "count(*) AS n_candidates",
        "min(codigo) AS candidate",
    )
    joined = join_lookup(
        unpublished, candidates.filter("bare != ''"), ["tabela", "bare"], "left"
    )
    return joined.selectExpr(
        *CODE_KEY_COLUMNS,
        "n_lines",
        "coalesce(n_candidates, 0) AS n_candidates",
        "IF(n_candidates = 1, candidate, NULL) AS repaired_codigo",
    )


def find_frequent_codes(lines: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Return exact counts for the codes that appear on at least ``1 / one_in_n`` of coded lines.

    Deduplication already requires shuffling the lines. The counts are then partially aggregated
    within each task, so an approximate sketch would save very little.
    """
    counts = summarize(
        lines.filter(HAS_CODE), CODE_KEY_COLUMNS, "count(DISTINCT line_id) AS n_lines"
    )
    with_total = counts.withColumn(
        "total_lines", counts.selectExpr("sum(n_lines)").scalar()
    )
    return with_total.filter(f"n_lines * {one_in_n} >= total_lines")


def compute_delay_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the days from service to receipt for each code list.

    Delays are whole days, so each list's histogram has a few hundred rows regardless of line count.
    """
    delays = deduplicate_lines(
        lines.filter("tabela IS NOT NULL AND service_date IS NOT NULL"),
        "tabela",
        "datediff(date(received_at), service_date) AS delay",
    )
    cumulative = summarize(delays, ["tabela", "delay"], "count(*) AS n").selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY tabela ORDER BY delay) AS n_up_to",
        "sum(n) OVER (PARTITION BY tabela) AS n_lines",
    )
    percentiles_sql = (
        f"explode(array({', '.join(str(int(pct)) for pct in percentiles)})) AS pct"
    )
    candidates = cumulative.selectExpr("*", percentiles_sql).filter(
        "n_up_to * 100 >= n_lines * pct"
    )
    return summarize(
        candidates, ["tabela", "pct", "n_lines"], "min(delay) AS delay_days"
    )
