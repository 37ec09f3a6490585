"""DuckDB SQL equivalents of the queries in ``quality``."""

from codeledger.queries.common_sql import (
    NORMALIZED_CODE,
    CONTENT_COLUMNS,
    DATE_COLUMNS,
    KEY,
    LISTS,
    TABLES,
    as_text,
    blank,
    fingerprint,
    trim,
    union,
)


def _hash_mismatches_sql(target: str) -> str:
    return union(
        [f"stored_{TABLES[target]}", f"staged_{TABLES[target]}"],
        lambda table: f"""
        SELECT '{table}' AS source_table, {KEY}, row_hash, {fingerprint(target)} AS expected_hash
        FROM {table} WHERE row_hash != expected_hash""",
    )


FINGERPRINT_AUDIT = union(TABLES, _hash_mismatches_sql)

LOOKALIKE_CODES = f"""
SELECT {KEY}, termo, {NORMALIZED_CODE} AS bare_codigo,
    count(*) OVER (PARTITION BY versao, tabela, bare_codigo) AS n_variants
FROM stored_terms QUALIFY n_variants > 1
"""


def _rule_violations_sql(field: str) -> str:
    if field in DATE_COLUMNS:
        violation_cases = f"""WHEN 'required' THEN {field} IS NULL
            WHEN 'not_before_start' THEN {field} < inicio_vigencia"""
    else:
        violation_cases = f"""WHEN 'required' THEN {blank(field)}
            WHEN 'digits' THEN NOT regexp_full_match({field}, '[0-9]+')
            WHEN 'trimmed' THEN {field} != {trim(field)}
            WHEN 'max_length' THEN length({field}) > max_chars"""
    return f"""
    SELECT rule_id, versao, t.tabela, codigo, field, kind
    FROM stored_terms t JOIN term_rules r ON r.tabela IS NULL OR r.tabela = t.tabela
    WHERE field = '{field}' AND CASE kind {violation_cases} END"""


TERMINOLOGY_RULES = union(["codigo", *CONTENT_COLUMNS["termo"]], _rule_violations_sql)

TERMS_MISSING_EXTENSION = union(
    LISTS,
    lambda target: f"""
    SELECT {KEY}, '{target}' AS target, termo,
        (SELECT max(e.versao) FROM stored_{TABLES[target]} e
        WHERE e.tabela = t.tabela AND e.codigo = t.codigo AND e.versao < t.versao)
        AS last_seen_versao
    FROM stored_terms t ANTI JOIN stored_{TABLES[target]} USING ({KEY})
    WHERE tabela = '{LISTS[target]}'""",
)


def _fill_rates_sql(target: str) -> str:
    return union(
        CONTENT_COLUMNS[target],
        lambda field: f"""
        SELECT '{target}' AS target, versao, tabela, '{field}' AS field, count(*) AS n_rows,
            count({field}) AS n_filled, count(*) FILTER ({as_text(field)} = '') AS n_blank,
            n_filled / n_rows AS fill_rate
        FROM stored_{TABLES[target]} GROUP BY versao, tabela""",
    )


COLUMN_FILL_RATES = union(TABLES, _fill_rates_sql)


def _distinct_counts_sql(target: str) -> str:
    return union(
        ["codigo", *CONTENT_COLUMNS[target], "row_hash"],
        lambda field: f"""
        SELECT '{target}' AS target, if(t.versao IS NULL, 'all', 'release') AS scope,
            coalesce(t.versao, '') AS versao, '{field}' AS field,
            count(*) AS n_rows, count(DISTINCT {field}) AS n_distinct
        FROM stored_{TABLES[target]} t GROUP BY ROLLUP (t.versao) HAVING n_rows > 0""",
    )


# Exact values of the distinct counts that ``approx_distinct_profile`` estimates.
EXACT_DISTINCT_COUNTS = union(TABLES, _distinct_counts_sql)

_REGISTRATION_MAKERS_CTE = f"""holdings AS (
    SELECT versao, {trim("registro_anvisa")} AS registration,
        nullif({trim("fabricante")}, '') AS maker, nullif({trim("classe_risco")}, '') AS risk_class,
        regexp_full_match(registration, '[0-9]+') AS is_registered
    FROM stored_devices)"""

REGISTRATION_CONFLICTS = f"""
WITH {_REGISTRATION_MAKERS_CTE}
SELECT versao, registration, count(*) AS n_codes,
    count(DISTINCT maker) AS n_makers, count(DISTINCT risk_class) AS n_risk_classes
FROM holdings WHERE is_registered GROUP BY ALL HAVING greatest(n_makers, n_risk_classes) > 1
"""

MAKER_GROUPS = f"""
WITH RECURSIVE {_REGISTRATION_MAKERS_CTE},
held AS (
    SELECT DISTINCT registration, maker FROM holdings WHERE is_registered AND maker IS NOT NULL),
links AS (SELECT DISTINCT a.maker, b.maker AS other FROM held a JOIN held b USING (registration)),
reach AS (
    SELECT maker, maker AS origin FROM holdings WHERE maker IS NOT NULL
    UNION SELECT other, origin FROM reach JOIN links USING (maker) WHERE origin < other)
SELECT maker, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY maker
"""
