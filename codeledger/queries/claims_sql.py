"""DuckDB reference SQL for the ``claims`` queries."""

from codeledger.queries.common_sql import (
    NORMALIZED_CODE,
    CALENDAR_CTE,
    KEY,
    LATEST_RELEASE,
    in_force,
    trim,
)

LINES_CTE = "lines AS (SELECT DISTINCT * FROM claim_lines)"

_VERDICT = """CASE
    WHEN l.tabela IS NULL OR l.codigo IS NULL OR service_date IS NULL THEN 'incomplete'
    WHEN l.versao IS NULL THEN 'no_release'
    WHEN t.codigo IS NULL THEN 'not_listed'
    WHEN service_date < inicio_vigencia THEN 'not_yet_valid'
    WHEN service_date > fim_vigencia THEN 'expired'
    ELSE 'valid' END"""

AUDITED_LINES_CTES = f"""{CALENDAR_CTE}, {LINES_CTE},
judged AS (
    SELECT l.*, {_VERDICT} AS verdict, termo
    FROM (SELECT *, {in_force("service_date")} AS versao FROM lines) l
    LEFT JOIN stored_terms t USING ({KEY}))"""

AUDIT_CLAIMS_AS_OF = (
    f"WITH {AUDITED_LINES_CTES} SELECT line_id, versao, verdict, termo FROM judged"
)

AUDIT_HINDSIGHT = f"""
WITH {AUDITED_LINES_CTES}
SELECT line_id, l.versao, verdict AS verdict_then, {_VERDICT} AS verdict_now
FROM judged l LEFT JOIN (FROM stored_terms WHERE versao = (SELECT max(versao) FROM calendar)) t
    USING (tabela, codigo)
WHERE verdict_then != verdict_now
"""

PROVIDER_AUDIT_SUMMARY = f"""
WITH {AUDITED_LINES_CTES}
SELECT provider_id, date_trunc('month', service_date)::DATE AS month_start, count(*) AS n_lines,
    count(*) FILTER (verdict != 'valid') AS n_invalid,
    count(DISTINCT claim_id) FILTER (verdict != 'valid') AS n_claims_hit,
    coalesce(sum(amount_cents) FILTER (verdict != 'valid'), 0)::BIGINT AS invalid_cents,
    n_invalid / n_lines AS invalid_share
FROM judged WHERE provider_id IS NOT NULL AND service_date IS NOT NULL
GROUP BY provider_id, month_start
"""

RELEASE_IMPACT_ON_CLAIMS = f"""
WITH {LINES_CTE},
candidate AS (FROM staged_terms WHERE versao = (SELECT max(versao) FROM staged_terms)),
affected AS (
    SELECT DISTINCT tabela, codigo, if(n.codigo IS NULL, 'removed', 'changed') AS change
    FROM stored_terms o LEFT JOIN candidate n USING (tabela, codigo)
    WHERE o.versao = {LATEST_RELEASE} AND n.row_hash IS DISTINCT FROM o.row_hash
        AND EXISTS (FROM candidate))
SELECT tabela, codigo, change, count(line_id) AS n_lines,
    count(DISTINCT provider_id) AS n_providers,
    coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM affected LEFT JOIN lines USING (tabela, codigo) GROUP BY ALL
"""

DEVICE_SPEND_AS_OF = f"""
WITH {AUDITED_LINES_CTES}
SELECT coalesce({trim("fabricante")}, '') AS maker,
    coalesce({trim("classe_risco")}, '') AS risk_class,
    count(*) AS n_lines, count(DISTINCT (tabela, codigo)) AS n_codes,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM judged JOIN stored_devices USING ({KEY}) GROUP BY ALL
"""

_NORMALIZED_CODE_COLUMN = f"nullif({NORMALIZED_CODE}, '') AS bare"

REPAIR_CLAIM_CODES = f"""
SELECT tabela, l.codigo, count(DISTINCT line_id) AS n_lines,
    count(DISTINCT t.codigo) AS n_candidates,
    if(n_candidates = 1, min(t.codigo), NULL) AS repaired_codigo
FROM (SELECT *, {_NORMALIZED_CODE_COLUMN} FROM claim_lines ANTI JOIN stored_terms USING (tabela, codigo)) l
LEFT JOIN (SELECT DISTINCT tabela, codigo, {_NORMALIZED_CODE_COLUMN} FROM stored_terms) t USING (tabela, bare)
WHERE tabela IS NOT NULL AND l.codigo IS NOT NULL GROUP BY tabela, l.codigo
"""

FREQUENT_BILLED_CODES = f"""
WITH {LINES_CTE}
SELECT tabela, codigo, count(*) AS approx_lines, sum(count(*)) OVER ()::BIGINT AS total_lines
FROM lines WHERE tabela IS NOT NULL AND codigo IS NOT NULL
GROUP BY tabela, codigo QUALIFY approx_lines >= 0.005 * total_lines
"""

BILLING_DELAY_QUANTILES = f"""
WITH {LINES_CTE},
delays AS (
    SELECT tabela, count(*) AS n_lines, list_sort(list(received_at::DATE - service_date)) AS days
    FROM lines WHERE tabela IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL)
SELECT tabela, pct, n_lines, days[(n_lines * pct + 99) // 100]::INT AS delay_days
FROM (SELECT *, unnest([50, 90, 99]) AS pct FROM delays)
"""


def _words(expr: str) -> str:
    return f"list_distinct(regexp_extract_all(lower(strip_accents({expr})), '[a-z0-9]+')) AS words"


MATCH_UNCODED_LINES = f"""
WITH {LINES_CTE},
texts AS (SELECT line_id, tabela, {_words("item_text")} FROM lines WHERE codigo IS NULL),
terms AS (SELECT tabela, codigo, {_words("termo")} FROM stored_terms WHERE versao = {LATEST_RELEASE})
SELECT line_id, tabela, codigo, count(*) / (l.n + t.n - count(*)) AS similarity
FROM (SELECT line_id, tabela, len(words) AS n, unnest(words) AS word FROM texts) l
JOIN (SELECT tabela, codigo, len(words) AS n, unnest(words) AS word FROM terms) t
    USING (tabela, word)
GROUP BY line_id, tabela, codigo, l.n, t.n HAVING similarity >= 0.7
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY similarity DESC, codigo) = 1
"""
