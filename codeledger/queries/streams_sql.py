"""DuckDB SQL equivalents of the final results of the ``streams`` queries."""

from codeledger.queries.claims_sql import AUDITED_LINES_CTES, LINES_CTE
from codeledger.queries.common_sql import KEY, LATEST_RELEASE

_FROM_COMPLETE_STAGED_TERMS = (
    "FROM staged_terms WHERE codigo IS NOT NULL AND termo IS NOT NULL"
)

STREAM_STAGED_UPSERT = f"""
WITH winners AS (
    SELECT {KEY}, last(row_hash ORDER BY staged_at, row_hash) AS row_hash {_FROM_COMPLETE_STAGED_TERMS} GROUP BY ALL)
SELECT {KEY}, coalesce(n.row_hash, o.row_hash) AS row_hash,
    CASE WHEN o.row_hash IS NULL THEN 'inserted' WHEN n.row_hash IS NULL THEN 'kept'
        WHEN o.row_hash = n.row_hash THEN 'unchanged' ELSE 'updated' END AS action
FROM stored_terms o FULL JOIN winners n USING ({KEY})
"""

STREAM_CODE_TRACKER = f"""
SELECT tabela, codigo, min(versao) AS first_versao, max(versao) AS last_versao,
    count(DISTINCT versao) AS n_releases,
    last(termo ORDER BY versao, staged_at, row_hash, termo) AS termo,
    last(row_hash ORDER BY versao, staged_at, row_hash) AS row_hash
{_FROM_COMPLETE_STAGED_TERMS} GROUP BY ALL
"""

STREAM_CLAIM_AUDIT = f"""
WITH {AUDITED_LINES_CTES}
SELECT received_at::DATE AS received_day, verdict, count(*) AS n_lines,
    coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM judged GROUP BY ALL
"""

STREAM_WEEKLY_CODE_USAGE = f"""
WITH {LINES_CTE},
codes AS (
    SELECT tabela, codigo, max(versao) = {LATEST_RELEASE} AS is_listed FROM stored_terms GROUP BY 1, 2)
SELECT date_trunc('week', service_date)::DATE AS week_start, tabela, codigo,
    CASE is_listed WHEN true THEN 'listed' WHEN false THEN 'removed' ELSE 'unknown' END AS standing,
    count(*) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM lines LEFT JOIN codes USING (tabela, codigo)
WHERE tabela IS NOT NULL AND codigo IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL
"""
