"""DuckDB SQL equivalents of the queries in ``loading``."""

from codeledger.queries.common_sql import (
    CONTENT_COLUMNS,
    KEY,
    LISTS,
    STAGED_CTE,
    STORED_CTE,
    TABLES,
    trim,
    union,
)

_ACTION = """CASE WHEN stored.row_hash IS NULL THEN 'inserted'
    WHEN stored.row_hash != staged.row_hash THEN 'updated' ELSE 'unchanged' END"""

_ORPHANS_CTE = f"""orphans AS (
    SELECT * FROM staged
    ANTI JOIN staged_terms USING ({KEY}) ANTI JOIN stored_terms USING ({KEY})
    WHERE codigo IS NOT NULL)"""

# ``loaded`` holds the accepted staged rows and their actions; ``merged`` is the upsert result.
_MERGED_CTE = f"""merged AS (
    SELECT * EXCLUDE (staged_at) FROM loaded WHERE action != 'unchanged'
    UNION ALL BY NAME
    SELECT stored.*, coalesce(action, 'kept') AS action
    FROM stored LEFT JOIN loaded USING (target, {KEY}) WHERE action IS DISTINCT FROM 'updated')"""


def _release_load_ctes(release_filter: str = "true") -> str:
    return f"""{STORED_CTE}, {STAGED_CTE}, {_ORPHANS_CTE},
    rejected AS (
        SELECT versao FROM staged GROUP BY target, {KEY} HAVING count(*) > 1
        UNION SELECT versao FROM staged WHERE codigo IS NULL OR (target = 'termo' AND termo IS NULL)
        UNION SELECT versao FROM orphans),
    loaded AS (
        SELECT staged.*, {_ACTION} AS action FROM staged LEFT JOIN stored USING (target, {KEY})
        WHERE versao NOT IN (FROM rejected) AND {release_filter}),
    {_MERGED_CTE}"""


def _report_cte(releases_sql: str) -> str:
    return f"""report AS (
    SELECT versao, target, if(versao IN (FROM rejected), 'rejected', 'loaded') AS status,
        count(*) FILTER (action = 'inserted') AS inserted,
        count(*) FILTER (action = 'updated') AS updated,
        count(*) FILTER (action = 'unchanged') AS unchanged
    FROM (SELECT versao, unnest({list(TABLES)}) AS target FROM ({releases_sql}))
    LEFT JOIN loaded USING (versao, target) GROUP BY versao, target)"""


def _single_release_load_ctes(versao: str) -> str:
    return f"""{_release_load_ctes(f"versao = '{versao}'")}, {_report_cte(f"SELECT '{versao}' AS versao")},
    sized AS (
        SELECT *, (SELECT count(*) FROM merged WHERE merged.target = report.target) AS rows_after
        FROM report)"""


_ROW_LEVEL_LOAD_CTES = f"""{STORED_CTE}, {STAGED_CTE},
core AS (
    SELECT {KEY} FROM stored_terms
    UNION SELECT {KEY} FROM staged_terms GROUP BY ALL HAVING count(*) = 1 AND count(termo) = 1),
judged AS (
    SELECT staged.*, CASE
        WHEN codigo IS NULL OR (target = 'termo' AND staged.termo IS NULL) THEN 'null_value'
        WHEN count(*) OVER (PARTITION BY target, {KEY}) > 1 THEN 'duplicate_key'
        WHEN core.codigo IS NULL THEN 'orphan'
        ELSE {_ACTION} END AS action
    FROM staged LEFT JOIN stored USING (target, {KEY}) LEFT JOIN core USING ({KEY})),
loaded AS (FROM judged WHERE action IN ('inserted', 'updated', 'unchanged')),
{_MERGED_CTE}"""

STAGING_ROUND_TRIP = f"""
WITH {STAGED_CTE}
SELECT versao, target, tabela, count(*) AS n_rows,
    min(codigo) AS min_codigo, max(codigo) AS max_codigo, min(inicio_vigencia) AS first_start
FROM staged GROUP BY ALL
UNION ALL BY NAME
SELECT DISTINCT versao, 'medicamento' AS target, '20' AS tabela, 0 AS n_rows
FROM staged ANTI JOIN staged_drugs USING (versao)
UNION ALL BY NAME
SELECT DISTINCT versao, 'opme' AS target, '19' AS tabela, 0 AS n_rows
FROM staged ANTI JOIN staged_devices USING (versao)
"""

LOAD_PREVIEW = f"""
WITH {STORED_CTE}, {STAGED_CTE}, {_ORPHANS_CTE},
judged AS (
    SELECT target, {KEY}, is_orphan,
        codigo IS NULL OR (target = 'termo' AND staged.termo IS NULL) AS has_null,
        count(codigo) OVER (PARTITION BY target, {KEY}) > 1 AS is_repeated,
        if(is_orphan OR has_null OR is_repeated, NULL, {_ACTION}) AS action
    FROM staged LEFT JOIN stored USING (target, {KEY})
    LEFT JOIN (SELECT DISTINCT {KEY}, true AS is_orphan FROM orphans) USING ({KEY}))
SELECT versao, tabela, target,
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated,
    count(*) FILTER (action = 'unchanged') AS unchanged,
    count(*) FILTER (has_null) AS null_value,
    count(*) FILTER (is_repeated) AS duplicate_key,
    count(*) FILTER (is_orphan) AS orphan
FROM judged GROUP BY ALL
"""

LOAD_RELEASE = (
    f"WITH {_single_release_load_ctes('202601')} SELECT * EXCLUDE (versao) FROM sized"
)

RELOAD_RELEASE = f"""
WITH {_single_release_load_ctes("202409")}
SELECT 1 AS run, target, inserted, updated, unchanged, rows_after FROM sized
UNION ALL SELECT 2, target, 0, 0, inserted + updated + unchanged, rows_after FROM sized
"""

BACKFILL_RELEASES = (
    f"WITH {_release_load_ctes()} SELECT target, {KEY}, row_hash FROM merged"
)

RESUME_STOPPED_LOAD = f"""
WITH {_release_load_ctes()}, {_report_cte("SELECT DISTINCT versao FROM staged")}
SELECT versao, target, status,
    if(target = 'termo', 0, r.inserted) AS inserted,
    if(target = 'termo', 0, r.updated) AS updated,
    r.unchanged + if(target = 'termo', r.inserted + r.updated, 0) AS unchanged,
    (SELECT count(*) FROM merged m WHERE m.target = r.target AND m.versao = r.versao) AS rows_after
FROM report r
"""

LOAD_TO_DATABASE = f"""
WITH {_release_load_ctes()}
SELECT target, {KEY}, coalesce(termo, apresentacao, modelo) AS first_value, row_hash
FROM merged WHERE versao = '202601'
"""

LOAD_WITH_QUARANTINE = f"""
WITH {_ROW_LEVEL_LOAD_CTES}
SELECT versao, target, action AS outcome, count(*) AS n_rows FROM judged GROUP BY ALL
"""

UPSERT_TERMS = f"""
WITH {_ROW_LEVEL_LOAD_CTES}
SELECT {KEY}, {", ".join(CONTENT_COLUMNS["termo"])}, row_hash, action FROM merged WHERE target = 'termo'
"""

UPSERT_EXTENSIONS = f"""
WITH {_ROW_LEVEL_LOAD_CTES}
SELECT target, {KEY}, apresentacao, laboratorio, {", ".join(CONTENT_COLUMNS["opme"])}, row_hash, action
FROM merged WHERE target IN {tuple(LISTS)}
"""

CASCADE_DELETE = f"""
WITH {STORED_CTE},
deleted AS (SELECT {KEY} FROM stored_terms INTERSECT SELECT {KEY} FROM withdrawals)
SELECT target, versao, tabela,
    count(*) AS n_before, count(deleted.codigo) AS n_deleted, n_before - n_deleted AS n_after
FROM stored LEFT JOIN deleted USING ({KEY}) GROUP BY target, versao, tabela
"""

DUPLICATE_KEYS = f"""
WITH {STAGED_CTE}
SELECT target, {KEY}, count(*) AS n_rows, count(DISTINCT row_hash) AS n_hashes,
    n_hashes > 1 AS conflicting
FROM staged WHERE codigo IS NOT NULL GROUP BY target, {KEY} HAVING count(*) > 1
"""

REQUIRED_VALUE_CHECK = f"""
WITH {STAGED_CTE}
SELECT target, label AS versao, field, count(*) AS n_rows, n_rows - count(value) AS n_null,
    n_null = 0 AS passed
FROM (SELECT target, versao AS label, {KEY}, row_hash, termo FROM staged)
    UNPIVOT INCLUDE NULLS (value FOR field IN ({KEY}, row_hash, termo))
WHERE field != 'termo' OR target = 'termo' GROUP BY target, label, field
"""

ORPHAN_EXTENSIONS = f"""
WITH {STAGED_CTE}, {_ORPHANS_CTE} SELECT target, {KEY}, count(*) AS n_rows FROM orphans GROUP BY ALL
"""

RELOAD_LEFTOVERS = f"""
WITH {STORED_CTE}, {STAGED_CTE}
SELECT target, {KEY}, row_hash,
    NOT EXISTS (FROM staged n WHERE (n.target, n.versao, n.tabela) = (o.target, o.versao, o.tabela))
    AS whole_list
FROM stored o ANTI JOIN staged USING (target, {KEY}) WHERE versao IN (SELECT versao FROM staged)
"""


def _ignored_edits_sql(field: str) -> str:
    return f"""
    SELECT DISTINCT {KEY}, '{field}' AS field,
        o.{field}::VARCHAR AS stored_value, n.{field}::VARCHAR AS staged_value,
        if({trim("stored_value")} = {trim("staged_value")}, 'white_space', 'other') AS kind
    FROM staged_terms n JOIN stored_terms o USING ({KEY}, row_hash)
    WHERE o.{field} IS DISTINCT FROM n.{field}"""


IGNORED_EDITS = union(CONTENT_COLUMNS["termo"], _ignored_edits_sql)

EXPORT_RELEASE_CSV = f"""
WITH {_release_load_ctes()}
SELECT target, {KEY}, {", ".join(CONTENT_COLUMNS["termo"])}, apresentacao, laboratorio,
    {", ".join(CONTENT_COLUMNS["opme"])}, row_hash
FROM loaded
"""
