"""DuckDB SQL equivalents of the queries in ``history``."""

from codeledger.queries.common_sql import (
    CALENDAR_CTE,
    CONTENT_COLUMNS,
    KEY,
    LATEST_RELEASE,
    RELEASES_CTE,
    STORED_CTE,
    TABLES,
    as_text,
    trim,
    union,
)

# Full outer join of each release (``n``) with the previous one (``o``), by target and code.
_PAIRS_CTES = f"""{STORED_CTE}, {RELEASES_CTE},
pairs AS (
    SELECT target, versao, prior_versao, tabela, codigo, o, n,
        CASE WHEN o IS NULL THEN 'added' WHEN n IS NULL THEN 'removed'
            WHEN o.row_hash != n.row_hash THEN 'changed' ELSE 'unchanged' END AS change
    FROM (SELECT target, r.versao, tabela, codigo, stored AS o
        FROM stored JOIN releases r ON stored.versao = prior_versao)
    FULL JOIN (SELECT target, {KEY}, stored AS n FROM stored) USING (target, {KEY})
    JOIN (SELECT versao, prior_versao FROM releases) USING (versao))"""

_LATEST_PAIR_FILTER = f"versao = {LATEST_RELEASE} AND prior_versao IS NOT NULL"


def _runs(table: str, state_columns: str) -> str:
    """Build SQL that groups each code's consecutive releases with equal state (gaps and islands).

    Within an island, the release number minus the row number per code and state is constant.
    """
    return f"""
    SELECT tabela, codigo, min(versao) AS from_versao, max(versao) AS to_versao, {state_columns}
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY tabela, codigo, {state_columns} ORDER BY n) AS island
        FROM {table} JOIN releases USING (versao))
    GROUP BY tabela, codigo, {state_columns}, island"""


RELEASE_DIFF = f"""
WITH {_PAIRS_CTES}
SELECT tabela, codigo, change, o.termo AS old_termo, n.termo AS new_termo,
    o.row_hash AS old_hash, n.row_hash AS new_hash
FROM pairs WHERE {_LATEST_PAIR_FILTER} AND target = 'termo' AND change != 'unchanged'
"""

EXTENSION_DIFF = f"""
WITH {_PAIRS_CTES}, step AS (FROM pairs WHERE {_LATEST_PAIR_FILTER})
SELECT target, tabela, codigo, change,
    coalesce(o.laboratorio, o.fabricante) AS old_maker,
    coalesce(n.laboratorio, n.fabricante) AS new_maker,
    EXISTS (FROM step core WHERE core.target = 'termo' AND core.change = 'unchanged'
        AND core.tabela = e.tabela AND core.codigo = e.codigo) AS core_same
FROM step e WHERE target != 'termo' AND change != 'unchanged'
"""


def _field_pairs_sql(target: str) -> str:
    return union(
        CONTENT_COLUMNS[target],
        lambda field: f"""
        SELECT target, {KEY}, '{field}' AS field, prior_versao,
            {as_text(field, "o")} AS old_value, {as_text(field, "n")} AS new_value
        FROM pairs WHERE target = '{target}' AND change IN ('changed', 'unchanged')""",
    )


FIELD_CHANGES = f"""
WITH {_PAIRS_CTES} FROM ({union(TABLES, _field_pairs_sql)}) WHERE old_value IS DISTINCT FROM new_value
"""

RELEASE_CHURN = f"""
WITH {_PAIRS_CTES},
debuts AS (SELECT tabela, codigo, min(versao) AS debut FROM stored_terms GROUP BY ALL)
SELECT versao, tabela, prior_versao,
    count(*) FILTER (change = 'added') AS added,
    count(*) FILTER (change = 'removed') AS removed,
    count(*) FILTER (change = 'changed') AS changed,
    count(*) FILTER (change = 'unchanged') AS unchanged,
    count(*) FILTER (change = 'added' AND debut < versao) AS returned
FROM pairs JOIN debuts USING (tabela, codigo)
WHERE target = 'termo' AND prior_versao IS NOT NULL GROUP BY ALL
"""

MISSING_LISTS = f"""
WITH {_PAIRS_CTES}
SELECT target, tabela, versao AS missing_from,
    (SELECT min(s.versao) FROM stored s SEMI JOIN releases USING (versao)
    WHERE s.target = p.target AND s.tabela = p.tabela AND s.versao > p.versao) AS back_in,
    count(*) AS n_rows_before
FROM pairs p GROUP BY target, tabela, versao HAVING bool_and(change = 'removed')
"""

RELEASE_CHANGE_LOG = f"""
WITH {_PAIRS_CTES}
SELECT target, {KEY},
    CASE change WHEN 'added' THEN 'insert' WHEN 'removed' THEN 'delete' ELSE 'update' END
    AS operation,
    n.row_hash AS row_hash
FROM pairs WHERE change != 'unchanged'
"""


def _date_changes_sql(field: str) -> str:
    return f"""
    SELECT n.versao, tabela, codigo, '{field}' AS field,
        o.{field} AS old_date, n.{field} AS new_date,
        (first_day - least(old_date, new_date))::INT AS days_back
    FROM stored_terms n JOIN stored_terms o USING (tabela, codigo)
    JOIN steps ON steps.versao = n.versao AND prior_versao = o.versao"""


RETROACTIVE_VALIDITY_CHANGES = f"""
WITH {CALENDAR_CTE},
steps AS (SELECT *, lag(versao) OVER (ORDER BY versao) AS prior_versao FROM calendar)
FROM ({union(["inicio_vigencia", "fim_vigencia"], _date_changes_sql)})
WHERE old_date IS DISTINCT FROM new_date AND days_back >= 1
"""


def _history_sql(target: str) -> str:
    table = f"stored_{TABLES[target]}"
    return f"""
    WITH {RELEASES_CTE}, runs AS ({_runs(table, "row_hash")})
    SELECT tabela, codigo, from_versao, to_versao,
        row_number() OVER (PARTITION BY tabela, codigo ORDER BY from_versao)::INT AS version_no,
        to_versao = {LATEST_RELEASE} AS is_current, {", ".join(CONTENT_COLUMNS[target])}, row_hash
    FROM runs JOIN {table} USING (tabela, codigo, row_hash) WHERE versao = from_versao"""


TERM_HISTORY = _history_sql("termo")
DRUG_HISTORY = _history_sql("medicamento")

DEVICE_HISTORY = f"""
WITH {RELEASES_CTE},
states AS (
    SELECT {KEY}, termo, fabricante, classe_risco,
        t.row_hash AS term_hash, d.row_hash AS device_hash
    FROM stored_terms t LEFT JOIN stored_devices d USING ({KEY}) WHERE tabela = '19'),
runs AS ({_runs("states", "term_hash, device_hash")})
SELECT runs.codigo, from_versao, to_versao,
    CASE WHEN from_versao = min(from_versao) OVER (PARTITION BY runs.codigo) THEN 'first'
        WHEN o.codigo IS NULL THEN 'return'
        WHEN o.term_hash != n.term_hash AND o.device_hash IS DISTINCT FROM n.device_hash THEN 'both'
        WHEN o.term_hash != n.term_hash THEN 'term' ELSE 'device' END AS opened_by,
    n.termo, n.fabricante, n.classe_risco, n.term_hash, n.device_hash
FROM runs JOIN releases ON releases.versao = from_versao
JOIN states n ON n.codigo = runs.codigo AND n.versao = from_versao
LEFT JOIN states o ON o.codigo = runs.codigo AND o.versao = prior_versao
"""

HISTORY_AFTER_LATE_RELEASE = f"""
WITH snapshots AS (
    SELECT {KEY}, row_hash FROM stored_terms
    UNION ALL
    SELECT {KEY}, row_hash FROM staged_terms ANTI JOIN stored_terms USING (versao)
    WHERE codigo IS NOT NULL AND termo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY staged_at DESC, row_hash DESC) = 1),
releases AS (
    SELECT versao, row_number() OVER (ORDER BY versao) AS n FROM snapshots GROUP BY versao)
{_runs("snapshots", "row_hash")}
"""

CODE_LIFECYCLE = f"""
WITH {RELEASES_CTE},
appearances AS (
    SELECT *, lag(versao) OVER w AS seen_before, lag(row_hash) OVER w AS hash_before
    FROM stored_terms JOIN releases USING (versao)
    WINDOW w AS (PARTITION BY tabela, codigo ORDER BY versao))
SELECT tabela, codigo, min(versao) AS first_versao, max(versao) AS last_versao,
    count(*) AS n_releases,
    count(*) FILTER (seen_before != prior_versao) AS n_returns,
    count(*) FILTER (hash_before != row_hash) AS n_changes,
    last(next_versao ORDER BY versao) AS removed_in,
    CASE WHEN removed_in IS NULL THEN 'listed'
        WHEN last(fim_vigencia ORDER BY versao) IS NOT NULL THEN 'ended'
        ELSE 'vanished' END AS status
FROM appearances GROUP BY tabela, codigo
"""

EFFECTIVE_VALIDITY = f"""
WITH {CALENDAR_CTE},
reigns AS (SELECT *, lead(first_day) OVER (ORDER BY versao) - 1 AS last_day FROM calendar),
pieces AS (
    SELECT tabela, codigo,
        greatest(first_day, inicio_vigencia) AS usable_from,
        least(last_day, fim_vigencia) AS usable_to
    FROM stored_terms JOIN reigns USING (versao) WHERE coalesce(usable_from <= usable_to, true)),
starts AS (
    SELECT tabela, codigo, usable_from FROM pieces
    EXCEPT SELECT tabela, codigo, usable_to + 1 FROM pieces),
ends AS (
    SELECT tabela, codigo, usable_to FROM pieces
    EXCEPT SELECT tabela, codigo, usable_from - 1 FROM pieces)
SELECT tabela, codigo, usable_from, min(usable_to) FILTER (usable_to >= usable_from) AS usable_to
FROM starts JOIN ends USING (tabela, codigo) GROUP BY ALL
"""

RECODED_TERMS = f"""
WITH {_PAIRS_CTES}
SELECT versao, tabela,
    any_value(codigo) FILTER (change = 'removed') AS old_codigo,
    any_value(codigo) FILTER (change = 'added') AS new_codigo,
    {trim("coalesce(o.termo, n.termo)")} AS wording
FROM pairs WHERE target = 'termo' AND wording != '' GROUP BY ALL
HAVING count(*) FILTER (change = 'removed') = 1 AND count(*) FILTER (change = 'added') = 1
"""

CODE_SUCCESSION = f"""
WITH RECURSIVE links AS ({RECODED_TERMS}),
walks AS (
    SELECT tabela, old_codigo AS codigo, arg_min(new_codigo, versao) AS final_codigo, 1 AS hops,
        min(versao) AS last_versao
    FROM links GROUP BY tabela, old_codigo
    UNION ALL
    SELECT tabela, codigo, arg_min(new_codigo, versao), hops + 1, min(versao)
    FROM walks JOIN links USING (tabela)
    WHERE old_codigo = final_codigo AND versao > last_versao GROUP BY tabela, codigo, hops)
SELECT *, EXISTS (FROM stored_terms t
    WHERE t.versao = {LATEST_RELEASE} AND t.tabela = walks.tabela AND t.codigo = final_codigo)
    AS still_listed
FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY tabela, codigo)
"""
