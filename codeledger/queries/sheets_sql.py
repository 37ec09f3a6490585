"""DuckDB SQL equivalents of the queries in ``sheets``."""

from codeledger.model import TARGETS
from codeledger.queries.common_sql import (
    CONTENT_COLUMNS,
    DATE_COLUMNS,
    KEY,
    STAGED_CTE,
    TABLES,
    blank,
    fingerprint,
    trim,
    union,
)

_FIELD_DICTIONARY_VALUES = ", ".join(
    f"('{target.name}', '{field.name}', {field.required}, {list(field.accepted_labels)})"
    for target in TARGETS
    for field in target.fields
)

_HEADERS_CTES = f"""
header_rows AS (
    SELECT sheet_id, min(row_idx) AS header_row_idx
    FROM (SELECT * FROM sheet_rows SEMI JOIN sheets USING (sheet_id) WHERE list_count(cells) > 0
        QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY row_idx) <= 8)
    WHERE starts_with(cells[1], 'Código') GROUP BY ALL),
header_cells AS (
    SELECT sheet_id, unnest(cells) AS cell, (generate_subscripts(cells, 1) - 1)::INT AS position
    FROM sheet_rows JOIN header_rows USING (sheet_id) WHERE row_idx = header_row_idx),
sheet_labels AS (
    SELECT sheet_id, position, {trim("cell", also=r"\x1c-\x1f")} AS label FROM header_cells
    QUALIFY bool_and(cell IS NOT NULL) OVER (PARTITION BY sheet_id ORDER BY position)),
headers AS (
    SELECT sheet_id, header_row_idx, count(*)::INT AS n_labels,
        string_agg(label, '|' ORDER BY position) AS labels
    FROM header_rows JOIN sheet_labels USING (sheet_id) GROUP BY ALL),
data_rows AS (
    SELECT sheet_id, row_idx, cells, n_labels FROM sheet_rows JOIN headers USING (sheet_id)
    WHERE row_idx > header_row_idx AND NOT {blank("cells[1]")}),
labelled AS (
    SELECT sheet_id, row_idx, position, label, cells[position + 1] AS value
    FROM data_rows JOIN sheet_labels USING (sheet_id))"""

_LAYOUTS_CTES = f"""{_HEADERS_CTES},
dictionary(target, field, required, accepted) AS (VALUES {_FIELD_DICTIONARY_VALUES}),
feeds AS (
    SELECT sheet_id, unnest(CASE tabela WHEN '20' THEN ['termo', 'medicamento']
        WHEN '19' THEN ['termo', 'opme'] ELSE ['termo'] END) AS target
    FROM sheets),
mapping AS (
    SELECT feeds.sheet_id, target, field, required, count(label)::INT AS n_matches,
        count(DISTINCT label) AS n_spellings, min(position) AS position, min(label) AS label
    FROM feeds JOIN dictionary USING (target) SEMI JOIN headers USING (sheet_id)
    LEFT JOIN sheet_labels l ON l.sheet_id = feeds.sheet_id AND list_contains(accepted, label)
    GROUP BY ALL),
faults AS (
    SELECT sheet_id, 'sheet' AS scope, 'no_header' AS fault, '' AS subject
    FROM sheets ANTI JOIN headers USING (sheet_id)
    UNION ALL SELECT sheet_id, 'sheet', 'repeated_label', label FROM sheet_labels
        GROUP BY sheet_id, label HAVING count(*) > 1
    UNION ALL SELECT sheet_id, target, 'missing_field', field FROM mapping
        WHERE required AND n_matches = 0
    UNION ALL SELECT sheet_id, target, 'ambiguous_field', field FROM mapping WHERE n_spellings > 1),
field_cells AS (
    SELECT sheet_id, row_idx, versao, tabela, target, field, cells[position + 1] AS cell,
        max(cell) FILTER (field = 'codigo') OVER (PARTITION BY sheet_id, row_idx, target) AS codigo
    FROM data_rows JOIN mapping USING (sheet_id) JOIN sheets USING (sheet_id)
    ANTI JOIN faults USING (sheet_id))"""

_PARSED_DATE = """CASE WHEN regexp_full_match(cell[:10], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND cell[:4] != '0000' THEN try_cast(cell[:10] AS DATE) END"""


def _assemble_target_sql(target: str) -> str:
    pivot_exprs = ", ".join(
        f"max({_PARSED_DATE if name in DATE_COLUMNS else 'cell'}) FILTER (field = '{name}') AS {name}"
        for name in CONTENT_COLUMNS[target]
    )
    return f"""
    SELECT *, {fingerprint(target)} AS row_hash FROM (
        SELECT sheet_id, row_idx, {KEY}, {pivot_exprs}
        FROM field_cells WHERE target = '{target}' GROUP BY ALL)"""


SHEET_HEADERS = f"""
WITH {_HEADERS_CTES}
SELECT sheet_id, header_row_idx, n_labels, labels FROM sheets LEFT JOIN headers USING (sheet_id)
"""

LABELLED_SHEET_CELLS = f"""
WITH {_LAYOUTS_CTES}
SELECT * FROM labelled
WHERE sheet_id NOT IN (SELECT sheet_id FROM faults WHERE fault = 'repeated_label')
"""

SHEET_COLUMN_MAPPING = f"""
WITH {_LAYOUTS_CTES}
SELECT sheet_id, target, field, required, n_matches,
    if(n_matches = 1, position, NULL) AS position, if(n_matches = 1, label, NULL) AS label
FROM mapping
"""

SHEET_LAYOUT_FAULTS = f"""
WITH {_LAYOUTS_CTES} SELECT faults.*, versao, tabela FROM faults JOIN sheets USING (sheet_id)
"""

ASSEMBLE_TERMS = f"WITH {_LAYOUTS_CTES} {_assemble_target_sql('termo')}"
ASSEMBLE_DRUGS = f"WITH {_LAYOUTS_CTES} {_assemble_target_sql('medicamento')}"
ASSEMBLE_DEVICES = f"WITH {_LAYOUTS_CTES} {_assemble_target_sql('opme')}"

UNPARSED_DATES = f"""
WITH {_LAYOUTS_CTES}
SELECT sheet_id, row_idx, field, {KEY}, cell AS raw_value FROM field_cells
WHERE field IN {tuple(DATE_COLUMNS)} AND NOT {blank("cell")} AND {_PARSED_DATE} IS NULL
"""

EXTRA_ATTRIBUTES = f"""
WITH {_LAYOUTS_CTES}
SELECT sheet_id, row_idx, label, {KEY}, value
FROM labelled ANTI JOIN mapping USING (sheet_id, label)
JOIN (SELECT DISTINCT sheet_id, row_idx, {KEY} FROM field_cells) USING (sheet_id, row_idx)
WHERE NOT {blank("value")}
"""

SHEET_ROW_ACCOUNTING = f"""
WITH {_HEADERS_CTES}
SELECT sheet_id, count(row_idx) AS n_rows,
    count(row_idx) FILTER (header_row_idx IS NULL OR row_idx < header_row_idx) AS n_preamble,
    count(*) FILTER (row_idx > header_row_idx AND {blank("cells[1]")}) AS n_blank,
    count(*) FILTER (row_idx > header_row_idx AND NOT {blank("cells[1]")}) AS n_data,
    count(*) FILTER (row_idx > header_row_idx AND NOT {blank("cells[1]")}
        AND NOT {blank("array_to_string(cells[n_labels + 1:], '')")}) AS n_overflow
FROM sheets LEFT JOIN headers USING (sheet_id) LEFT JOIN sheet_rows USING (sheet_id) GROUP BY ALL
"""

HEADER_SHAPES = f"""
WITH {_HEADERS_CTES}
SELECT versao, coalesce(labels, '') AS shape, count(DISTINCT sheet_id) AS n_sheets,
    count(DISTINCT tabela) AS n_lists, min(tabela) AS first_tabela, count(row_idx) AS n_data_rows
FROM sheets LEFT JOIN headers USING (sheet_id) LEFT JOIN data_rows USING (sheet_id) GROUP BY ALL
"""

HEADER_DRIFT = f"""
WITH {_HEADERS_CTES},
steps AS (
    SELECT versao, lag(versao) OVER (ORDER BY versao) AS prior_versao
    FROM (SELECT DISTINCT versao FROM sheets)),
lists AS (
    SELECT versao, tabela, list(DISTINCT label) AS labels
    FROM sheets JOIN sheet_labels USING (sheet_id) GROUP BY ALL),
compared AS (
    SELECT steps.versao, n.tabela, unnest(n.labels || o.labels) AS label, prior_versao,
        n.labels AS new_labels, o.labels AS old_labels
    FROM steps JOIN lists n USING (versao)
    JOIN lists o ON o.versao = prior_versao AND o.tabela = n.tabela)
SELECT versao, tabela, label, prior_versao,
    if(list_contains(new_labels, label), 'added', 'dropped') AS change
FROM compared WHERE list_contains(new_labels, label) != list_contains(old_labels, label)
"""

RESTAGE_RELEASE = f"""
WITH {_LAYOUTS_CTES}, {STAGED_CTE},
produced AS (
    SELECT DISTINCT target, versao, tabela FROM sheets JOIN feeds USING (sheet_id)
    WHERE versao NOT IN (SELECT versao FROM sheets JOIN faults USING (sheet_id))),
fresh AS ({union(TABLES, lambda t: f"SELECT '{t}' AS target, * FROM ({_assemble_target_sql(t)})")})
SELECT target, {KEY}, row_hash FROM fresh SEMI JOIN produced USING (target, versao, tabela)
UNION ALL
SELECT target, {KEY}, row_hash FROM staged s ANTI JOIN produced p
    ON p.target = s.target AND p.versao = s.versao AND (p.tabela = s.tabela OR s.target != 'termo')
"""
