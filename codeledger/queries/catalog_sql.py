"""DuckDB reference SQL for the ``catalog`` queries."""

from codeledger.queries.common_sql import (
    CALENDAR_CTE,
    KEY,
    LATEST_RELEASE,
    in_force,
    valid_on,
)

_CATALOG_JOIN = f"""stored_terms
    LEFT JOIN stored_drugs USING ({KEY}) LEFT JOIN stored_devices USING ({KEY})"""

VOLUME_PER_TERMINOLOGY = """
SELECT tabela, count(*) AS n_rows, rank() OVER (ORDER BY count(*) DESC) AS volume_rank
FROM stored_terms GROUP BY tabela
"""

DRUG_CATALOG = f"""
SELECT {KEY}, termo, apresentacao, laboratorio, registro_anvisa
FROM stored_terms JOIN stored_drugs USING ({KEY})
"""

DEVICE_CATALOG = f"""
SELECT {KEY}, termo, inicio_vigencia, fim_vigencia,
    modelo, fabricante, registro_anvisa, classe_risco, nome_tecnico,
    t.row_hash AS term_hash, d.row_hash AS device_hash
FROM stored_terms t JOIN stored_devices d USING ({KEY})
"""

DRUG_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY {KEY})::INT AS position, {KEY}, termo, apresentacao, laboratorio
FROM stored_terms JOIN stored_drugs USING ({KEY}) QUALIFY position <= 20
"""

OPEN_PROCEDURES = """
SELECT versao, codigo, termo FROM stored_terms WHERE tabela = '22' AND fim_vigencia IS NULL
"""

CODE_LOOKUP = f"""
SELECT tabela, codigo, versao IS NOT NULL AS found, termo, inicio_vigencia, fim_vigencia,
    apresentacao, laboratorio, modelo, fabricante
FROM (SELECT DISTINCT tabela, codigo FROM claim_lines)
LEFT JOIN (FROM {_CATALOG_JOIN} WHERE versao = {LATEST_RELEASE}) USING (tabela, codigo)
WHERE tabela IS NOT NULL AND codigo IS NOT NULL
"""

CURRENT_TERMS = f"""
SELECT * EXCLUDE (row_hash), (fim_implantacao >= DATE '2026-01-15') IS TRUE AS in_rollout
FROM stored_terms WHERE versao = {LATEST_RELEASE} AND {valid_on("DATE '2026-01-15'")}
"""

TERMS_VALID_ON_DATE = f"""
SELECT {KEY}, termo, inicio_vigencia, fim_vigencia
FROM stored_terms WHERE {valid_on("DATE '2025-06-30'")}
"""

CATALOG_AS_PUBLISHED = f"""
WITH {CALENDAR_CTE}
SELECT {KEY}, termo, {valid_on("DATE '2025-03-15'")} AS is_valid,
    apresentacao, laboratorio, modelo, fabricante, classe_risco
FROM {_CATALOG_JOIN} WHERE versao = {in_force("DATE '2025-03-15'")}
"""

VALID_CODES_BY_MONTH = f"""
WITH {CALENDAR_CTE},
months AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM calendar)
SELECT month_start, tabela, versao, count(*) AS n_listed,
    count(*) FILTER ({valid_on("month_start")}) AS n_valid,
    count(*) FILTER ({valid_on("month_start")} AND fim_implantacao >= month_start) AS n_in_rollout
FROM (SELECT month_start, {in_force("month_start")} AS versao FROM months)
JOIN stored_terms USING (versao) GROUP BY ALL
"""

LOOKUP_ONE_CODE = f"""
SELECT {KEY}, termo, descricao, inicio_vigencia, fim_vigencia, fim_implantacao,
    apresentacao, laboratorio, modelo, fabricante,
    coalesce(drugs.registro_anvisa, devices.registro_anvisa) AS registro_anvisa,
    classe_risco, nome_tecnico
FROM stored_terms
LEFT JOIN (FROM stored_drugs WHERE tabela = '20') drugs USING ({KEY})
LEFT JOIN (FROM stored_devices WHERE tabela = '19') devices USING ({KEY})
WHERE (tabela, codigo) IN (
    ('22', '15000000'), ('19', '55000003'), ('19', '55000004'),
    ('20', '00000003'), ('20', '00000004'))
"""
