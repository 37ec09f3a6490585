"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define the expected results and favor clarity over performance. They share no
code with the Spark implementation, so a bug there cannot affect both sides and go undetected.
"""

from collections.abc import Callable, Iterable

KEY = "versao, tabela, codigo"
# Maps each target name to the suffix of its stored and staged table names.
TABLES = {"termo": "terms", "medicamento": "drugs", "opme": "devices"}
LISTS = {"medicamento": "20", "opme": "19"}
DATE_COLUMNS = ["inicio_vigencia", "fim_vigencia", "fim_implantacao"]
CONTENT_COLUMNS = {
    "termo": ["termo", "descricao", *DATE_COLUMNS],
    "medicamento": ["apresentacao", "laboratorio", "registro_anvisa"],
    "opme": ["modelo", "fabricante", "registro_anvisa", "classe_risco", "nome_tecnico"],
}

NORMALIZED_CODE = "ltrim(regexp_replace(codigo, '[^A-Za-z0-9]', '', 'g'), '0')"

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def trim(expr: str, also: str = "") -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}{also}]+|[{_WHITESPACE_CHARS}{also}]+$', '', 'g')"


def blank(expr: str) -> str:
    return f"({expr} IS NULL OR {trim(expr)} = '')"


def as_text(column: str, table: str = "") -> str:
    """Return SQL that formats a content column as trimmed text, or ``YYYY-MM-DD`` for dates."""
    column_ref = f"{table}.{column}" if table else column
    return (
        f"strftime({column_ref}, '%Y-%m-%d')"
        if column in DATE_COLUMNS
        else trim(column_ref)
    )


def fingerprint(target: str) -> str:
    column_exprs = (
        f"coalesce({as_text(column)}, '__NULL__')" for column in CONTENT_COLUMNS[target]
    )
    return f"sha256({' || chr(31) || '.join(column_exprs)})"


def valid_on(date_expr: str) -> str:
    return f"(coalesce(inicio_vigencia <= {date_expr}, true) AND coalesce(fim_vigencia >= {date_expr}, true))"


def union(items: Iterable[str], build_select: Callable[[str], str]) -> str:
    return " UNION ALL BY NAME ".join(f"({build_select(item)})" for item in items)


def _union_targets_cte(table_prefix: str) -> str:
    union_sql = union(
        TABLES, lambda t: f"SELECT '{t}' AS target, * FROM {table_prefix}_{TABLES[t]}"
    )
    return f"{table_prefix} AS ({union_sql})"


STORED_CTE = _union_targets_cte("stored")
STAGED_CTE = _union_targets_cte("staged")

RELEASES_CTE = """releases AS (
    SELECT versao, row_number() OVER w AS n,
        lag(versao) OVER w AS prior_versao, lead(versao) OVER w AS next_versao
    FROM (SELECT DISTINCT versao FROM stored_terms) WINDOW w AS (ORDER BY versao))"""

CALENDAR_CTE = """calendar AS (
    SELECT DISTINCT versao, try_strptime(versao || '01', '%Y%m%d')::DATE AS first_day
    FROM stored_terms WHERE regexp_full_match(versao, '[0-9]{4}(0[1-9]|1[0-2])'))"""

LATEST_RELEASE = "(SELECT max(versao) FROM stored_terms)"


def in_force(date_expr: str) -> str:
    """Return a subquery for the release in effect on ``date_expr``. Requires ``CALENDAR_CTE``."""
    return f"(SELECT max(calendar.versao) FROM calendar WHERE first_day <= {date_expr})"
