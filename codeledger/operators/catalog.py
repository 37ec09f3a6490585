"""Query stored releases: listings, lookups and the catalog as of a given date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeledger.frames import collect_summary, summarize
from codeledger.functions.dates import date_literal, is_in_rollout, is_valid_on
from codeledger.functions.text import is_one_of, literal
from codeledger.model import (
    CODE_KEY_COLUMNS,
    DRUGS,
    EXTENSION_COLUMNS,
    EXTENSIONS,
    KEY_COLUMNS,
    SHUFFLE_CODE_COLUMNS,
    SHUFFLE_KEY_COLUMNS,
    TERMS,
    TargetFrames,
)
from codeledger.operators.releases import (
    ReleaseCalendar,
    get_latest_snapshot,
    filter_by_release,
)


def register_views(tables: TargetFrames, prefix: str = "") -> None:
    """Register the tables as the temporary views ``termo``, ``medicamento`` and ``opme``."""
    for target, df in tables.items():
        df.createOrReplaceTempView(f"{prefix}{target.name}")


def rank_lists_by_size(terms: DataFrame) -> DataFrame:
    """Rank code lists by row count across all releases, largest first. Ties share a rank."""
    rank_sql = "bigint(rank() OVER (ORDER BY n_rows DESC)) AS volume_rank"
    row_counts = summarize(terms, ["tabela"], "count(*) AS n_rows")
    return row_counts.selectExpr("*", rank_sql).orderBy(F.desc("n_rows"), "tabela")


def join_extension(terms: DataFrame, extension: DataFrame) -> DataFrame:
    """Inner join terms to an extension, renaming the extension's hash to ``extension_hash``."""
    return terms.join(
        extension.withColumnRenamed("row_hash", "extension_hash"), SHUFFLE_KEY_COLUMNS
    )


def join_drugs_with_terms(tables: TargetFrames) -> DataFrame:
    """Join drugs to their terms, first filtering the core table to code lists that have drugs."""
    drug_lists = collect_summary(tables[DRUGS].select("tabela").distinct())
    terms = tables[TERMS].filter(
        is_one_of("tabela", (row.tabela for row in drug_lists))
    )
    return join_extension(terms, tables[DRUGS]).selectExpr(
        *KEY_COLUMNS, "termo", *DRUGS.content_columns
    )


def get_first_n_by_key(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows in key order, with their row number as ``position``."""
    position_sql = f"row_number() OVER (ORDER BY {', '.join(KEY_COLUMNS)}) AS position"
    return df.orderBy(*KEY_COLUMNS).limit(n).selectExpr(position_sql, "*")


def filter_open_ended(terms: DataFrame, tabela: str) -> DataFrame:
    """Return the rows of one code list that have no validity end date."""
    return terms.filter(f"tabela = {literal(tabela)} AND fim_vigencia IS NULL")


def filter_valid_on(terms: DataFrame, as_of: date) -> DataFrame:
    """Return the rows from any release whose validity period includes ``as_of``."""
    return terms.filter(is_valid_on(date_literal(as_of)))


def get_current_terms(terms: DataFrame, as_of: date) -> DataFrame:
    """Return the latest release's rows that are valid on ``as_of``, with an ``in_rollout`` flag."""
    valid_terms = filter_valid_on(get_latest_snapshot(terms), as_of)
    return valid_terms.selectExpr(
        "*", f"{is_in_rollout(date_literal(as_of))} AS in_rollout"
    )


def build_release_catalog(tables: TargetFrames, versao: str | None) -> DataFrame:
    """Return a release's core rows, with each extension row as a struct named after its target."""
    catalog = filter_by_release(tables[TERMS], versao)
    for target in EXTENSIONS:
        struct_sql = f"struct({', '.join(target.content_columns)}) AS {target.name}"
        extension = filter_by_release(tables[target], versao).selectExpr(
            *CODE_KEY_COLUMNS, struct_sql
        )
        catalog = catalog.join(extension, SHUFFLE_CODE_COLUMNS, "left")
    return catalog


def look_up(codes: DataFrame, tables: TargetFrames, versao: str | None) -> DataFrame:
    """Left join the distinct, non-null code keys to the catalog and add a ``found`` flag."""
    lookup_keys = codes.selectExpr(*SHUFFLE_CODE_COLUMNS).dropna().distinct()
    joined = lookup_keys.join(
        build_release_catalog(tables, versao), SHUFFLE_CODE_COLUMNS, "left"
    )
    return joined.selectExpr("*", "termo IS NOT NULL AS found")


def describe_code(tables: TargetFrames, tabela: str, codigo: str) -> DataFrame:
    """Return a code's core row from each release containing it, with both extensions' columns."""
    code_filter = f"tabela = {literal(tabela)} AND codigo = {literal(codigo)}"
    history = tables[TERMS].filter(code_filter)
    for target in EXTENSIONS:
        if target.tabela == tabela:
            # Safe to broadcast: keys are unique, so there is at most one row per release.
            details = F.broadcast(tables[target].filter(code_filter).drop("row_hash"))
            history = history.join(details, KEY_COLUMNS, "left")
    details = (
        c if c in history.columns else f"string(NULL) AS {c}" for c in EXTENSION_COLUMNS
    )
    return history.selectExpr(*KEY_COLUMNS, *TERMS.content_columns, *details)


def count_valid_codes_by_month(terms: DataFrame) -> DataFrame:
    """Count published, valid and in-rollout codes per list and month, up to the latest release."""
    calendar = ReleaseCalendar.of(terms)
    release_number = calendar.number_of("versao")
    start = calendar.start_of(release_number)
    next_start = calendar.start_of(f"{release_number} + 1")
    # Pre-aggregate codes with the same dates before exploding by month.
    cohorts = summarize(
        calendar.restrict(terms),
        ["versao", "tabela", "inicio_vigencia", "fim_vigencia", "fim_implantacao"],
        "count(*) AS n",
    )
    months_sql = f"sequence({start}, coalesce(date_sub({next_start}, 1), {start}), INTERVAL 1 MONTH)"
    is_valid = is_valid_on("month_start")
    return summarize(
        cohorts.selectExpr("*", f"explode({months_sql}) AS month_start"),
        ["month_start", "tabela", "versao"],
        "sum(n) AS n_listed",
        f"sum(IF({is_valid}, n, 0)) AS n_valid",
        f"sum(IF({is_valid} AND {is_in_rollout('month_start')}, n, 0)) AS n_in_rollout",
    )
