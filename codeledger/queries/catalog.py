"""Catalog queries over the stored releases: listings, lookups and point-in-time snapshots."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import union_all
from codeledger.functions.dates import date_literal, is_valid_on
from codeledger.model import CODE_KEY_COLUMNS, DEVICES, KEY_COLUMNS, TERMS
from codeledger.operators import catalog
from codeledger.operators.releases import ReleaseCalendar, Releases
from codeledger.plans import serving
from codeledger.sources.inputs import read_stored, read_table

EXAMPLE_CODES = (
    ("22", "15000000"),
    ("19", "55000003"),
    ("19", "55000004"),
    ("20", "00000003"),
    ("20", "00000004"),
)

_VALIDITY_COLUMNS = ["inicio_vigencia", "fim_vigencia"]
_DETAIL_COLUMNS = [
    "medicamento.apresentacao",
    "medicamento.laboratorio",
    "opme.modelo",
    "opme.fabricante",
]


def volume_per_terminology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored terms in each code list, ranked largest first."""
    return serving.volumes(spark, data_dir)


def drug_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join terms with their drug attributes. The stored tables stay registered as SQL views."""
    return catalog.join_drugs_with_terms(serving.open_for_sql(spark, data_dir))


def device_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join terms with their device attributes, keeping both row hashes."""
    devices = read_table(spark, data_dir, "stored_devices")
    return catalog.join_extension(_terms(spark, data_dir), devices).selectExpr(
        *KEY_COLUMNS,
        "termo",
        *_VALIDITY_COLUMNS,
        *DEVICES.content_columns,
        "row_hash AS term_hash",
        "extension_hash AS device_hash",
    )


def drug_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` drugs in key order, with their terms."""
    return catalog.get_first_n_by_key(
        serving.drugs(spark, data_dir).drop("registro_anvisa"), count
    )


def open_procedures(
    spark: SparkSession, data_dir: str, tabela: str = "22"
) -> DataFrame:
    """Return procedures with no validity end date, across all releases."""
    return serving.open_codes(spark, data_dir, tabela).selectExpr(
        "versao", "codigo", "termo"
    )


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every billed code in the latest release, with its drug or device details."""
    stored = read_stored(spark, data_dir)
    claim_lines = read_table(spark, data_dir, "claim_lines")
    code_details = catalog.look_up(
        claim_lines, stored, Releases.of(stored[TERMS]).latest
    )
    return code_details.selectExpr(
        *CODE_KEY_COLUMNS, "found", "termo", *_VALIDITY_COLUMNS, *_DETAIL_COLUMNS
    )


def lookup_one_code(
    spark: SparkSession, data_dir: str, codes: Iterable[tuple[str, str]] = EXAMPLE_CODES
) -> DataFrame:
    """Run a point lookup for each code across all releases, with drug or device details."""
    return union_all(serving.look_up_code(spark, data_dir, *code) for code in codes)


def current_terms(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2026, 1, 15)
) -> DataFrame:
    """Return the billable codes: those in the latest release that are valid on ``as_of_date``."""
    return catalog.get_current_terms(_terms(spark, data_dir), as_of_date).drop(
        "row_hash"
    )


def terms_valid_on_date(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 6, 30)
) -> DataFrame:
    """Return the terms in each release that are valid on ``as_of_date``."""
    return catalog.filter_valid_on(_terms(spark, data_dir), as_of_date).selectExpr(
        *KEY_COLUMNS, "termo", *_VALIDITY_COLUMNS
    )


def catalog_as_published(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 3, 15)
) -> DataFrame:
    """Return the full catalog, with extensions, from the release in effect on ``as_of_date``."""
    stored = read_stored(spark, data_dir)
    snapshot = catalog.build_release_catalog(
        stored, ReleaseCalendar.of(stored[TERMS]).in_force_on(as_of_date)
    )
    is_valid_expr = f"{is_valid_on(date_literal(as_of_date))} AS is_valid"
    return snapshot.selectExpr(
        *KEY_COLUMNS, "termo", is_valid_expr, *_DETAIL_COLUMNS, "opme.classe_risco"
    )


def valid_codes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published, valid and in-rollout codes per list and month."""
    return catalog.count_valid_codes_by_month(_terms(spark, data_dir))


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_terms")
