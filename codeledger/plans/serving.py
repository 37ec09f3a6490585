"""Common queries that run directly against the stored tables.

A ``location`` is either a store root or a folder of tables such as ``stored_terms.parquet``. In a
store, queries for a single list, code or release read only the relevant partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from codeledger.functions.text import literal
from codeledger.model import TargetFrames
from codeledger.operators import catalog
from codeledger.operators.diffs import diff_releases
from codeledger.operators.releases import Releases, filter_by_release
from codeledger.sources.inputs import is_store, read_stored, read_table
from codeledger.sources.tables import Store


def open_for_sql(spark: SparkSession, location: str) -> TargetFrames:
    """Register the views ``termo``, ``medicamento`` and ``opme``, and return their DataFrames."""
    stored = read_stored(spark, location)
    catalog.register_views(stored)
    return stored


def volumes(spark: SparkSession, location: str) -> DataFrame:
    return catalog.rank_lists_by_size(read_table(spark, location, "stored_terms"))


def drugs(spark: SparkSession, location: str) -> DataFrame:
    return catalog.join_drugs_with_terms(read_stored(spark, location))


def open_codes(spark: SparkSession, location: str, tabela: str) -> DataFrame:
    return catalog.filter_open_ended(
        read_table(spark, location, "stored_terms"), tabela
    )


def look_up_code(
    spark: SparkSession,
    location: str,
    tabela: str,
    codigo: str,
    versao: str | None = None,
) -> DataFrame:
    """Return a code with its drug or device details, from one release or all that contain it."""
    if is_store(spark, location):
        release_filter = None if versao is None else [versao]
        stored = Store(spark, location).read_code(tabela, codigo, release_filter)
    else:
        stored = read_stored(spark, location)
    code_details = catalog.describe_code(stored, tabela, codigo)
    return code_details if versao is None else filter_by_release(code_details, versao)


def latest_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return codes added, removed or changed in the latest release, tagged with its ``versao``."""
    terms = read_table(spark, location, "stored_terms")
    old_release, new_release = Releases.of(terms).last_step
    return diff_releases(terms, old_release, new_release, "termo").selectExpr(
        f"{literal(new_release)} AS versao", "*"
    )
