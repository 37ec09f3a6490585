"""Detect registration conflicts and group device manufacturers by shared registration numbers."""

from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.functions.text import is_digits, trimmed
from codeledger.operators.components import connected_components, build_shared_key_edges
from codeledger.operators.joins import join_lookup
from codeledger.sources.scratch import materialize

MAKER = f"nullif({trimmed('fabricante')}, '')"
# Treat non-numeric placeholders such as "ISENTO" or "N/A" as null.
REGISTRATION = (
    f"IF({is_digits(trimmed('registro_anvisa'))}, {trimmed('registro_anvisa')}, NULL)"
)


def find_registration_conflicts(devices: DataFrame) -> DataFrame:
    """Find registrations with multiple manufacturers or risk classes within a release."""
    variants = summarize(
        devices,
        [
            "versao",
            f"{REGISTRATION} AS registration",
            f"{MAKER} AS maker",
            f"nullif({trimmed('classe_risco')}, '') AS risk_class",
        ],
        "count(*) AS n_codes",
    )
    counts = summarize(
        variants.filter("registration IS NOT NULL"),
        ["versao", "registration"],
        "sum(n_codes) AS n_codes",
        "count(DISTINCT maker) AS n_makers",
        "count(DISTINCT risk_class) AS n_risk_classes",
    )
    return counts.filter("n_makers > 1 OR n_risk_classes > 1")


def maker_groups(devices: DataFrame) -> DataFrame:
    """Assign each manufacturer to a group, linked transitively by shared registrations.

    A group represents one company with several spellings, or companies that transferred products
    to each other. It is named after its lexicographically smallest manufacturer.
    """
    maker_registrations = (
        devices.selectExpr(f"{MAKER} AS node", f"{REGISTRATION} AS key")
        .filter("node IS NOT NULL")
        .distinct()
    )
    maker_registrations = materialize(maker_registrations, "holdings")
    components = connected_components(
        build_shared_key_edges(maker_registrations.filter("key IS NOT NULL"))
    )
    makers = (
        maker_registrations.select("node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS maker", "coalesce(component, node) AS component")
    )
    groups = summarize(
        components, ["component"], "min(node) AS least_maker", "count(*) AS n_makers"
    )
    return join_lookup(makers, groups, ["component"], "left").selectExpr(
        "maker",
        "coalesce(least_maker, maker) AS group_name",
        "coalesce(n_makers, 1) AS group_size",
    )
