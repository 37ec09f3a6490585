"""Detect renumbered codes, where a term is removed under one code and added under another."""

from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.functions.text import trimmed
from codeledger.model import CODE_KEY_COLUMNS, KEY_COLUMNS
from codeledger.operators.diffs import (
    ABSENT_IN_NEXT_RELEASE,
    ABSENT_IN_PRIOR_RELEASE,
    add_lag_lead_columns,
)
from codeledger.operators.releases import Releases, filter_by_release
from codeledger.sources.scratch import materialize


def find_recodings(terms: DataFrame, releases: Releases) -> DataFrame:
    """Find wordings with exactly one removed and one added code in the same list and release."""
    with_lag_lead = add_lag_lead_columns(
        terms.selectExpr(*KEY_COLUMNS, f"{trimmed('termo')} AS wording"), releases
    )
    code_changes = with_lag_lead.filter("wording != ''").selectExpr(
        "tabela",
        "wording",
        f"""stack(2,
            IF({ABSENT_IN_PRIOR_RELEASE}, release_no, NULL), NULL, codigo,
            IF({ABSENT_IN_NEXT_RELEASE}, release_no + 1, NULL), codigo, NULL) AS (step, removed, added)""",
    )
    by_wording = summarize(
        code_changes.filter(f"step BETWEEN 2 AND {len(releases)}"),
        [f"{releases.label_of('step')} AS versao", "tabela", "wording"],
        "count(removed) = 1 AND count(added) = 1 AS is_clear",
        "min(removed) AS old_codigo",
        "min(added) AS new_codigo",
    )
    return by_wording.filter("is_clear").selectExpr(
        "versao", "tabela", "old_codigo", "new_codigo", "wording"
    )


def build_crosswalk(terms: DataFrame, releases: Releases) -> DataFrame:
    """Map each renumbered code to the final code in its chain of recodings.

    Chains are resolved by pointer doubling: each iteration extends a path with the one starting at
    its endpoint. Edges only point forward in time, so log2(releases) iterations are enough.
    """
    paths = materialize(
        _build_single_hop_paths(find_recodings(terms, releases)), "paths"
    )
    while not paths.filter("next_versao IS NOT NULL").isEmpty():
        paths = materialize(_double_paths(paths), "paths")
    current_codes = filter_by_release(terms, releases.latest).selectExpr(
        "tabela", "codigo AS final_codigo", "true AS still_listed"
    )
    return (
        paths.filter("is_first")
        .join(current_codes, ["tabela", "final_codigo"], "left")
        .selectExpr(
            *CODE_KEY_COLUMNS, "final_codigo", "hops", "last_versao", "still_listed"
        )
        .fillna({"still_listed": False})
    )


def _build_single_hop_paths(recodings: DataFrame) -> DataFrame:
    """Build a one-hop path per recoding, with the release in which its new code is next recoded."""
    is_first_expr = (
        "versao = min(versao) OVER (PARTITION BY tabela, old_codigo) AS is_first"
    )
    endpoints = recodings.selectExpr("*", is_first_expr).selectExpr(
        "*", "stack(2, old_codigo, true, new_codigo, false) AS (visited, leaves)"
    )
    next_release_expr = """min(IF(leaves, versao, NULL))
        OVER (PARTITION BY tabela, visited ORDER BY versao DESC) AS next_versao"""
    return (
        endpoints.selectExpr("*", next_release_expr)
        .filter("NOT leaves")
        .selectExpr(
            "versao",
            "tabela",
            "old_codigo AS codigo",
            "is_first",
            "new_codigo AS final_codigo",
            "1 AS hops",
            "versao AS last_versao",
            "next_versao",
        )
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.selectExpr(
        "versao AS next_versao",
        "tabela",
        "codigo AS final_codigo",
        "struct(final_codigo, hops, last_versao, next_versao) AS rest",
    )
    return paths.join(
        next_paths, ["next_versao", "tabela", "final_codigo"], "left"
    ).selectExpr(
        *KEY_COLUMNS,
        "is_first",
        "coalesce(rest.final_codigo, final_codigo) AS final_codigo",
        "hops + coalesce(rest.hops, 0) AS hops",
        "coalesce(rest.last_versao, last_versao) AS last_versao",
        "rest.next_versao AS next_versao",
    )
