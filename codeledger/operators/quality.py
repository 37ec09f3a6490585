"""Profiling and data quality checks for loaded data. They report issues but never block a load."""

from pyspark.sql import DataFrame

from codeledger.frames import union_by_target, summarize
from codeledger.functions.fingerprint import fingerprint
from codeledger.functions.text import normalize_code, is_blank, is_digits, trimmed
from codeledger.model import (
    KEY_COLUMNS,
    SLICE_COLUMNS,
    TERMS,
    Field,
    TargetFrames,
    Target,
)
from codeledger.operators.joins import join_lookup

# 2^14 registers: each HyperLogLog sketch uses at most 16 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def find_hash_mismatches(df: DataFrame, target: Target) -> DataFrame:
    """Return rows whose ``row_hash`` differs from the ``expected_hash`` of their content."""
    hashes = df.selectExpr(
        *KEY_COLUMNS, "row_hash", f"{fingerprint(target)} AS expected_hash"
    )
    return hashes.filter("row_hash IS DISTINCT FROM expected_hash")


def lookalike_codes(terms: DataFrame) -> DataFrame:
    """Find codes in the same release and list that differ only in zero padding or punctuation.

    Keys are compared exactly, so ``01``, ``1`` and ``1 `` are loaded as three distinct codes.
    """
    group_keys = ["bare_codigo", "tabela", "versao"]
    codes = terms.selectExpr(
        *KEY_COLUMNS, "termo", f"{normalize_code('codigo')} AS bare_codigo"
    )
    variant_counts = summarize(codes, group_keys, "count(*) AS n_variants").filter(
        "n_variants > 1"
    )
    return join_lookup(codes, variant_counts, group_keys, reduced=True).selectExpr(
        *codes.columns, "n_variants"
    )


def _build_violation_predicates(field: Field) -> dict[str, str]:
    """Map each rule kind that applies to ``field`` to a SQL predicate matching its violations."""
    name = field.name
    if field.is_date:
        return {
            "required": f"{name} IS NULL",
            "not_before_start": f"{name} < inicio_vigencia",
        }
    return {
        "required": is_blank(name),
        "digits": f"NOT {is_digits(name)}",
        "trimmed": f"{trimmed(name)} != {name}",
        "max_length": f"length({name}) > max_chars",
    }


def find_rule_violations(terms: DataFrame, rules: DataFrame) -> DataFrame:
    """Validate core rows against ``rules`` and return one row per violation.

    ``rules`` has ``rule_id, tabela, field, kind, max_chars``; a null ``tabela`` means every list.
    Rules whose kind does not apply to their field are ignored.
    """
    when_clauses = " ".join(
        f"WHEN field = '{field.name}' AND kind = '{kind}' THEN {predicate}"
        for field in TERMS.fields
        for kind, predicate in _build_violation_predicates(field).items()
    )
    # Join each row only to the global rules and the rules for its own list.
    list_scope = "concat('list ', tabela)"
    global_scope = "'every list'"
    scoped_rules = rules.selectExpr(
        f"coalesce({list_scope}, {global_scope}) AS scope",
        "rule_id",
        "field",
        "kind",
        "max_chars",
    )
    scoped_terms = terms.selectExpr(
        "*", f"explode(array({list_scope}, {global_scope})) AS scope"
    )
    return (
        join_lookup(scoped_terms, scoped_rules, ["scope"])
        .filter(f"CASE {when_clauses} END")
        .selectExpr("rule_id", *KEY_COLUMNS, "field", "kind")
    )


def compute_fill_rates(tables: TargetFrames) -> DataFrame:
    """Compute the non-null rate and blank count per target, release, list and content column."""

    def profile_target(target: Target) -> DataFrame:
        count_structs = ", ".join(
            f"""struct('{field.name}' AS field, count(*) AS n_rows, count({field.name}) AS n_filled,
                {"0L" if field.is_date else f"count_if({trimmed(field.name)} = '')"} AS n_blank)"""
            for field in target.content
        )
        counts = summarize(
            tables[target], SLICE_COLUMNS, f"array({count_structs}) AS counts"
        )
        return counts.selectExpr(*SLICE_COLUMNS, "inline(counts)")

    return union_by_target(tables, profile_target).selectExpr(
        "*", "n_filled / n_rows AS fill_rate"
    )


def estimate_distinct_counts(tables: TargetFrames) -> DataFrame:
    """Estimate each column's distinct count, per release and across all releases.

    The tables are scanned once: overall estimates come from merging the per-release sketches.
    """

    def build_sketches(target: Target) -> DataFrame:
        # Hash values first because HLL sketches do not support dates and ignore empty strings.
        sketch_structs = ", ".join(
            f"""struct('{name}' AS field, hll_sketch_agg(
                nvl2({name}, xxhash64({name}), NULL), {SKETCH_PRECISION}) AS sketch)"""
            for name in target.columns
            if name not in SLICE_COLUMNS
        )
        sketches = summarize(
            tables[target],
            ["versao"],
            "count(*) AS n_rows",
            f"array({sketch_structs}) AS sketches",
        )
        return sketches.selectExpr("versao AS label", "n_rows", "inline(sketches)")

    scoped_sketches = union_by_target(tables, build_sketches).selectExpr(
        "*", "stack(2, 'release', label, 'all', '') AS (scope, versao)"
    )
    return summarize(
        scoped_sketches,
        ["target", "scope", "versao", "field"],
        "sum(n_rows) AS n_rows",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_distinct",
    )
