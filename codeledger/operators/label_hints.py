"""Suggest field mappings for unknown column labels so they can be added as accepted labels.

Each field is profiled from the mapped columns of valid sheets, using label tokens, value patterns
and value tokens. An unknown column is scored by how well its features match each profile. Only
fields that are not yet mapped in the sheet can be proposed, so a "former code" column next to the
real code column stays unmapped.
"""

from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.functions.text import trimmed, word_set
from codeledger.operators.joins import join_lookup
from codeledger.operators.layouts import FIELD_MATCHES, UNKNOWN_LABELS, data_rows
from codeledger.sources.scratch import materialize

_COLUMN_KEY = ["tabela", "label"]
_FEATURE_KINDS = ("label", "shape", "word")


def propose_fields(
    rows: DataFrame, layouts: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Propose a ``target`` and ``field`` for each list and unknown label, or nulls if none fits.

    ``score`` is the best candidate's score, from 0 to 1, even when it is below ``min_score``.
    """
    columns = materialize(_find_candidate_columns(layouts), "columns")
    feature_counts = materialize(_count_features(rows, columns), "features")
    known_shares = _compute_feature_shares(
        feature_counts.filter("field IS NOT NULL"), ["field"]
    )
    field_profiles = known_shares.selectExpr(
        "field",
        "kind",
        "feature",
        "share / max(share) OVER (PARTITION BY kind, feature) AS fit",
    )
    unknown_shares = _compute_feature_shares(
        feature_counts.filter("field IS NULL"), _COLUMN_KEY
    )
    scores = summarize(
        join_lookup(unknown_shares, field_profiles, ["kind", "feature"]),
        [*_COLUMN_KEY, "field"],
        f"round(sum(share * fit) / {len(_FEATURE_KINDS)}, 4) AS score",
    )
    candidates = columns.selectExpr(
        "sheet_id", "tabela", "vacant", "explode(unknown) AS label"
    )
    candidates = candidates.selectExpr("sheet_id", *_COLUMN_KEY, "inline_outer(vacant)")
    best_matches = summarize(
        join_lookup(candidates, scores, [*_COLUMN_KEY, "field"], "left"),
        _COLUMN_KEY,
        "count(DISTINCT sheet_id) AS n_sheets",
        "max(struct(coalesce(score, 0) AS score, target, field)) AS best",
    )
    return best_matches.selectExpr(
        *_COLUMN_KEY,
        "n_sheets",
        *(
            f"IF(best.score >= {min_score!r}, best.{c}, NULL) AS {c}"
            for c in ("target", "field")
        ),
        "best.score",
    )


def _find_candidate_columns(layouts: DataFrame) -> DataFrame:
    """Return each sheet's unknown labels, unmapped fields and columns to profile."""
    matched = layouts.filter("labels IS NOT NULL").selectExpr(
        "*", f"{FIELD_MATCHES} AS fields"
    )
    mapped_field = "get(filter(fields, f -> array_contains(f.matches, label)), 0).field"
    column_structs = (
        f"transform(labels, (label, at) -> struct(at, label, {mapped_field} AS field))"
    )
    return matched.selectExpr(
        "sheet_id",
        "header_row_idx",
        "tabela",
        f"{UNKNOWN_LABELS} AS unknown",
        "filter(fields, f -> size(f.matches) = 0) AS vacant",
        f"filter({column_structs}, c -> c.field IS NULL OR size(faults) = 0) AS columns",
    )


def _count_features(rows: DataFrame, columns: DataFrame) -> DataFrame:
    group_keys = [*_COLUMN_KEY, "field"]
    cells = data_rows(rows, columns, "tabela", "columns").selectExpr(
        "*", "inline(columns)"
    )
    value_counts = summarize(
        cells,
        [*group_keys, f"coalesce({trimmed('get(cells, at)')}, '') AS value"],
        "count(*) AS n",
    )
    value_pattern = r"regexp_replace(regexp_replace(value, r'\p{L}[\p{L}\p{M} ]*', 'a'), '[0-9]', '9')"
    features_by_kind = (
        f"map('shape', array({value_pattern}), 'word', {word_set('value')})"
    )
    value_features = value_counts.selectExpr(
        *group_keys, "n", f"explode({features_by_kind}) AS (kind, all)"
    )
    label_features = columns.selectExpr("tabela", "inline(columns)").selectExpr(
        *group_keys, "1 AS n", "'label' AS kind", f"{word_set('label')} AS all"
    )
    features = value_features.union(label_features).selectExpr(
        *group_keys, "n", "kind", "explode(all) AS text"
    )
    return summarize(
        features, [*group_keys, "kind", "xxhash64(text) AS feature"], "sum(n) AS n"
    )


def _compute_feature_shares(counts: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute each feature's relative frequency within its group and feature kind."""
    feature_totals = summarize(counts, [*group_keys, "kind", "feature"], "sum(n) AS n")
    kind_totals = summarize(counts, [*group_keys, "kind"], "sum(n) AS total")
    return join_lookup(feature_totals, kind_totals, [*group_keys, "kind"]).selectExpr(
        *group_keys, "kind", "feature", "n / total AS share"
    )
