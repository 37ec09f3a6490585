"""Assign codes to claim lines that were billed with only a description."""

from datetime import date

from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.functions.dates import date_literal
from codeledger.functions.text import is_blank, word_set
from codeledger.model import CODE_KEY_COLUMNS
from codeledger.operators.claims import deduplicate_lines
from codeledger.operators.joins import join_lookup
from codeledger.operators.similarity import TEXT_ID, find_nearest
from codeledger.sources.scratch import materialize, materialize_if_large

_TEXT_COLUMNS = ["scope", "text_id", "words"]


def match_uncoded(
    lines: DataFrame, terms: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Match each uncoded line to the term in its code list with the highest word similarity.

    ``terms`` must be a single snapshot. Lines with no match at or above ``threshold`` are dropped.
    """
    uncoded = lines.filter(
        "codigo IS NULL AND tabela IS NOT NULL AND item_text IS NOT NULL"
    )
    tokenized = _tokenize_lines(
        deduplicate_lines(uncoded, "tabela", "item_text"), scope="tabela"
    )
    examples = terms.selectExpr(
        "tabela AS scope", f"{word_set('termo')} AS words", "codigo AS answer"
    )
    matches = find_nearest(
        tokenized.selectExpr(*_TEXT_COLUMNS).distinct(), examples, threshold
    )
    return join_lookup(tokenized, matches, ["text_id"]).selectExpr(
        "line_id", "tabela", "answer AS codigo", "similarity"
    )


def suggest_codes(
    lines: DataFrame, terms: DataFrame, cutoff: date, threshold: float = 0.4
) -> DataFrame:
    """Suggest a code from the text alone for each line with text received on or after ``cutoff``.

    Uses nearest-neighbour search over published terms and descriptions billed before the cutoff,
    which capture staff abbreviations. The search uses Jaccard similarity on word sets and is exact
    for any text length; nothing is suggested below ``threshold``. Ties go to the most frequently
    billed code. ``is_correct`` is null unless the line is ``labelled``, meaning it was billed
    under a published code.
    """
    is_past = f"date(received_at) < {date_literal(cutoff)}"
    lines_with_text = deduplicate_lines(
        lines.filter(f"NOT {is_blank('item_text')}"),
        *CODE_KEY_COLUMNS,
        "item_text",
        f"{is_past} AS is_past",
    )
    lines_with_text = _tokenize_lines(lines_with_text, scope="''")
    train_lines = lines_with_text.filter("is_past")
    query_lines = lines_with_text.filter("NOT is_past")
    ranked_codes = materialize(_rank_codes_by_frequency(terms, train_lines), "codes")
    published = terms.selectExpr(*CODE_KEY_COLUMNS, "termo").distinct()
    token_sets = published.selectExpr(
        *CODE_KEY_COLUMNS, f"{word_set('termo')} AS words"
    ).union(train_lines.selectExpr(*CODE_KEY_COLUMNS, "words"))
    token_sets = materialize_if_large(token_sets.distinct(), "wordings")
    examples = join_lookup(token_sets, ranked_codes, CODE_KEY_COLUMNS).selectExpr(
        "'' AS scope", "words", "answer"
    )
    examples = materialize(examples, "examples")

    matches = find_nearest(
        query_lines.selectExpr(*_TEXT_COLUMNS).distinct(), examples, threshold
    )
    suggestions = matches.selectExpr("text_id", "answer AS suggested")
    line_suggestions = materialize_if_large(
        join_lookup(query_lines, suggestions, ["text_id"], "left"), "lines"
    )
    return join_lookup(
        line_suggestions, ranked_codes, CODE_KEY_COLUMNS, "left"
    ).selectExpr(
        "line_id",
        "answer IS NOT NULL AS labelled",
        "suggested.tabela AS suggested_tabela",
        "suggested.codigo AS suggested_codigo",
        "IF(answer IS NOT NULL, answer <=> suggested, NULL) AS is_correct",
    )


def compute_suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled lines and the suggestion accuracy on them."""
    return suggestions.filter("labelled").selectExpr(
        "count(*) AS n_labelled", "avg(int(is_correct)) AS accuracy"
    )


def _rank_codes_by_frequency(terms: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each published code with an ``answer`` struct that sorts by descending billing count."""
    code_counts = summarize(lines, CODE_KEY_COLUMNS, "count(*) AS n_billed")
    answer_sql = "struct(-coalesce(n_billed, 0) AS rarity, tabela, codigo) AS answer"
    return (
        terms.selectExpr(*CODE_KEY_COLUMNS)
        .distinct()
        .join(code_counts, CODE_KEY_COLUMNS, "left")
        .selectExpr(*CODE_KEY_COLUMNS, answer_sql)
    )


def _tokenize_lines(lines: DataFrame, scope: str) -> DataFrame:
    """Replace ``item_text`` with ``_TEXT_COLUMNS`` and materialize the result for reuse."""
    tokenized = lines.selectExpr(
        "* EXCEPT (item_text)", f"{scope} AS scope", f"{word_set('item_text')} AS words"
    )
    return materialize(tokenized.selectExpr("*", f"{TEXT_ID} AS text_id"), "texts")
