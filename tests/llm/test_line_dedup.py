"""Tests that winnowing-based line deduplication matches a brute-force scan of every run."""

from itertools import product
from random import Random

import pytest

from codeledger.llm import line_dedup
from codeledger.llm.line_dedup import remove_repeated_runs
from tests.llm.corpora import documents, edge_case_rows, generate_text, split_words
from tests.support.compare import assert_rows

COLUMNS = ["doc_id", "text", "n_lines_removed"]


def brute_force(rows: list[tuple], min_run: int, min_words: int) -> list[tuple]:
    first_end_by_run, results = {}, []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank = [(n, line.strip()) for n, line in enumerate(lines) if line.strip()]
        for start, length in product(range(len(non_blank)), range(1, min_run + 1)):
            indices, run = zip(*non_blank[start : start + length])
            if len(run) < min_run and len(split_words(" ".join(run))) < min_words:
                continue
            if first_end_by_run.setdefault(run, (doc_id, indices[-1])) < (
                doc_id,
                indices[0],
            ):
                removed_indices.update(range(indices[0], indices[-1] + 1))
        retained_lines = (
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return results


@pytest.mark.parametrize(
    ("min_run", "gram_lines", "min_words"),
    [
        (1, 1, 50),
        (3, 2, 50),
        (3, 3, 50),
        (4, 1, 50),
        (7, 2, 50),
        (2, 2, 2),
        (3, 2, 3),
        (7, 2, 8),
    ],
)
def test_removed_lines_match_brute_force(
    spark, no_broadcast, min_run, gram_lines, min_words
):
    rng = Random(min_run)
    short_lines = ["a", "b", " b\r", "c", "d\f", "E", "e", "", "\t"]
    numbered_lines = [f"line {n}" for n in range(200)]

    def sample_lines() -> list[str]:
        start, n = rng.randrange(200), rng.randrange(14)
        return rng.choice(
            [
                numbered_lines[start : start + n],
                rng.choices(short_lines, k=n),
                ["same"] * n,
            ]
        )

    rows = [
        (n * 29 % 101, "\n".join(sample_lines() + sample_lines() + sample_lines()))
        for n in range(101)
    ]
    result_df = remove_repeated_runs(
        documents(spark, rows), min_run, gram_lines, min_words
    )
    assert_rows(result_df.select(COLUMNS), brute_force(rows, min_run, min_words))


def test_keeps_first_occurrence_and_short_repeats(spark):
    original = "intro\na\nb\nc\nd"
    rows = [
        (None, "b\nc\nd"),
        (2, "x\n\na\n\n b\nc\nd\ny"),
        (1, original),
        (1, original),
        (3, "a\nb\nz"),
    ]
    expected = [
        (None, "", 3),
        (2, "x\n\ny", 5),
        (1, original, 0),
        (1, original, 0),
        (3, "a\nb\nz", 0),
    ]
    assert_rows(remove_repeated_runs(documents(spark, rows)).select(COLUMNS), expected)


def test_removes_short_runs_that_reach_min_words(spark):
    words_50 = generate_text("fifty", 50)
    words_49 = generate_text("one short", 49)
    original = f"{words_50}\nbetween\n{words_49}\nmore"
    rows = [
        (1, original),
        (2, f"a\n{words_50}\nb"),
        (3, words_50),
        (4, f"c\n{words_49}\nmore"),
    ]
    expected = [
        (1, original, 0),
        (2, "a\nb", 1),
        (3, "", 1),
        (4, "c", 2),
        (5, words_49, 0),
    ]
    result_df = remove_repeated_runs(documents(spark, [*rows, (5, words_49)]))
    assert_rows(result_df.select(COLUMNS), expected)


def test_deduplicates_within_very_long_document(spark):
    lines = [f"line {n}" for n in range(30_000)]
    result_df = remove_repeated_runs(
        documents(spark, [(1, "\n".join([*lines, *lines, "end"]))])
    )
    assert_rows(result_df.select(COLUMNS), [(1, "\n".join([*lines, "end"]), 30_000)])


def test_winnowing_has_expected_fingerprint_density(spark):
    docs = documents(spark, [(1, "\n".join(f"line {n}" for n in range(5_000)))])
    assert line_dedup._select_fingerprints(docs, 10, 2, 50).count() == pytest.approx(
        1_000, rel=0.1
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_repeats_pass_through(spark, rows):
    docs = documents(spark, rows)
    result_df = remove_repeated_runs(docs.selectExpr("*", "'old' AS n_lines_removed"))
    assert result_df.columns == [*docs.columns, "n_lines_removed"]
    assert_rows(result_df, [(*row, 0) for row in docs.collect()])
