"""Test that retrieval matches brute-force scoring and that leaks are detected at any position.

The benchmark items are synthetic and are deliberately inserted into the documents.
"""

from collections import Counter
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from codeledger.frames import local_frame
from codeledger.llm.arrays import Ragged
from codeledger.llm.bm25 import K1, B, build_bm25_index
from codeledger.llm.decontamination import (
    PASSAGE_STRIDE,
    to_continuation_tasks,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.compare import assert_rows

ITEMS = [
    (n, generate_text(f"question {n}", 10 + n), generate_text(f"answer {n}", 8 + n))
    for n in range(40)
]
EDGE_CASE_ITEMS = [
    (50, None, None),
    (51, "", "?"),
    (52, "of the", None),
    (None, generate_text("alone", 9), None),
]


def make_items_df(spark, rows=(*ITEMS, *EDGE_CASE_ITEMS, ITEMS[1])):
    return local_frame(
        spark, rows, {"item_id": "int", "question": "string", "answer": "string"}
    )


def find_leaked_ids(spark, texts: list[str], **options) -> list[list[int]]:
    leaks = find_leaks(
        documents(spark, enumerate(texts)), make_items_df(spark), **options
    )
    return [
        ids
        for _, ids in sorted(leaks.select("document.doc_id", "leaks.item_id").collect())
    ]


def embed_passage(passage: str, n_before: int = 50) -> str:
    return (
        f"{generate_text('before', n_before)} {passage} {generate_text('after', 200)}"
    )


@pytest.mark.parametrize("block_postings", [1, 4, 64])
def test_wand_retrieval_matches_brute_force_scoring(block_postings):
    rng = Random(block_postings)

    def sample_terms(n: int) -> list[int]:
        return [int(rng.paretovariate(0.35)) % 200 for _ in range(n)]

    items = [sample_terms(rng.randint(0, 30)) for _ in range(300)]
    index = build_bm25_index(Ragged.from_arrow(pa.array(items)), 9, block_postings)
    doc_freq = Counter(term for item in items for term in set(item))
    mean_length = sum(map(len, items)) / 300

    def bm25(query: list[int], item: list[int]) -> float:
        length_norm = K1 * (1 - B + B * len(item) / mean_length)
        return sum(
            log(1 + (300 - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            * tf
            * (K1 + 1)
            / (tf + length_norm)
            for t, tf in Counter(item).items()
            if t in query
        )

    thresholds = [
        min(bm25(item[i : i + 9], item) for i in range(max(len(item) - 8, 1)))
        for item in items
    ]
    n_matches = 0
    for query in (sample_terms(rng.randint(0, 40)) for _ in range(60)):
        scores = {n: bm25(query, item) for n, item in enumerate(items) if item}
        expected = {
            n: score for n, score in scores.items() if score >= thresholds[n] - 1e-9
        }
        actual = dict(index.search(np.flatnonzero(np.isin(index.terms, query))))
        assert actual == pytest.approx(expected)
        n_matches += len(actual)
    assert 100 < n_matches < 9_000


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 6_000])
def test_detects_copies_and_quotes_but_not_chance_overlaps(spark, max_index_bytes):
    def get_item_words(n: int) -> list[str]:
        return " ".join(ITEMS[n][1:]).split()

    reworded = [
        "other" if n % 7 == 6 else word for n, word in enumerate(get_item_words(20))
    ]
    cases = {
        " ".join(get_item_words(1)): [1],
        embed_passage(
            "“" + "\n".join(get_item_words(2)).upper().replace(",", " ;") + "”"
        ): [2],
        embed_passage(" ".join(get_item_words(3) + get_item_words(30)), 50_000): [
            3,
            30,
        ],
        embed_passage(" ".join(reworded)): [20],
        embed_passage(" ".join(get_item_words(39)[5:18])): [39],
        embed_passage(generate_text("alone", 9)): [None],
        embed_passage(" ".join(get_item_words(39)[5:17])): [],
        embed_passage(ITEMS[0][1]): [],
        embed_passage(" ".join(sorted(get_item_words(25)))): [],
        embed_passage("of the"): [],
    }
    assert find_leaked_ids(spark, list(cases), max_index_bytes=max_index_bytes) == list(
        cases.values()
    )


def test_detects_leaks_across_passage_boundaries(spark):
    texts = [
        embed_passage(generate_text("alone", 9), n)
        for n in range(PASSAGE_STRIDE - 12, PASSAGE_STRIDE + 4)
    ]
    assert find_leaked_ids(spark, texts) == [[None]] * 16


def test_reports_question_and_answer_overlap_ratios(spark):
    _, question, answer = ITEMS[12]
    docs = documents(
        spark, [(1, embed_passage(" ".join([question, *answer.split()[:5]])))]
    )
    (leak,) = find_leaks(docs, make_items_df(spark)).first().leaks
    assert (leak.item_id, leak.question_overlap, leak.answer_overlap) == (12, 1, 0.25)


def test_detects_leaks_in_text_with_invalid_utf8(spark):
    docs = documents(spark, [(1, " ".join(ITEMS[4][1:]))])
    # Deliberately prepend an invalid UTF-8 byte.
    malformed_docs = docs.selectExpr("doc_id", "string(X'FF20') || text AS text")
    assert_rows(
        find_leaks(malformed_docs, make_items_df(spark)).selectExpr("leaks[0].item_id"),
        [(4,)],
    )


def test_to_continuation_tasks_splits_text_at_midpoint(spark):
    rows = [(1, "a b\nc d e"), (2, ""), (3, None)]
    items = to_continuation_tasks(
        local_frame(spark, rows, {"item_id": "int", "text": "string"})
    )
    assert_rows(items, [(1, "a b c", "d e"), (2, "", ""), (3, None, None)])


def test_drops_only_contaminated_rows(spark):
    contaminated_rows = [(None, " ".join(ITEMS[4][1:]))] * 2
    docs = documents(spark, edge_case_rows() + contaminated_rows)
    clean_docs = documents(spark, edge_case_rows())
    actual = drop_contaminated(docs, make_items_df(spark))
    assert actual.columns == docs.columns
    assert_rows(actual, clean_docs.collect())
    assert_rows(drop_contaminated(docs, make_items_df(spark, [])), docs.collect())
    assert drop_contaminated(documents(spark, []), make_items_df(spark)).collect() == []
