"""Tests that the similarity join matches a brute-force all-pairs comparison."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import pyarrow as pa
import pytest

from codeledger.llm import parity_join
from codeledger.llm.parity_join import (
    JoinOptions,
    drop_near_duplicates,
    similarity_join,
)
from codeledger.llm.parity_sketch import build_shingle_sets, sketch_segments
from tests.llm.corpora import (
    documents,
    edited,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def get_shingles(text: str | None, n: int = 5) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}


def is_similar(a: set, b: set, threshold: Fraction) -> bool:
    return bool(a and b) and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))


def brute_force(rows: list[tuple], threshold=Fraction(4, 5), n: int = 5) -> list[tuple]:
    shingle_sets = [get_shingles(text, n) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b], threshold):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip((row[0] for row in rows), map(len, shingle_sets), component_ids, n_links)
    )


def make_near_duplicates() -> list[str]:
    """Generate variants near the similarity threshold, with sizes straddling band boundaries."""
    texts = []
    for length in (1, 3, 5, 8, 9, 12, 19, 20, 36, 66, 70, 131, 262, 520):
        base = generate_text(length, length)
        texts += [base, base.upper(), f"{base} more", base.replace(" ", "\n\t")]
        texts += [
            edited(base, 1 + n * length // 200, f"{length} {n}") for n in range(9)
        ]
    chain_words = generate_text("chain", 400).split()
    return texts + [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]


@pytest.mark.parametrize(
    ("threshold", "n_words", "tile_texts"),
    [(Fraction(4, 5), 5, 256), (Fraction(4, 5), 5, 3), (Fraction(1, 3), 2, 8)],
)
def test_similarity_join_matches_brute_force(spark, threshold, n_words, tile_texts):
    rows = [
        *((n * 37 % 1009, text) for n, text in enumerate(make_near_duplicates())),
        *edge_case_rows(),
    ]
    result_df = similarity_join(
        documents(spark, rows), JoinOptions(threshold, n_words, tile_texts)
    )
    assert_rows(result_df.select(COLUMNS), brute_force(rows, threshold, n_words))


def test_similar_sets_meet_minimum_segment_overlap():
    """Use many tiny pairs exactly at the threshold, so some hash entirely to a single segment."""
    pairs = [
        (generate_text(n, 9 + n % 2 * 5).split(), 1 + n % 2) for n in range(20_000)
    ]
    texts = [
        " ".join(words[start:])
        for words, n_dropped in pairs
        for start in (0, n_dropped)
    ]
    segments = sketch_segments(build_shingle_sets(pa.array(texts), 5), Fraction(4, 5))
    keys = defaultdict(set)
    min_overlaps = defaultdict(lambda: 1)
    for row, band, min_overlap, key in zip(*(column.tolist() for column in segments)):
        keys[row, band].add(key)
        min_overlaps[row, band] = min_overlap
    assert 0 in segments.band
    for a in range(0, len(texts), 2):
        assert any(
            len(keys[a, band] & keys[a + 1, band])
            >= max(min_overlaps[a, band], min_overlaps[a + 1, band])
            for band in range(6)
        )


def test_counts_all_links_in_large_duplicate_groups(spark, no_broadcast):
    base = generate_text("hot", 150)
    texts = [base] * 300 + [edited(base, 1 + n % 5, n) for n in range(200)]
    rows = list(enumerate(texts + [generate_text(n, 150) for n in range(100)]))
    result_df = similarity_join(documents(spark, rows), JoinOptions(tile_texts=32))
    assert_rows(result_df.select(COLUMNS), brute_force(rows))


@pytest.fixture
def tile_pairs(monkeypatch):
    """Return a callable that counts the tile pairs verified so far."""
    spy = Mock(wraps=parity_join._verify)
    monkeypatch.setattr(parity_join, "_verify", spy)
    return lambda: sum(call.args[2].count() for call in spy.call_args_list)


def test_shared_passage_alone_generates_no_candidates(spark, tile_pairs):
    rows = [
        (n, f"{generate_text('common', 60)} {generate_text(n, 120)}")
        for n in range(400)
    ]
    assert similarity_join(documents(spark, rows)).filter("n_links > 0").isEmpty()
    assert tile_pairs() == 0


def test_components_are_unchanged_when_link_counting_is_disabled(spark):
    original = generate_text("first", 120)
    bases = [original, edited(original, 4, "second"), generate_text("third", 120)]
    texts = (
        [edited(bases[n % 3], 1 + n % 4, n) for n in range(420)]
        + bases
        + make_near_duplicates()
    )
    rows = list(enumerate(texts))
    result_df = similarity_join(
        documents(spark, rows), JoinOptions(tile_texts=16), count_links=False
    )
    assert_rows(
        result_df.select(COLUMNS), [(*row[:3], None) for row in brute_force(rows)]
    )


def test_deduplicating_large_near_duplicate_group_scales_linearly(spark, tile_pairs):
    docs = documents(
        spark, [(n, f"{generate_text('hot', 100)} page {n}") for n in range(3_200)]
    )
    assert_rows(
        drop_near_duplicates(docs, JoinOptions(tile_texts=16)).select("doc_id"), [(0,)]
    )
    assert tile_pairs() <= 2 * 3_200 / 16


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 200)
    rows = [
        (None, text),
        (7, f"{text} more"),
        (5, text),
        (5, text),
        (3, generate_text(2, 200)),
    ]
    docs = documents(spark, [*rows, (8, None), (9, None), (10, " ")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df, set(docs.filter("doc_id IN (5, 3, 8, 9, 10)").collect())
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
