"""Tests that source mixing meets word targets, fills blocks and interleaves sources evenly."""

from collections import Counter, defaultdict
from math import gcd

import pytest

from codeledger.frames import local_frame
from codeledger.llm.mixing import (
    assign_cyclic_weights,
    golden_ratio_stride,
    mix_sources,
    count_document_words,
)
from codeledger.llm.queries import standard_mix
from tests.llm.corpora import documents, edge_case_rows, generate_text, split_words
from tests.support.compare import assert_rows, assert_same_rows

SOURCES = ["hot", "hot", "hot", "Zed", "", "é", "small", None, "b"]
BLOCK = 50


def make_corpus() -> list[tuple]:
    sizes = [
        n * 7 % 190 // (10 if SOURCES[n % 9] == "small" else 1) for n in range(450)
    ]
    rows = [(n, generate_text(n, size), SOURCES[n % 9]) for n, size in enumerate(sizes)]
    return [*rows, *((*row, "odd") for row in edge_case_rows()), (500, " ", "blank")]


def reference_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def mix_with_small_blocks(docs):
    word_counts_df = count_document_words(docs)
    return mix_sources(
        word_counts_df, assign_cyclic_weights(word_counts_df, (5, 2, 1)), 1.5, 2, BLOCK
    )


@pytest.fixture(scope="module")
def mix(spark):
    return mix_with_small_blocks(documents(spark, make_corpus()))


def test_each_source_meets_its_word_target(mix):
    usage = mix.usage().collect()
    targets = reference_targets(make_corpus())
    assert_same_rows(
        [(row.doc_id, row.size, row.source) for row in usage],
        [
            (doc_id, len(split_words(text)), source)
            for doc_id, text, source in make_corpus()
        ],
    )
    assert all(row.target == pytest.approx(targets[row.source]) for row in usage)
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )


def test_slots_are_full_and_every_prefix_preserves_source_proportions(mix):
    slots = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "slot_offset").collect():
        assert piece.slot_offset == sum(p.n_words for p in slots[piece.slot])
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(len(slots)))
    slot_sources = [pieces[0].doc_key.source for pieces in slots.values()]
    assert all(
        p.doc_key.source == slot_sources[n]
        for n, pieces in slots.items()
        for p in pieces
    )
    partial_slot_sources = [
        slot_sources[n]
        for n, pieces in slots.items()
        if sum(p.n_words for p in pieces) != BLOCK
    ]
    assert len(partial_slot_sources) == len(set(partial_slot_sources))

    totals = Counter(slot_sources)
    running_counts = Counter()
    for n, source in enumerate(slot_sources, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - n * totals[s] / len(slot_sources)) < 5
            for s in totals
        )


def test_mix_is_independent_of_partitioning(spark, mix, no_broadcast):
    repartitioned_mix = mix_with_small_blocks(
        documents(spark, make_corpus()[::-1]).repartition(7)
    )
    assert_rows(repartitioned_mix.usage(), mix.usage().collect())


def test_documents_appear_once_per_sampled_epoch(spark, mix):
    docs = documents(spark, make_corpus())
    mixed_df = mix.documents(docs)
    usage = mix.usage().filter("taken > 0").collect()
    assert mixed_df.columns == docs.columns and mixed_df.subtract(docs).isEmpty()
    expected = [
        (row.doc_id,) for row in usage for _ in range(-(-row.taken // row.size))
    ]
    assert_rows(mixed_df.select("doc_id"), expected)


def test_unreachable_budget_samples_weighted_sources_for_max_epochs(spark):
    word_counts_df = count_document_words(
        documents(spark, [(1, "a b c", "x"), (2, "d e", "y"), (3, "f", "z")])
    )
    weight_rows = [("x", 0.1), ("y", 0.0), ("absent", 9.0)]
    weights_df = local_frame(
        spark, weight_rows, {"source": "string", "weight": "double"}
    )
    usage_df = mix_sources(word_counts_df, weights_df, budget=10, max_epochs=3).usage()
    assert_rows(usage_df.select("doc_id", "taken"), [(1, 9), (2, 0), (3, 0)])


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["empty", "wordless"])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    usage_df = standard_mix(documents(spark, rows)).usage()
    assert_rows(usage_df, [(1, 0, 0, 0.0, 0, None, None)] * len(rows))


def test_golden_ratio_stride_is_coprime_with_modulus():
    assert all(
        gcd(golden_ratio_stride(n), n) == 1 for n in [*range(1, 300), 30_030, 10**12]
    )
    assert golden_ratio_stride(6_765) == 4_181
