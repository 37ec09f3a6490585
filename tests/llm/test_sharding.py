"""Tests that sharding matches best-fit-decreasing bin packing and co-locates identical texts."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codeledger.llm import bin_packing
from codeledger.llm.bin_packing import best_fit_decreasing, find_balanced_capacity
from codeledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.compare import assert_rows, assert_same_rows


def reference_bin_packing(sizes: list[int], capacity: int) -> list[int]:
    """Return each item's bin index, largest item first, using a brute-force best-fit scan."""
    free_space, bins = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [(free, n) for n, free in enumerate(free_space) if free >= size]
        bins.append(min(candidates)[1] if candidates else len(free_space))
        free_space += [capacity] * (not candidates)
        free_space[bins[-1]] -= size
    return bins


def packed(sizes: list[int], capacity: int, min_bins: int = 0) -> list[int]:
    placements = best_fit_decreasing(size_histogram(sizes), capacity, min_bins)
    return [placement.bin for placement in placements for _ in range(placement.n_items)]


def size_histogram(sizes: list[int]) -> list[tuple[int, int]]:
    return sorted(Counter(sizes).items(), reverse=True)


def compute_bin_loads(assignments) -> dict[int, int]:
    loads = Counter()
    for shard, size in assignments:
        loads[shard] += size
    return loads


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=120), st.integers(1, 60))
def test_bulk_packing_matches_per_item_reference(sizes, capacity):
    assert packed(sizes, capacity) == reference_bin_packing(sizes, capacity)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(1, 900)), st.integers(1, 9))
def test_balanced_capacity_uses_requested_bin_count(sizes, n_bins):
    bins = packed(sizes, find_balanced_capacity(size_histogram(sizes), n_bins), n_bins)
    assert set(bins) == set(range(min(n_bins, len(sizes))))


def test_open_bin_tree_stays_balanced():
    tree = None
    for free_space in range(4_096):
        tree = bin_packing._insert(tree, (free_space, 0))
    for free_space in range(0, 3_000):
        tree = bin_packing._remove(tree, (free_space, 0))
    assert tree.height <= 12 and bin_packing._ceiling(tree, (5, 0)) == (3_000, 0)


def make_corpus() -> list[tuple]:
    return [
        *((n, generate_text(n % 500, n % 500 % 90)) for n in range(700)),
        *edge_case_rows()[:-2],
    ]


def test_shards_are_balanced_with_contiguous_slots(spark, no_broadcast):
    rows = make_corpus()
    assignment_df = assign_shards(documents(spark, rows), n_shards=8)
    actual = assignment_df.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in actual],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded],
    )
    assert len({(row.text_crc32, row.shard) for row in actual}) == len(
        {text for _, text in encoded}
    )
    slots = defaultdict(list)
    loads = compute_bin_loads((row.shard, row.size) for row in actual)
    for row in actual:
        slots[row.shard].append(row.slot)
    assert sorted(loads) == list(range(8)) and max(loads.values()) < 1.005 * min(
        loads.values()
    )
    assert all(
        sorted(slot_ids) == list(range(len(slot_ids))) for slot_ids in slots.values()
    )
    assert_rows(
        assign_shards(documents(spark, rows[::-1]).repartition(5), n_shards=8), actual
    )


def test_fixed_capacity_matches_reference_packing(spark):
    text_counts = Counter(text or "" for _, text in make_corpus())
    sizes = sorted(
        ((len(text.encode()) + 1) * n for text, n in text_counts.items()), reverse=True
    )
    result_df = assign_shards(documents(spark, make_corpus()), capacity=1_000).select(
        "shard", "size"
    )
    assert compute_bin_loads(result_df.collect()) == compute_bin_loads(
        zip(reference_bin_packing(sizes, 1_000), sizes)
    )


def test_oversized_groups_get_dedicated_shards_and_others_stay_balanced(spark):
    rows = [
        *make_corpus(),
        *((1_000 + n, generate_text("hot", 80)) for n in range(400)),
        edge_case_rows()[-1],
    ]
    actual = assign_shards(documents(spark, rows), n_shards=8).collect()
    loads = compute_bin_loads((row.shard, row.size) for row in actual)
    assert sorted(Counter(row.shard for row in actual if row.shard < 2).values()) == [
        1,
        400,
    ]
    assert max(loads[n] for n in range(2, 8)) < 1.005 * min(
        loads[n] for n in range(2, 8)
    )


def test_written_shards_contain_all_rows(spark, tmp_path):
    docs = documents(spark, edge_case_rows())
    assignment_df = assign_shards(docs, n_shards=3)
    write_shards(docs, assignment_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select("document.*"), docs.collect())
    expected_assignments = assignment_df.select("doc_id", "shard", "slot").collect()
    assert_rows(
        written_df.select("document.doc_id", "shard", "slot"), expected_assignments
    )


def test_handles_empty_input_and_requires_shard_count_or_capacity(spark):
    assert assign_shards(documents(spark, []), n_shards=8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []))
