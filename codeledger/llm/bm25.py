"""A BM25 inverted index, searched by block-max WAND (Ding and Suel, 2011).

Each item has its own threshold. A posting stores its term's BM25 weight normalized by that
threshold, so a search returns every item whose normalized scores sum to at least 1.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from codeledger.llm.arrays import (
    Ragged,
    counts_to_offsets,
    run_lengths,
    run_starts,
    concat_ranges,
)

K1, B = 1.2, 0.75
POSTINGS_PER_BLOCK = 32
# Slightly under 1, so that floating-point summation order cannot drop an item at its threshold.
MIN_NORMALIZED_SCORE = 1 - 1e-9

_END_OF_POSTINGS = np.iinfo(np.int64).max


class Bm25Index(NamedTuple):
    terms: np.ndarray
    # Per term: the maximum normalized score, and the start offsets of its postings and blocks.
    term_max: np.ndarray
    posting_starts: np.ndarray
    block_starts: np.ndarray
    # Postings (item and normalized score), sorted by term and item.
    items: np.ndarray
    shares: np.ndarray
    # Per block of postings: the last item and the maximum normalized score.
    block_last: np.ndarray
    block_max: np.ndarray
    thresholds: np.ndarray

    def search(self, term_ids: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for items that reach their threshold, given distinct term IDs."""
        cursors = [_PostingsCursor(self, term_id) for term_id in term_ids]
        while True:
            cursors = sorted(
                (c for c in cursors if c.item != _END_OF_POSTINGS), key=lambda c: c.item
            )
            pivot = bisect_left(
                list(accumulate(c.max_share for c in cursors)), MIN_NORMALIZED_SCORE
            )
            if pivot == len(cursors):
                return
            pivot_item = cursors[pivot].item
            leading = [cursor for cursor in cursors if cursor.item <= pivot_item]
            upper_bounds, block_ends = zip(
                *(cursor.block_at(pivot_item) for cursor in leading)
            )
            if sum(upper_bounds) < MIN_NORMALIZED_SCORE:
                trailing_items = [cursor.item for cursor in cursors[len(leading) :]]
                target = min([*block_ends, *trailing_items])
            elif leading[0].item < pivot_item:
                target = pivot_item
            else:
                if (
                    norm_score := sum(cursor.share for cursor in leading)
                ) >= MIN_NORMALIZED_SCORE:
                    yield pivot_item, float(norm_score * self.thresholds[pivot_item])
                target = pivot_item + 1
            for cursor in leading:
                cursor.advance(target)


def build_bm25_index(
    items: Ragged, window_size: int, block_size: int = POSTINGS_PER_BLOCK
) -> Bm25Index:
    """Index items given as sequences of term hashes.

    An item's threshold is the minimum score over its windows of ``window_size`` consecutive terms,
    so a query containing such a window, or all of a shorter item, is guaranteed to retrieve it.
    """
    n_items = len(items.counts)
    terms, term_ids = np.unique(items.values, return_inverse=True)
    postings, posting_ids, term_freqs = np.unique(
        term_ids << 32 | items.owners(), return_inverse=True, return_counts=True
    )
    posting_items = postings & 0xFFFFFFFF
    term_starts = run_starts(postings >> 32)
    doc_freqs = run_lengths(term_starts, len(postings))
    idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = K1 * (1 - B + B * items.counts * n_items / max(len(items.values), 1))
    saturated_tf = term_freqs * (K1 + 1) / (term_freqs + length_norm[posting_items])
    weights = np.repeat(idf, doc_freqs) * saturated_tf

    item_postings = Ragged(posting_ids, items.counts).rows()
    thresholds = np.array(
        [_min_window_score(row, weights, window_size) for row in item_postings]
    )
    norm_scores = weights / thresholds[posting_items]
    n_blocks = -(-doc_freqs // block_size)
    block_offsets = (
        np.repeat(term_starts, n_blocks)
        + concat_ranges(0 * term_starts, n_blocks) * block_size
    )
    return Bm25Index(
        terms,
        np.maximum.reduceat(norm_scores, term_starts),
        counts_to_offsets(doc_freqs),
        counts_to_offsets(n_blocks),
        posting_items,
        norm_scores,
        np.maximum.reduceat(posting_items, block_offsets),
        np.maximum.reduceat(norm_scores, block_offsets),
        thresholds,
    )


def _min_window_score(
    postings: np.ndarray, weights: np.ndarray, window_size: int
) -> float:
    if not len(postings):
        return np.inf
    windows = np.sort(
        np.lib.stride_tricks.sliding_window_view(
            postings, min(window_size, len(postings))
        )
    )
    is_first_occurrence = np.diff(windows, prepend=-1) != 0
    return (weights[windows] * is_first_occurrence).sum(axis=1).min()


class _PostingsCursor:
    """A cursor over one term's postings list."""

    def __init__(self, index: Bm25Index, term_id: int):
        self._index = index
        self._place, self._end = index.posting_starts[term_id : term_id + 2].tolist()
        self._block, self._end_block = index.block_starts[
            term_id : term_id + 2
        ].tolist()
        self.max_share = float(index.term_max[term_id])
        self.item = int(index.items[self._place])

    @property
    def share(self) -> float:
        return self._index.shares[self._place]

    def block_at(self, item: int) -> tuple[float, int]:
        """Seek to the block for ``item``; return its max normalized score and its last item + 1."""
        self._block = bisect_left(
            self._index.block_last, item, self._block, self._end_block
        )
        if self._block == self._end_block:
            return 0.0, _END_OF_POSTINGS
        return (
            self._index.block_max[self._block],
            self._index.block_last[self._block] + 1,
        )

    def advance(self, item: int) -> None:
        self._place = bisect_left(self._index.items, item, self._place, self._end)
        self.item = (
            int(self._index.items[self._place])
            if self._place < self._end
            else _END_OF_POSTINGS
        )
