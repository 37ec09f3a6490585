"""Parity sketches of shingle sets: the executor-side logic of the similarity join.

A sketch XORs each shingle's hash into one of its segments. Shingles common to two sets cancel out,
so the number of differing segments is at most the size of the sets' symmetric difference.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from codeledger.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    run_starts,
    concat_ranges,
    hashes_to_buckets,
)
from codeledger.llm.words import hash_ngrams, hash_words

_SPARE_SEGMENTS = 8
_SINGLE_SHINGLE_BAND = 0


class Segments(NamedTuple):
    """Non-empty sketch segments. A matching sketch must share at least ``need`` keys."""

    row: np.ndarray
    band: np.ndarray
    need: np.ndarray
    key: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded to one shingle."""
    word_hashes = hash_words(texts)
    padding = np.where(
        word_hashes.counts > 0, np.maximum(shingle_words - word_hashes.counts, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(np.cumsum(word_hashes.counts), padding), 0
    )
    return hash_ngrams(
        Ragged(padded, word_hashes.counts + padding), shingle_words
    ).distinct()


def max_symmetric_difference(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum symmetric difference of two similar sets, given their combined size."""
    ratio = (1 - threshold) / (1 + threshold)
    return total_size * ratio.numerator // ratio.denominator


def sketch_segments(shingle_sets: Ragged, threshold: Fraction) -> Segments:
    """Sketch each set for every size band in which it could have a match.

    Band b covers sizes with bit length b, and a pair is compared in the band of its smaller set. A
    band's sketches have more segments than such a pair can have differences, so some must match.

    Empty segments are dropped because they would match between unrelated sets. If the shingles of
    both sets hash to just a few segments, empty segments may be all that they share. Such sets get
    an additional fallback sketch with one segment per shingle.
    """
    sizes = shingle_sets.counts
    min_match_size = -(-sizes * threshold.numerator // threshold.denominator)
    max_match_size = sizes * threshold.denominator // threshold.numerator
    own_band, min_band = (
        np.frexp(n)[1].astype(np.int64) for n in (sizes, min_match_size)
    )
    set_idx = shingle_sets.owners()
    needs_fallback = np.zeros(len(sizes), bool)
    band_segments = []
    for band_offset in range(int((own_band - min_band).max()) + 1):
        band = np.maximum(own_band - band_offset, 0)
        in_band = (band >= min_band) & (sizes > 0)
        rows = set_idx[in_band[set_idx]]
        shingles = shingle_sets.values[in_band[set_idx]]
        n_segments = (2.0**band * float(4 * (1 / threshold - 1) / 3)).astype(np.int64)
        segments = hashes_to_buckets(shingles, (n_segments + _SPARE_SEGMENTS)[rows])
        starts = run_starts(rows, segments)
        rows = rows[starts]
        segment_ids = (segments[starts] << 6 | band[rows]).view(np.uint64)
        keys = mix64(
            np.bitwise_xor.reduceat(shingles, starts) + segment_ids * GOLDEN_GAMMA
        )

        match_size_bound = (1 << band) - 1 if band_offset else max_match_size
        n_nonempty = np.bincount(rows, minlength=len(sizes))
        min_overlap = n_nonempty - max_symmetric_difference(
            sizes + match_size_bound, threshold
        )
        needs_fallback |= in_band & (min_overlap < 1)
        band_segments.append((rows, band[rows], np.maximum(min_overlap, 1)[rows], keys))
    rows = set_idx[needs_fallback[set_idx]]
    shingles = shingle_sets.values[needs_fallback[set_idx]]
    band_segments.append(
        (rows, np.full(len(rows), _SINGLE_SHINGLE_BAND), min_match_size[rows], shingles)
    )
    return Segments(*map(np.concatenate, zip(*band_segments)))


def find_similar_sets(
    shingle_sets: Ragged, is_left: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left set with its matches on the right, or among later sets if all are left.

    The Hamming distance between bit sketches prunes most pairs, and the rest are verified exactly.
    """
    sizes = shingle_sets.counts
    starts = shingle_sets.starts()
    sketches = _build_bit_sketches(shingle_sets)
    distinct_shingles, shingle_ids = np.unique(shingle_sets.values, return_inverse=True)
    last_seen_row = np.full(len(distinct_shingles), -1)
    right_rows = np.flatnonzero(~is_left)
    for row in np.flatnonzero(is_left).tolist():
        candidates = right_rows if len(right_rows) else np.arange(row + 1, len(sizes))
        max_diff = max_symmetric_difference(sizes[row] + sizes[candidates], threshold)
        within_bound = (
            np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
            <= max_diff
        )
        candidates = candidates[within_bound]
        max_diff = max_diff[within_bound]
        if not len(candidates):
            continue
        last_seen_row[shingle_ids[starts[row] : starts[row] + sizes[row]]] = row
        candidate_shingles = shingle_ids[
            concat_ranges(starts[candidates], sizes[candidates])
        ]
        is_common = Ragged(last_seen_row[candidate_shingles] == row, sizes[candidates])
        n_common = np.add.reduceat(is_common.values, is_common.starts(), dtype=np.int64)
        matches = candidates[sizes[row] + sizes[candidates] - 2 * n_common <= max_diff]
        if len(matches):
            yield row, matches


def _build_bit_sketches(shingle_sets: Ragged) -> np.ndarray:
    """Build one row of 64-bit words per set, in which each shingle flips one bit."""
    n_words = len(shingle_sets.values) // len(shingle_sets.counts) // 8 + 1
    sketches = np.zeros((len(shingle_sets.counts), n_words), np.uint64)
    word_idx = shingle_sets.owners() * n_words + hashes_to_buckets(
        shingle_sets.values, n_words
    )
    starts = run_starts(word_idx)
    sketches.flat[word_idx[starts]] = np.bitwise_xor.reduceat(
        1 << (shingle_sets.values & 63), starts
    )
    return sketches
