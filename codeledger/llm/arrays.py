"""NumPy helpers for tasks. Ragged rows are held as flat values plus a count for each row."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        counts = np.asarray(pc.list_value_length(lists), np.int64)
        return cls(np.asarray(pc.list_flatten(lists)), counts)

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            counts_to_offsets(self.counts).astype(np.int32), self.values
        )

    def starts(self) -> np.ndarray:
        return counts_to_offsets(self.counts)[:-1]

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def rows(self) -> list[np.ndarray]:
        bounds = counts_to_offsets(self.counts).tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def distinct(self) -> "Ragged":
        """Each row sorted and without repeats."""
        ordered = Ragged(self.values.copy(), self.counts)
        for row in ordered.rows():
            row.sort()
        owners = self.owners()
        firsts = run_starts(owners, ordered.values)
        counts = np.bincount(owners[firsts], minlength=len(self.counts))
        return Ragged(ordered.values[firsts], counts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each row starts, and where the last one ends."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges from each start over its count, one after another."""
    offsets = counts_to_offsets(counts)
    places = np.repeat(starts - offsets[:-1], counts)
    places += np.arange(offsets[-1])
    return places


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where any of the columns differs from the place before, and place 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def stable_argsort(small_numbers: np.ndarray) -> np.ndarray:
    """The stable order of numbers below 2**31. Sorting values is far faster than ``argsort``."""
    packed = small_numbers.astype(np.int64) << 32 | np.arange(len(small_numbers))
    packed.sort()
    return packed & 0xFFFFFFFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one, with the SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = values ^ values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hashes_to_buckets(hashes: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes evenly to 0 .. n - 1, keeping their order."""
    return (hashes >> 32).view(np.int64) * n >> 32
