"""Compact integer sequences that support vectorized, in-place reads."""

from collections.abc import Mapping
from functools import cached_property

import numpy as np

Arrays = Mapping[str, np.ndarray]

_HEADER_WORDS = 2
_PACK_BATCH_SIZE = 1 << 16


def pack_integers(values: np.ndarray, width: int | None = None) -> np.ndarray:
    """Bit-pack ``values`` into 64-bit words, after a header with their count and bit width."""
    width = int(values.max(initial=0)).bit_length() if width is None else width
    words = np.zeros(_HEADER_WORDS + len(values) * width // 64 + 2, np.uint64)
    words[:_HEADER_WORDS] = len(values), width
    for start in range(0, len(values), _PACK_BATCH_SIZE):
        batch = values[start : start + _PACK_BATCH_SIZE].astype(np.uint64)
        word_index, shift = _bit_offsets(np.arange(start, start + len(batch)), width)
        np.add.at(words, word_index, batch << shift)
        np.add.at(words, word_index + 1, batch >> 1 >> 63 - shift)
    return words


class PackedIntegers:
    def __init__(self, words: np.ndarray):
        self._words = words
        self.size, self.width = words[:_HEADER_WORDS].tolist()

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        word_index, shift = _bit_offsets(indices, self.width)
        bits = (
            self._words[word_index] >> shift
            | self._words[word_index + 1] << 1 << 63 - shift
        )
        return bits.view(np.int64) & (1 << self.width) - 1


def _bit_offsets(indices: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    offsets = indices * width + 64 * _HEADER_WORDS
    return offsets >> 6, (offsets & 63).view(np.uint64)


def pack_elias_fano(name: str, values: np.ndarray) -> Arrays:
    """Elias-Fano encode a non-decreasing sequence, using about 2 + log2(mean gap) bits per value.

    The low bits of each value are stored verbatim, and the gaps between the high bits in unary.
    """
    max_value = int(values.max(initial=0))
    width = max(0, (max_value // max(len(values), 1)).bit_length() - 1)
    unary = np.zeros(((max_value >> width) + len(values)) // 64 * 64 + 64, bool)
    unary[(values >> width) + np.arange(len(values))] = True
    return {
        f"{name}.low": pack_integers(values & (1 << width) - 1, width),
        f"{name}.high": np.packbits(unary).view(np.uint64),
    }


class EliasFano:
    """Reader for ``pack_elias_fano`` output. Lookup tables for select queries are built lazily."""

    def __init__(self, arrays: Arrays, name: str):
        self._low = PackedIntegers(arrays[f"{name}.low"])
        self._unary = arrays[f"{name}.high"].view(np.uint8)
        self.size = self._low.size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._high_parts[indices].astype(np.int64) << self._low.width
            | self._low[indices]
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self._low.width, len(self._bucket_starts) - 2)
        low = targets & (1 << self._low.width) - 1
        begin, end = (
            self._bucket_starts[bucket].astype(np.int64) for bucket in (high, high + 1)
        )
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(begin < end)
        while len(active):
            left, right = begin[active], end[active]
            middle = left + right >> 1
            diff = self._low[middle] - low[active]
            is_match[active[diff == 0]] = True
            left = np.where(diff < 0, middle + 1, left)
            right = np.where(diff < 0, right, middle)
            begin[active], end[active] = left, right
            active = active[left < right]
        return begin, is_match

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return _count_preceding_zeros(np.unpackbits(self._unary))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        ends = _count_preceding_zeros(np.unpackbits(~self._unary))
        return np.concatenate([[0], ends, [self.size]], dtype=ends.dtype)


def _count_preceding_zeros(bits: np.ndarray) -> np.ndarray:
    """Count the zero bits before each set bit."""
    positions = np.flatnonzero(bits.view(bool))
    return (positions - np.arange(len(positions))).astype(np.int32)


def pack_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers from 0 to 2**63 - 1 as LEB128. Return the bytes and each value's offset."""
    continuations = [np.flatnonzero(values > 0x7F)]
    while len(continuations[-1]):
        continuations.append(
            continuations[-1][
                values[continuations[-1]] >> 7 * (len(continuations) + 1) > 0
            ]
        )
    offsets = np.ones(len(values) + 1, np.int64)
    offsets[0] = 0
    for indices in continuations:
        offsets[1:][indices] += 1
    np.cumsum(offsets, out=offsets)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[:-1]] = values.astype(np.uint8)
    for n, indices in enumerate(continuations, 1):
        data[offsets[indices] + n] = (values[indices] >> 7 * n).astype(np.uint8)
    data |= 0x80
    data[offsets[1:] - 1] &= 0x7F
    return data, offsets


def unpack_varints(data: np.ndarray) -> np.ndarray:
    last_bytes = np.flatnonzero(data < 0x80)
    values = data[last_bytes].astype(np.int64)
    # Scanning back from the first value wraps to the last byte, which has no continuation bit.
    active = np.flatnonzero(data[last_bytes - 1] > 0x7F)
    positions = last_bytes[active] - 1
    while len(active):
        values[active] = values[active] << 7 | data[positions] & 0x7F
        remaining = np.flatnonzero(data[positions - 1] > 0x7F)
        active = active[remaining]
        positions = positions[remaining] - 1
    return values
