"""Vectorized splitting of Arrow text batches into hashed words and n-grams."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from codeledger.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    run_lengths,
    run_starts,
    concat_ranges,
)

# Intermediate arrays use about 40 times as much memory as the input text.
SLICE_BYTES = 2 << 20
WHITESPACE = " \t\n\v\f\r"

_SPACE = ord(" ")
_SHORT_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_folding_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


def slice_bounds(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(offset, length)`` for slices of about ``max_bytes``, without splitting any text."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), np.int64)
    starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
    return zip(starts.tolist(), run_lengths(starts, len(texts)).tolist())


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(*bounds) for bounds in slice_bounds(batch["text"], max_bytes)
        )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of space-terminated texts and their offsets. Nulls count as empty."""
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets, data = pc.binary_join_element_wise(filled, empty, space).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data.slice(0, offsets[-1]).to_pybytes(), offsets


def hash_words(
    texts: pa.Array, folding_table: bytes = build_folding_table(WHITESPACE)
) -> Ragged:
    """Return a 64-bit hash for each word of each text."""
    data, offsets = to_utf8_buffer(texts)
    data = data.translate(folding_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_bytes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(lengths.view(np.uint64) * GOLDEN_GAMMA ^ first_bytes)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        next_bytes = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_bytes)
        pending = pending[remaining > 8]
    for index in pending.tolist():
        hashes[index] = xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return Ragged(hashes, np.diff(np.searchsorted(starts, offsets)))


def hash_windows(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` word hashes."""
    n_windows = max(0, len(word_hashes) - n + 1)
    hashes = word_hashes[:n_windows].copy()
    for offset in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_windows]
    return mix64(hashes)


def hash_ngrams(word_hashes: Ragged, n: int) -> Ragged:
    """Return each row's n-gram hashes in order. Rows with fewer than ``n`` words have none."""
    counts = np.maximum(word_hashes.counts - n + 1, 0)
    return Ragged(
        hash_windows(word_hashes.values, n)[
            concat_ranges(word_hashes.starts(), counts)
        ],
        counts,
    )
