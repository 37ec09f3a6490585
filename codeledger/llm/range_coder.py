"""Block codec for token files: a range coder with an adaptive context-mixing model.

Order 0 uses the running frequency of each id. Orders 1 and 2 each predict one id from the previous
one or two ids, with a confidence that rises on a hit and falls on a miss. The three are mixed with
weights learnt from the hit rates observed in the block for each pair of confidence levels.

A block is split into lanes of consecutive ids. Each lane has its own coder, and all lanes share the
model. Each step codes one id per lane, which lets NumPy vectorize it. State resets for every block.

Layout (little-endian): the header; the distinct ids, delta-encoded and zlib-compressed; each lane's
digit count (16 bits); the lanes' digits (32 bits); the CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

MAGIC = b"TKR1"
# Header fields: magic bytes, id count, CRC-32 of the ids, compressed alphabet size in bytes.
HEADER_FORMAT = "<4sQII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
IDS_PER_LANE = 512

# A coder's range stays between 2**30 and 2**62. Below that, it renormalizes by emitting 32 bits.
_LOW_BITS, _DIGIT_BITS = 30, 32
_NARROW = 1 << _LOW_BITS
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_WEIGHT_BITS, _MAX_FREQUENCY_BITS = 6, 22
_ORDER_2_BITS = 18
# A slot holds a prediction and a confidence of 0 to 15. At 0, a miss replaces the prediction.
_CONFIDENCE_BITS = 4
_TOP_CONFIDENCE = 15
_HIT_GAIN = 5
_N_STATES = 1 << 2 * _CONFIDENCE_BITS
_REFRESH_STEPS = 64


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_block(ids: np.ndarray) -> bytes:
    """Encode one or more token ids as a self-contained block."""
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present)
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
    digits, n_digits = _encode_lanes(
        symbols.reshape(n_lanes, n_steps).T.copy(), len(alphabet)
    )

    compressed_deltas = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4"))
    header = struct.pack(
        HEADER_FORMAT, MAGIC, len(ids), ids_crc32(ids), len(compressed_deltas)
    )
    used_digits = digits.T[np.arange(len(digits)) < n_digits[:, None]]
    body = b"".join(
        [header, compressed_deltas, n_digits.astype("<u2"), used_digits.astype("<u4")]
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if either checksum fails."""
    body = memoryview(block)[:-4]
    if block[:4] != MAGIC or zlib.crc32(body) != int.from_bytes(block[-4:], "little"):
        raise CorruptBlockError("the bytes of a token block fail their checksum")
    _, n_ids, checksum, alphabet_bytes = struct.unpack_from(HEADER_FORMAT, body)
    n_lanes, n_steps = _lane_shape(n_ids)
    lanes_offset = HEADER_BYTES + alphabet_bytes
    deltas = np.frombuffer(zlib.decompress(body[HEADER_BYTES:lanes_offset]), "<u4")
    n_digits = np.frombuffer(body, "<u2", n_lanes, lanes_offset)
    digits = np.zeros((int(n_digits.max()) + 2, n_lanes), np.int64)
    used_mask = np.arange(len(digits)) < n_digits[:, None]
    digits.T[used_mask] = np.frombuffer(
        body, "<u4", offset=lanes_offset + n_digits.nbytes
    )

    symbols = _decode_lanes(digits, n_steps, len(deltas))
    ids = np.cumsum(deltas, dtype=np.uint32)[symbols.T.ravel()[:n_ids]]
    if ids_crc32(ids) != checksum:
        raise CorruptBlockError("the ids of a token block fail their checksum")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _encode_lanes(
    symbols_by_step: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    n_steps, n_lanes = symbols_by_step.shape
    model = _ContextMixingModel(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _NARROW << _DIGIT_BITS)
    digits = np.zeros((n_steps + 1) * n_lanes, np.int64)
    next_digit = np.arange(n_lanes)
    for symbols in symbols_by_step:
        model.predict()
        start, size = model.observe(symbols)
        width >>= model.total_bits
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _NARROW)
        renorm_low = low[renorm_lanes]
        positions = next_digit[renorm_lanes]
        digits[positions] = renorm_low >> _LOW_BITS
        next_digit[renorm_lanes] = positions + n_lanes
        low[renorm_lanes] = (renorm_low & _NARROW - 1) << _DIGIT_BITS
        width[renorm_lanes] <<= _DIGIT_BITS
    digits[next_digit] = low + _NARROW - 1 >> _LOW_BITS
    n_digits = next_digit // n_lanes + 1
    digits = digits.reshape(-1, n_lanes)[: n_digits.max()]
    # Each digit still includes its carry, so propagate it to the preceding digit.
    for position in range(len(digits) - 1, 0, -1):
        digits[position - 1] += digits[position] >> _DIGIT_BITS
    return digits & _DIGIT_MASK, n_digits


def _decode_lanes(digits: np.ndarray, n_steps: int, n_symbols: int) -> np.ndarray:
    n_lanes = digits.shape[1]
    model = _ContextMixingModel(n_symbols, n_lanes)
    windows = (digits[:-1] << _LOW_BITS | digits[1:] >> _DIGIT_BITS - _LOW_BITS).ravel()
    code = windows[:n_lanes].copy()
    width = np.full(n_lanes, _NARROW << _DIGIT_BITS)
    next_digit = np.arange(n_lanes, 2 * n_lanes)
    symbols_by_step = np.empty((n_steps, n_lanes), np.int32)
    for symbols in symbols_by_step:
        model.predict()
        width >>= model.total_bits
        symbols[:] = model.symbols_at((code // width).astype(np.int32))
        start, size = model.observe(symbols)
        code -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _NARROW)
        positions = next_digit[renorm_lanes]
        code[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS | windows[positions] & _DIGIT_MASK
        )
        next_digit[renorm_lanes] = positions + n_lanes
        width[renorm_lanes] <<= _DIGIT_BITS
    return symbols_by_step


class _ContextPredictor:
    """Predicts the next id from what has recently followed the same context."""

    def __init__(self, n_contexts: int):
        self._slots = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self._found = self._slots.take(contexts)
        self.guess = self._found >> _CONFIDENCE_BITS
        self.confidence = self._found & _TOP_CONFIDENCE

    def observe(self, symbols: np.ndarray) -> np.ndarray:
        hit = symbols == self.guess
        gain = np.minimum(_TOP_CONFIDENCE + 1 - self.confidence, _HIT_GAIN + 1)
        updated = self._found + gain * hit - 1
        initial = symbols << _CONFIDENCE_BITS | 1
        self._slots[self._contexts] = initial + (updated - initial) * (
            hit | (self.confidence > 0)
        )
        return hit


class _ContextMixingModel:
    """Mixture distribution of each lane's next symbol, as exactly normalized integer weights."""

    def __init__(self, n_symbols: int, n_lanes: int):
        self._bits = min(n_symbols.bit_length() + 4, _MAX_FREQUENCY_BITS)
        self.total_bits = self._bits + _WEIGHT_BITS
        self._counts = np.ones(n_symbols, np.int64)
        # Hit counts per state: neither predictor, order 1 only, order 2 only, both.
        self._outcomes = np.tile([4, 0, 0, 0], (_N_STATES, 1))
        self._first = _ContextPredictor(n_symbols)
        self._second = _ContextPredictor(1 << _ORDER_2_BITS)
        self._last = self._before_last = np.zeros(n_lanes, np.intp)
        self._new_symbols, self._new_outcomes = [], []
        self._n_steps = 0
        self._refresh()

    def predict(self) -> None:
        self._first.predict(self._last)
        self._second.predict(
            self._before_last * 162_013 + self._last & (1 << _ORDER_2_BITS) - 1
        )
        states = self._first.confidence << _CONFIDENCE_BITS | self._second.confidence
        self._states = states.astype(np.intp)
        self._mass_1, self._mass_2 = (
            masses.take(self._states) for masses in self._masses
        )
        self._weight_0 = (1 << _WEIGHT_BITS) - (
            self._mass_1 + self._mass_2 >> self._bits
        )

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``.

        Subtracts the probability mass of the order-1 and order-2 predictions, then looks up the
        remainder in the order-0 table.
        """
        pred_1 = self._first.guess
        pred_2 = self._second.guess
        start_1 = self._weight_0 * self._starts.take(pred_1) + self._mass_2 * (
            pred_2 < pred_1
        )
        start_2 = self._weight_0 * self._starts.take(pred_2) + self._mass_1 * (
            pred_1 <= pred_2
        )
        mass_below_1 = np.minimum(np.maximum(points, start_1) - start_1, self._mass_1)
        mass_below_2 = np.minimum(np.maximum(points, start_2) - start_2, self._mass_2)
        order_0_points = (points - mass_below_1 - mass_below_2) / self._weight_0
        return self._symbol_at.take(order_0_points.astype(np.intp))

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's predicted interval, and update the model."""
        indices = symbols.astype(np.intp)
        hit_1 = self._first.observe(symbols)
        hit_2 = self._second.observe(symbols)
        start = self._weight_0 * self._starts.take(indices)
        start += self._mass_1 * (symbols > self._first.guess)
        start += self._mass_2 * (symbols > self._second.guess)
        size = self._weight_0 * self._sizes.take(indices)
        size += self._mass_1 * hit_1
        size += self._mass_2 * hit_2

        self._before_last, self._last = self._last, indices
        self._new_symbols.append(indices)
        self._new_outcomes.append(self._states << 2 | hit_2.view(np.uint8) * 2 + hit_1)
        self._n_steps += 1
        if self._n_steps.bit_count() == 1 or self._n_steps % _REFRESH_STEPS == 0:
            self._tally(self._new_symbols, self._counts)
            self._tally(self._new_outcomes, self._outcomes.reshape(-1))
            self._refresh()
        return start, size

    @staticmethod
    def _tally(pending: list[np.ndarray], counts: np.ndarray) -> None:
        counts += np.bincount(np.concatenate(pending), minlength=len(counts))
        pending.clear()

    def _refresh(self) -> None:
        scale = 1 << self._bits
        sizes = self._counts * (scale - len(self._counts)) // self._counts.sum() + 1
        sizes[sizes.argmax()] += scale - sizes.sum()
        self._sizes = sizes.astype(np.int32)
        self._starts = np.cumsum(sizes, dtype=np.int32) - self._sizes
        self._symbol_at = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        # Rounding down keeps the order-0 weight nonzero, so every symbol can be encoded.
        _, only_1, only_2, both = self._outcomes.T
        weights = (
            np.stack([only_1, only_2 + both]) << _WEIGHT_BITS
        ) // self._outcomes.sum(axis=1)
        self._masses = (weights << self._bits).astype(np.int32)
