"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes that are coded in lockstep, so each step takes a few vectorized operations. Each lane has
its own range coder. All lanes share one model, which is reset for each block and never serialized.

Block layout (little-endian): header (``WTR1``, id count, CRC-32 of the ids, compressed alphabet size in bytes), the
zlib-compressed bitmap of ids present, each lane's 32-bit word count, the words, and a CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from watchtally.llm.common.arrays import lengths_to_offsets
from watchtally.llm.common.tokens import TOKEN_ID_DTYPE

MAX_TOKEN_ID = 2**20 - 1

_MAGIC = b"WTR1"
_HEADER, _TRAILER = "<4sIII", "<I"
_IDS_PER_LANE = 1024
_WEIGHT_BITS = 10
_ORDER2_BITS = 17
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
_STEPS_PER_LESSON, _STEPS_PER_REFRESH = 8, 32
_WORD_RADIX = 2**32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _Predictor:
    """Predicts the next symbol for each context by majority vote, using the vote counter as the confidence."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        entries = self._entries.take(contexts)
        self.guess, self.confidence = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )

    def learn(self, symbols: np.ndarray, is_hit: np.ndarray) -> None:
        is_replaceable = self.confidence == 0
        confidence = (
            self.confidence
            + (is_hit & (self.confidence < _MAX_CONFIDENCE))
            - ~(is_hit | is_replaceable)
        )
        self._entries[self._contexts] = (
            self.guess + (symbols - self.guess) * is_replaceable
        ) << _CONFIDENCE_BITS | confidence


class _MixtureModel:
    """Mixes order-0 symbol frequencies with order-1 and order-2 context predictions.

    Each symbol gets an interval within ``[0, 2 ** bits)`` whose width is its scaled frequency plus the weight of any
    prediction for it. Weights are learned per pair of confidences from each component's contribution to past symbols.
    Integer-only arithmetic keeps the intervals deterministic across machines.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._frequency_bits = max(16, (n_symbols - 1).bit_length() + 2)
        self.bits = self._frequency_bits + _WEIGHT_BITS
        self._orders = _Predictor(n_symbols), _Predictor(2**_ORDER2_BITS)
        self._last = self._second_last = np.zeros(n_lanes, np.int64)
        self._counts = np.ones(n_symbols, np.int64)
        self._uncounted = []
        self._credit = np.outer(
            [14, 1, 1], np.full(2 << 2 * _CONFIDENCE_BITS, 2**_WEIGHT_BITS)
        )
        self._n_steps = 0
        self._refresh()

    def predict(self) -> None:
        """Compute the mixture distribution for each lane's next symbol."""
        order1, order2 = self._orders
        order1.look_up(self._last)
        order2.look_up(
            (self._second_last * 0x9E3779B1 >> 11 ^ self._last) & 2**_ORDER2_BITS - 1
        )
        confidences = order1.confidence << _CONFIDENCE_BITS | order2.confidence
        self._state = (confidences << 1 | (order1.guess == order2.guess)).astype(
            np.int64
        )
        self._scale, *self._boosts = (
            weights.take(self._state) for weights in self._weights
        )

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``, subtracting prediction weights before the lookup."""
        (order1, order2), (order1_boost, order2_boost) = self._orders, self._boosts
        is_order1_lower = order1.guess <= order2.guess
        order1_offset = (
            points
            - self._scale * self._starts.take(order1.guess)
            - order2_boost * ~is_order1_lower
        )
        order2_offset = (
            points
            - self._scale * self._starts.take(order2.guess)
            - order1_boost * is_order1_lower
        )
        boosts = np.minimum(np.maximum(order1_offset, 0), order1_boost)
        boosts += np.minimum(np.maximum(order2_offset, 0), order2_boost)
        return self._owners.take((points - boosts) // self._scale, mode="clip")

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's current interval, and update the model with the symbols."""
        indices = symbols.astype(np.int64)
        starts = self._scale * self._starts.take(indices)
        components = [self._scale * self._frequencies.take(indices)]
        for predictor, boost in zip(self._orders, self._boosts):
            is_hit = predictor.guess == symbols
            starts += boost * (predictor.guess < symbols)
            components.append(boost * is_hit)
            predictor.learn(symbols, is_hit)
        widths = components[0] + components[1] + components[2]

        self._second_last, self._last = self._last, indices
        self._uncounted.append(indices)
        self._n_steps += 1
        is_power_of_two = self._n_steps.bit_count() == 1
        if is_power_of_two or self._n_steps % _STEPS_PER_LESSON == 0:
            for credit, component in zip(self._credit, components):
                np.add.at(credit, self._state, (component << _WEIGHT_BITS) // widths)
        if is_power_of_two or self._n_steps % _STEPS_PER_REFRESH == 0:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted = []
            self._refresh()
        return starts.view(np.uint64), widths.view(np.uint64)

    def _refresh(self) -> None:
        frequency_budget = 2**self._frequency_bits - len(self._counts)
        self._frequencies = 1 + self._counts * frequency_budget // self._counts.sum()
        self._starts = lengths_to_offsets(self._frequencies)
        self._owners = np.repeat(
            np.arange(len(self._counts), dtype=np.int32), self._frequencies
        )
        weights = 1 + self._credit[1:] * (2**_WEIGHT_BITS - 3) // self._credit.sum(
            axis=0
        )
        self._weights = [
            2**_WEIGHT_BITS - weights.sum(axis=0),
            *(weights << self._frequency_bits),
        ]
        self._credit -= self._credit >> 2


def encode_block(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of token ids, each at most ``MAX_TOKEN_ID``, as an independently decodable block."""
    if ids.max() > MAX_TOKEN_ID:
        raise ValueError(f"token ids must not exceed {MAX_TOKEN_ID}")
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
    n_words, words = _encode_lanes(
        symbols.reshape(n_lanes, n_steps), _MixtureModel(int(is_present.sum()), n_lanes)
    )

    alphabet = zlib.compress(np.packbits(is_present))
    header = struct.pack(
        _HEADER,
        _MAGIC,
        len(ids),
        zlib.crc32(np.ascontiguousarray(ids, TOKEN_ID_DTYPE)),
        len(alphabet),
    )
    body = b"".join(
        [
            header,
            alphabet,
            n_words.astype("<u2").tobytes(),
            words.astype("<u4").tobytes(),
        ]
    )
    return body + struct.pack(_TRAILER, zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if the bytes or decoded ids fail their checksum."""
    body = block[: -struct.calcsize(_TRAILER)]
    trailer = block[-struct.calcsize(_TRAILER) :]
    if not body.startswith(_MAGIC) or trailer != struct.pack(
        _TRAILER, zlib.crc32(body)
    ):
        raise CorruptBlockError("a block of token ids is damaged")
    _, n_ids, checksum, alphabet_bytes = struct.unpack_from(_HEADER, body)
    lanes_offset = struct.calcsize(_HEADER) + alphabet_bytes
    bitmap = np.frombuffer(
        zlib.decompress(body[lanes_offset - alphabet_bytes : lanes_offset]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(TOKEN_ID_DTYPE)
    n_lanes, n_steps = _lane_shape(n_ids)
    n_words = np.frombuffer(body, "<u2", n_lanes, lanes_offset)
    words = np.frombuffer(body, "<u4", offset=lanes_offset + n_words.nbytes).astype(
        np.uint64
    )

    ids = alphabet[
        _decode_lanes(
            n_words, words, n_steps, _MixtureModel(len(alphabet), n_lanes)
        ).ravel()[:n_ids]
    ]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("a block decodes to other ids than were written")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _encode_lanes(
    lanes: np.ndarray, model: _MixtureModel
) -> tuple[np.ndarray, np.ndarray]:
    """Range-encode each lane, emitting a word to renormalize whenever its 64-bit range falls below 32 bits."""
    n_lanes = len(lanes)
    max_words = lanes.shape[1] + 2
    low, span = np.zeros(n_lanes, np.uint64), np.full(n_lanes, 2**64 - 1, np.uint64)
    # The buffer is interleaved: row k holds word k of every lane.
    words = np.zeros(max_words * n_lanes, np.uint32)
    cursors = np.arange(n_lanes)

    def emit_words(lane_indices: np.ndarray) -> None:
        words[cursors[lane_indices]] = low[lane_indices] >> 32
        cursors[lane_indices] += n_lanes
        low[lane_indices] <<= 32
        span[lane_indices] <<= 32

    for symbols in np.ascontiguousarray(lanes.T):
        model.predict()
        starts, widths = model.advance(symbols)
        unit = span >> model.bits
        increment = unit * starts
        low += increment
        np.multiply(unit, widths, out=span)
        carry_positions = cursors[low < increment]
        while len(carry_positions):
            carry_positions -= n_lanes
            words[carry_positions] += 1
            carry_positions = carry_positions[words[carry_positions] == 0]
        emit_words((span < _WORD_RADIX).nonzero()[0])
    for _ in range(2):
        emit_words(np.arange(n_lanes))
    n_words = cursors // n_lanes
    used_rows = words.reshape(max_words, n_lanes)[: n_words.max()]
    return n_words, used_rows.T[np.arange(len(used_rows)) < n_words[:, None]]


def _decode_lanes(
    n_words: np.ndarray, words: np.ndarray, n_steps: int, model: _MixtureModel
) -> np.ndarray:
    cursors = lengths_to_offsets(n_words)[:-1] + 2
    code = words[cursors - 2] << 32 | words[cursors - 1]
    span = np.full(len(n_words), 2**64 - 1, np.uint64)
    decoded = np.empty((n_steps, len(n_words)), np.int32)
    for symbols in decoded:
        model.predict()
        unit = span >> model.bits
        symbols[:] = model.symbols_at((code // unit).view(np.int64))
        starts, widths = model.advance(symbols)
        code -= unit * starts
        span = unit * widths
        refill_lanes = (span < _WORD_RADIX).nonzero()[0]
        code[refill_lanes] = code[refill_lanes] << 32 | words[cursors[refill_lanes]]
        span[refill_lanes] <<= 32
        cursors[refill_lanes] += 1
    return decoded.T
