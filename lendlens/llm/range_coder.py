"""An adaptive context-mixing range coder for one block of token ids.

Three models predict the next id. Order 0 tracks the running frequency of every id. Orders 1 and 2 each predict a
single id from the previous one or two, with a confidence from 0 to 3. The models are mixed linearly, weighted by
their hit rates in the same confidence state. The decoder rebuilds the model from the ids it has decoded, so no
model is stored and every block is coded independently.

A block is split into lanes of consecutive ids, each with its own 64-bit range coder. Lanes advance in lockstep
and share the model, which vectorises the coder's serial loop into a few hundred array operations.
"""

import struct
import zlib

import numpy as np

from lendlens.llm.arrays import lengths_to_offsets

MAX_ID = (1 << 20) - 1

_IDS_PER_LANE = 256
_WEIGHT_BITS, _CONTEXT_BITS, _STATES = 8, 17, 32
_WORD = 1 << 32
# Header fields: id count, alphabet size, and byte size of the compressed table of alphabet ids and lane lengths.
_HEADER = struct.Struct("<III")


class _ProbabilityModel:
    """Mixture distribution over each lane's next symbol, in fixed-point units of 2 ** -`precision`."""

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._bits = max(16, (alphabet_size - 1).bit_length() + 2)
        self.precision = self._bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        # Prediction hit counts per state: neither order, order 1 only, order 2 only, both.
        self._outcomes = np.tile([4, 1, 1, 0], (_STATES, 1))
        # One entry per order-1 context and per hashed order-2 context, packed as `symbol << 2 | confidence`.
        self._entries = np.zeros(alphabet_size + (1 << _CONTEXT_BITS), np.int32)
        self._contexts = np.zeros((2, num_lanes), np.int64)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._rescale()
        self._predict()

    def _rescale(self) -> None:
        total = 1 << self._bits
        frequencies = (
            1 + self._counts * (total - len(self._counts)) // self._counts.sum()
        )
        frequencies[self._counts.argmax()] += total - frequencies.sum()
        self._frequencies, self._cumulative = frequencies.astype(
            np.int32
        ), lengths_to_offsets(frequencies).astype(np.int32)
        self._symbol_at = None
        _, order1_hits, order2_hits, joint_hits = self._outcomes.T
        weights = (
            np.stack([order1_hits, order2_hits + joint_hits])
            * ((1 << _WEIGHT_BITS) - 1)
            // self._outcomes.sum(axis=1)
        )
        self._weights = weights.astype(np.int32)

    def _predict(self) -> None:
        entries = self._entries.take(self._contexts)
        self._predicted, self._confidence = entries >> 2, entries & 3
        self._state = (
            self._confidence[0] * 8
            + self._confidence[1] * 2
            + (self._predicted[0] == self._predicted[1])
        )
        weights = self._weights.take(self._state, axis=1)
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._spikes = weights << self._bits

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative probability below each symbol and the probability of the symbol itself."""
        lower_mass = self._spikes * (self._predicted < symbols)
        symbol_mass = self._spikes * (self._predicted == symbols)
        start = (
            self._base_weight * self._cumulative.take(symbols)
            + lower_mass[0]
            + lower_mass[1]
        )
        size = (
            self._base_weight * self._frequencies.take(symbols)
            + symbol_mass[0]
            + symbol_mass[1]
        )
        return start.astype(np.uint64), size.astype(np.uint64)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each point (inverse CDF lookup)."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        spike_offsets = points - self._base_weight * self._cumulative.take(
            self._predicted
        )
        in_order = self._predicted[0] <= self._predicted[1]
        spike_offsets[0] -= self._spikes[1] * ~in_order
        spike_offsets[1] -= self._spikes[0] * in_order
        spike_mass_below = np.minimum(spike_offsets * (spike_offsets > 0), self._spikes)
        base_points = (points - spike_mass_below[0] - spike_mass_below[1]).view(
            np.uint32
        )
        return self._symbol_at.take(base_points // self._base_weight.view(np.uint32))

    def learn(self, symbols: np.ndarray) -> None:
        """Update the model with the observed symbols and predict the next ones."""
        hits = self._predicted == symbols
        confidence = (
            self._confidence
            + (hits & (self._confidence < 3))
            - (~hits & (self._confidence > 0))
        )
        new_predictions = self._predicted + (symbols - self._predicted) * (
            self._confidence == 0
        )
        # If several lanes update the same context, the last write wins.
        self._entries.put(self._contexts, new_predictions << 2 | confidence)
        self._recent.append(
            (symbols, self._state * 4 + hits[0] + hits[1] * np.int32(2))
        )
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % 64 == 0:
            recent_symbols, outcomes = np.concatenate(self._recent, axis=1)
            self._counts += np.bincount(recent_symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(_STATES, -1)
            self._recent.clear()
            self._rescale()
        bigram_hashes = (
            self._contexts[0].astype(np.uint32) * 0x01000193 + symbols.view(np.uint32)
        ) * 0x9E3779B1
        self._contexts[0], self._contexts[1] = symbols, (
            bigram_hashes >> (32 - _CONTEXT_BITS)
        ) + len(self._counts)
        self._predict()


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)


def _encode_lanes(
    symbols: np.ndarray, model: _ProbabilityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Encode all lanes and return their concatenated 32-bit words and the word count per lane."""
    num_steps, num_lanes = symbols.shape
    low, width, carry = (
        np.zeros(num_lanes, np.uint64),
        np.full(num_lanes, _WORD**2 - 1, np.uint64),
        np.zeros(num_lanes, bool),
    )
    word_counts = np.zeros(num_lanes, np.int64)
    emitted = []

    def emit_words(lanes: np.ndarray) -> None:
        values, positions = low[lanes], word_counts[lanes]
        emitted.append(
            (lanes, positions, values >> 32 | carry[lanes].astype(np.uint64) << 32)
        )
        low[lanes], word_counts[lanes], carry[lanes] = (
            values << 32,
            positions + 1,
            False,
        )
        width[lanes] <<= 32

    for row in symbols:
        start, size = model.interval(row)
        scale = width >> model.precision
        start *= scale
        low += start
        carry |= low < start
        np.multiply(scale, size, out=width)
        emit_words((width < _WORD).nonzero()[0])
        model.learn(row)
    low += _WORD - 1
    carry |= low < _WORD - 1
    emit_words(np.arange(num_lanes))

    word_lanes, word_positions, word_values = map(np.concatenate, zip(*emitted))
    words = np.empty_like(word_values)
    words[lengths_to_offsets(word_counts)[word_lanes] + word_positions] = word_values
    while (carries := words >> 32).any():
        words &= _WORD - 1
        words[:-1] += carries[1:]
    return words, word_counts


def _decode_lanes(
    words: np.ndarray, word_counts: np.ndarray, num_steps: int, model: _ProbabilityModel
) -> np.ndarray:
    words = np.insert(words.astype(np.uint64), lengths_to_offsets(word_counts)[1:], 0)
    cursors = lengths_to_offsets(word_counts + 1)[:-1] + 2
    code = words[cursors - 2] << 32 | words[cursors - 1]
    width = np.full(len(word_counts), _WORD**2 - 1, np.uint64)
    symbols = np.empty((num_steps, len(word_counts)), np.int32)
    for row in symbols:
        scale = width >> model.precision
        row[:] = model.symbols_at((code // scale).astype(np.int32))
        start, size = model.interval(row)
        code -= scale * start
        width = scale * size
        refill_lanes = (width < _WORD).nonzero()[0]
        positions = cursors[refill_lanes]
        code[refill_lanes], cursors[refill_lanes] = (
            code[refill_lanes] << 32 | words[positions],
            positions + 1,
        )
        width[refill_lanes] <<= 32
        model.learn(row)
    return symbols


def encode(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of token ids in the range [0, `MAX_ID`] as one block."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"A block needs one or more ids from 0 to {MAX_ID}.")
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    num_lanes, num_steps = _lane_shape(len(ids))
    symbols = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    symbols = (
        np.pad(symbols, (0, num_lanes * num_steps - len(ids)), "edge")
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    words, word_counts = _encode_lanes(
        symbols, _ProbabilityModel(len(alphabet), num_lanes)
    )
    table = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), word_counts]).astype("<u4"), 1
    )
    return (
        _HEADER.pack(len(ids), len(alphabet), len(table))
        + table
        + words.astype("<u4").tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode a block produced by `encode` into little-endian uint32 token ids."""
    num_ids, alphabet_size, table_size = _HEADER.unpack_from(encoded)
    table = np.frombuffer(
        zlib.decompress(encoded[_HEADER.size : _HEADER.size + table_size]), "<u4"
    )
    words = np.frombuffer(encoded, "<u4", offset=_HEADER.size + table_size)
    num_lanes, num_steps = _lane_shape(num_ids)
    symbols = _decode_lanes(
        words,
        table[alphabet_size:],
        num_steps,
        _ProbabilityModel(alphabet_size, num_lanes),
    )
    return np.cumsum(table[:alphabet_size], dtype="<u4").take(
        symbols.T.ravel()[:num_ids]
    )
