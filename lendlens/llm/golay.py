"""Fuzzy join keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Decoding a word and its 23 one-bit neighbours gives one or six codeword indices. Two words that differ in at most
two bits share a neighbour, and therefore an index.

A fingerprint is split into three segments. If at most three bits differ, either one segment matches exactly and
the next differs in at most two bits, or each segment differs in exactly one. Each of these four cases has its own
key family, at least 33 bits wide, so unrelated fingerprints rarely collide even among billions.
"""

from functools import cache
from itertools import combinations

import numpy as np

from lendlens.llm.arrays import expand_runs

MAX_DISTANCE = 3

_WORD_BITS, _CHECK_BITS = 23, 11
_GENERATOR = 0b110001110101
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Each key family maps the segments it uses to their allowed bit errors: none, exactly one, or up to two.
_FAMILIES = ({0: 0, 1: 2}, {1: 0, 2: 2}, {2: 0, 0: 2}, {0: 1, 1: 1, 2: 1})


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit & 1) * (_GENERATOR << (bit - _CHECK_BITS)))
    return words


@cache
def _build_error_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    bits = [1 << bit for bit in range(_WORD_BITS)]
    patterns = np.array(
        [
            sum(error_bits)
            for weight in range(4)
            for error_bits in combinations(bits, weight)
        ]
    )
    return patterns[np.argsort(_compute_syndromes(patterns))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the nearest codeword for each 23-bit word."""
    return words ^ _build_error_table()[_compute_syndromes(words)]


@cache
def _build_codeword_flip_table() -> tuple[np.ndarray, np.ndarray]:
    """Return, per syndrome, the XOR masks that give the nearby codewords (nearest first) and the mask count."""
    neighbour_masks = np.array([0, *(1 << bit for bit in range(_WORD_BITS))])
    words = _build_error_table()[:, None]
    flip_masks = [
        list(dict.fromkeys(row))
        for row in (decode(words ^ neighbour_masks) ^ words).tolist()
    ]
    return np.array([row + [0] * (6 - len(row)) for row in flip_masks]), np.array(
        [len(row) for row in flip_masks]
    )


def nearby_codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's codeword indices (nearest first, padded to six) and the number of valid entries."""
    flip_masks, counts = _build_codeword_flip_table()
    syndromes = _compute_syndromes(words)
    return (words[:, None] ^ flip_masks[syndromes]) >> _CHECK_BITS, counts[syndromes]


def fuzzy_keys(
    fingerprints: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys such that any two fingerprints within `distance` bits share a key."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    nearby_codewords = [nearby_codeword_indices(words) for words in segments]
    results = []
    for family_id, family in enumerate(
        _FAMILIES if distance == MAX_DISTANCE else _FAMILIES[:-1]
    ):
        rows = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprints), np.int64)
        for segment, errors in family.items():
            if not errors:
                keys = keys << _WORD_BITS | segments[segment][rows]
                continue
            indices, counts = nearby_codewords[segment]
            if errors == 1:
                # Of two words one bit apart, exactly one has odd parity, so only that one needs to probe neighbours.
                counts = np.where(np.bitwise_count(segments[segment]) & 1, counts, 1)
            source_idx, codeword_pos = expand_runs(counts[rows])
            rows = rows[source_idx]
            keys = (
                keys[source_idx] << (_WORD_BITS - _CHECK_BITS)
                | indices[rows, codeword_pos]
            )
        results.append((rows, keys * len(_FAMILIES) + family_id))
    return tuple(np.concatenate(results, axis=1))
