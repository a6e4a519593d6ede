"""Myers' bit-parallel edit distance from a pattern to its best-matching substring, vectorised over many pairs.

See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming".
"""

import numpy as np

WORD_BITS = 64


def symbol_masks(pattern: list[int]) -> dict[int, int]:
    """Map each symbol to a bitmask of its positions in the pattern."""
    masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    return masks


def _advance_column(match_mask, v_pos, v_neg, all_bits):
    """Advance one text symbol and return the column's vertical and horizontal deltas. Accepts ints or arrays."""
    xv = match_mask | v_neg
    xh = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
    h_pos, h_neg = v_neg | ~(xh | v_pos), v_pos & xh
    return (h_neg << 1 | ~(xv | h_pos << 1)) & all_bits, h_pos << 1 & xv, h_pos, h_neg


def min_edit_distances(masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the minimum edit distance for each pattern-text pair, for patterns of up to 64 symbols.

    `masks[step, pair]` is the match bitmask of that pair's text symbol at position `step`.
    """
    high_bit = np.uint64(1) << (lengths - 1).astype(np.uint64)
    all_bits = v_pos = high_bit | (high_bit - np.uint64(1))
    v_neg = np.zeros_like(v_pos)
    distances = lengths.astype(np.int8)
    min_distances = lengths.astype(np.int8)
    for match_mask in masks:
        v_pos, v_neg, h_pos, h_neg = _advance_column(match_mask, v_pos, v_neg, all_bits)
        distances += h_pos & high_bit != 0
        distances -= h_neg & high_bit != 0
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances


def min_edit_distance(masks: dict[int, int], length: int, text: list[int]) -> int:
    """Return the minimum edit distance for a single pattern of any length, using arbitrary-precision integers."""
    high_bit = 1 << length - 1
    all_bits = v_pos = 2 * high_bit - 1
    v_neg, distance, min_distance = 0, length, length
    for symbol in text:
        v_pos, v_neg, h_pos, h_neg = _advance_column(
            masks.get(symbol, 0), v_pos, v_neg, all_bits
        )
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
    return min_distance
