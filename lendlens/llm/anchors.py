"""Split texts into segments so that identical byte windows fall into segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its byte n-grams, which depends only on the window's
content. A segment is a run of consecutive windows that share an anchor, within one block of the text.
"""

from collections.abc import Iterator

import numpy as np

from lendlens.llm.arrays import sliding_uint64_view, expand_runs, group_offsets, mix64

BLOCK_WINDOWS = 1800
_BATCH_BYTES = 1 << 15


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    width = min(ngram_size, 8)
    hashes = mix64(
        sliding_uint64_view(data)[: len(data) - width + 1]
        & np.uint64((1 << 8 * width) - 1)
    )
    while width < ngram_size:
        shift = min(width, ngram_size - width)
        hashes = mix64(hashes[:-shift]) + hashes[shift:]
        width = width + shift
    return hashes


def _leftmost_minima(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `span` hashes, comparing high bits only."""
    position_mask = np.uint64((1 << 24) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        shift = min(width, span - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width = width + shift
    return (minima & position_mask).view(np.int64)


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of segments for sliding windows of `window_size` bytes.

    Each batch is a tuple of arrays: text index, start, end, anchor, and anchor occurrence count per segment.
    """
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    block_text_indices, block_numbers = expand_runs(-(-window_counts // BLOCK_WINDOWS))
    block_starts = offsets[block_text_indices] + block_numbers * BLOCK_WINDOWS
    block_ends = np.minimum(
        block_starts + BLOCK_WINDOWS,
        offsets[block_text_indices] + window_counts[block_text_indices],
    )
    batch_offsets = group_offsets(block_starts // _BATCH_BYTES)
    for batch_start, batch_end in zip(batch_offsets[:-1], batch_offsets[1:]):
        base_offset = block_starts[batch_start]
        hashes = _hash_ngrams(
            data[base_offset : block_ends[batch_end - 1] + window_size - 1], ngram_size
        )
        anchor_positions = _leftmost_minima(hashes, window_size - ngram_size + 1)
        change_points = (
            np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1])
            + base_offset
            + 1
        )
        boundaries = np.sort(
            np.concatenate(
                [
                    change_points,
                    block_starts[batch_start:batch_end],
                    block_ends[batch_start:batch_end],
                ]
            )
        )
        block_indices = np.searchsorted(block_starts, boundaries[:-1], "right") - 1
        is_valid = boundaries[:-1] < np.minimum(
            boundaries[1:], block_ends[block_indices]
        )
        run_starts = boundaries[:-1][is_valid]
        run_ends = boundaries[1:][is_valid]
        block_indices = block_indices[is_valid]
        anchors = hashes[anchor_positions[run_starts - base_offset]].view(np.int64)
        segment_offsets = group_offsets(block_indices, anchors)
        text_indices = block_text_indices[block_indices[segment_offsets[:-1]]]
        segment_starts = run_starts[segment_offsets[:-1]] - offsets[text_indices]
        segment_ends = (
            run_ends[segment_offsets[1:] - 1] + window_size - 1 - offsets[text_indices]
        )
        yield text_indices, segment_starts, segment_ends, anchors[
            segment_offsets[:-1]
        ], np.diff(segment_offsets)
