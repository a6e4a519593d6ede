"""A run-length compressed Burrows-Wheeler index (r-index) for computing matching statistics over one shard.

For each run of equal symbols in the BWT, the index stores its first row, that row's last-to-first (LF) mapping,
and suffix array samples at both ends. Index size scales with the number of runs, which barely grows when text is
repeated. See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in
BWT-Runs Bounded Space", and Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References".
"""

import numpy as np

from lendlens.llm.arrays import sliding_uint64_view, group_offsets, lengths_to_offsets


def _sort_by_key_and_position(
    keys: np.ndarray, positions: np.ndarray, kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key, then position. Positions are packed into the keys' low bits when they fit."""
    position_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.lexsort([positions, keys])
        return keys[order], positions[order]
    keys <<= position_bits
    keys |= positions
    keys.sort(kind=kind)
    return keys >> position_bits, keys & (1 << position_bits) - 1


def _prefix_keys(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Pack each suffix's prefix into an int64, leaving room for a position. Return the keys and the prefix length."""
    dense_symbols = (
        (np.cumsum(np.bincount(symbols) > 0) - 1).astype(np.uint16).take(symbols)
    )
    symbol_bits = int(dense_symbols.max()).bit_length() or 1
    keys = dense_symbols.astype(np.int64)
    prefix_length = (63 - len(symbols).bit_length()) // symbol_bits
    for shift in range(1, prefix_length):
        keys <<= symbol_bits
        keys[:-shift] |= dense_symbols[shift:] * (suffix_lengths[:-shift] > shift)
    return keys, prefix_length


def build_suffix_array(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, breaking ties by position.

    `suffix_lengths` gives the distance from each position to its string's 0 terminator. Each round starts from
    the previous round's order, so the merge sort runs in nearly linear time.
    """
    keys, prefix_length = _prefix_keys(symbols, suffix_lengths)
    keys, order = _sort_by_key_and_position(keys, np.arange(len(symbols)), "quicksort")
    ranks = np.empty(len(symbols), np.int32)
    is_new_rank = np.ones(len(symbols), bool)
    while prefix_length < suffix_lengths.max():
        np.not_equal(keys[1:], keys[:-1], out=is_new_rank[1:])
        ranks[order] = sorted_ranks = np.cumsum(is_new_rank, dtype=np.int32)
        next_ranks = np.zeros_like(ranks)
        np.multiply(
            ranks[prefix_length:],
            suffix_lengths[:-prefix_length] > prefix_length,
            out=next_ranks[:-prefix_length],
        )
        keys = sorted_ranks.astype(np.int64) << len(symbols).bit_length()
        keys |= next_ranks.take(order)
        keys, order = _sort_by_key_and_position(keys, order, "stable")
        prefix_length *= 2
    return order


class RunIndex:
    """Run-length BWT index over the strings in `data` delimited by `offsets`."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        self._terminators = offsets[1:] + np.arange(len(offsets) - 1)
        self._text = sliding_uint64_view(symbols.astype(np.uint8))
        suffix_lengths = np.repeat(self._terminators, np.diff(offsets) + 1) - np.arange(
            len(symbols)
        )
        self._remaining = suffix_lengths.astype(np.int32)

        suffix_array = build_suffix_array(symbols, self._remaining)
        bwt = symbols[suffix_array - 1]
        run_offsets = group_offsets(bwt)
        self.first_rows = run_offsets[:-1]
        self.lengths = np.diff(run_offsets)
        self.symbols = bwt[run_offsets[:-1]]
        self.head_samples = suffix_array[run_offsets[:-1]]
        self.tail_samples = suffix_array[run_offsets[1:] - 1]
        self._by_symbol = np.argsort(self.symbols, kind="stable")
        self.targets = np.empty_like(self.first_rows)
        self.targets[self._by_symbol] = lengths_to_offsets(
            self.lengths[self._by_symbol]
        )[:-1]

        is_run_start = np.zeros(len(symbols) + -len(symbols) % 32, bool)
        is_run_start[self.first_rows] = True
        self._first_row_bits = np.packbits(is_run_start).view(">u4").astype(np.uint32)
        self._last_run_before = (
            lengths_to_offsets(np.bitwise_count(self._first_row_bits)) - 1
        ).astype(np.int32)

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the run containing each row, using a rank query on the bit vector of run starts."""
        word_indices = (rows >> 5).astype(np.intp)
        prefix_bits = self._first_row_bits.take(word_indices) >> (~rows & 31).view(
            np.uint32
        )
        return self._last_run_before.take(word_indices) + np.bitwise_count(prefix_bits)

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of positions, stopping at string boundaries."""
        max_lengths = np.minimum(self._remaining[left], self._remaining[right])
        lengths = np.zeros(len(left), np.int32)
        active_pairs = np.arange(len(left))
        offset = 0
        while len(active_pairs):
            diff_bits = (
                self._text[left[active_pairs] + offset]
                ^ self._text[right[active_pairs] + offset]
            )
            lengths[active_pairs] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            offset += 8
            active_pairs = active_pairs[
                (diff_bits == 0) & (max_lengths[active_pairs] > offset)
            ]
        return np.minimum(lengths, max_lengths)

    def _matches_at_run_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return LCP lengths after an LF step: with the row above for a run's first row, and below for its last.

        The neighbouring row maps from the closest boundary of the nearest run of the same symbol, which is sampled.
        """
        prev_runs = self._by_symbol[:-1]
        next_runs = self._by_symbol[1:]
        same_symbol = self.symbols[prev_runs] == self.symbols[next_runs]
        prev_runs = prev_runs[same_symbol]
        next_runs = next_runs[same_symbol]
        lcp_above, lcp_below = np.zeros((2, len(self.symbols)), np.int32)
        lcp_above[next_runs] = lcp_below[prev_runs] = 1 + self._common_lengths(
            self.tail_samples[prev_runs], self.head_samples[next_runs]
        )
        return lcp_above, lcp_below

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte offset, the length of the longest substring starting there that also occurs elsewhere.

        All strings are scanned backwards in lockstep. Within a run, an LF step preserves both neighbours and
        extends both LCP lengths by one, so a lookup is only needed at run boundaries.
        """
        runs = np.stack(
            [
                self.first_rows,
                self.lengths - 1,
                self.targets,
                *self._matches_at_run_ends(),
            ],
            axis=1,
        )
        runs = runs.astype(np.int32)
        string_lengths = np.diff(self._offsets)
        # Terminators sort first, in string order, so each string's index is also its starting row.
        rows = np.argsort(-string_lengths).astype(np.int32)
        ends = self._offsets[1:][rows]
        steps = np.arange(1, string_lengths.max() + 1)
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(self._offsets[-1], np.int32)
        for step, num_active in zip(
            steps.tolist(),
            np.searchsorted(-string_lengths[rows], -steps, "right").tolist(),
        ):
            rows = rows[:num_active]
            run_start, last_offset, lf_target, head_lcp, tail_lcp = runs.take(
                self._runs_of(rows), axis=0
            ).T
            offset_in_run = rows - run_start
            lcp_above = np.where(
                offset_in_run == 0, head_lcp, lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                offset_in_run == last_offset, tail_lcp, lcp_below[:num_active] + 1
            )
            rows = lf_target + offset_in_run
            match_lengths[ends[:num_active] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths
