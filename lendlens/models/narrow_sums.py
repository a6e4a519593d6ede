"""Lossless compression of quantised sums to reduce shuffle size."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np

K = TypeVar("K")


class CompressedSums(NamedTuple):
    """A sparse encoding of an array of sums.

    `filled` is a bitmap of the non-zero cells and `low` holds their low-order bits. `wide` indexes the few values
    that overflow `low`, and `excess` holds the amounts needed to restore them.
    """

    shape: tuple[int, ...]
    filled: np.ndarray
    low: np.ndarray
    wide: np.ndarray
    excess: np.ndarray


class SumCodec(NamedTuple):
    """Encodes sums as integer multiples of `grain`. Most fit in `dtype`; any overflow is stored without loss."""

    grain: float
    dtype: type

    def narrow(self, sums: np.ndarray) -> CompressedSums:
        """Compress the sums for a shuffle."""
        is_nonzero = sums.ravel() != 0
        quantised = (sums.take(np.flatnonzero(is_nonzero)) / self.grain).astype(
            np.int64
        )
        low_bits = quantised.astype(self.dtype)
        overflow_idx = np.flatnonzero(low_bits != quantised)
        return CompressedSums(
            sums.shape,
            np.packbits(is_nonzero),
            low_bits,
            overflow_idx,
            quantised[overflow_idx] - low_bits[overflow_idx],
        )

    def added(
        self, entries: Iterable[tuple[K, CompressedSums]]
    ) -> Iterator[tuple[K, np.ndarray]]:
        """Decompress the entries and sum them by key."""
        totals: dict[K, np.ndarray] = {}
        for key, sums in entries:
            if key not in totals:
                totals[key] = np.zeros(sums.shape, type(self.grain))
            quantised = sums.low.astype(np.int64)
            quantised[sums.wide] += sums.excess
            np.add.at(
                totals[key].ravel(),
                np.flatnonzero(np.unpackbits(sums.filled).view(bool)),
                quantised * self.grain,
            )
        return iter(totals.items())
