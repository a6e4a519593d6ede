"""Feature bundling: several features share one histogram, so each row needs only one update for all of them.

Flags, categoricals, counts and mostly missing features have most of their rows in the first few bins (the head).
The head bins of several such features are packed into one code. Only rows in the remaining bins (the tail) are
accumulated per feature.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

MAX_CODES = 512
# Measured in full passes over the rows: the cost of treating every row as a tail row, and the per-feature cost limit.
_TAIL_COST = 1.6
_MAX_COST = 0.95
_SAMPLED_ROWS = 1000


class Tail(NamedTuple):
    """The indices and bins of the rows that fall outside a feature's head."""

    rows: np.ndarray
    bins: np.ndarray


@dataclass(frozen=True)
class Bundle:
    """Bundled features and their head sizes in bins. Tail rows are encoded as if they were in bin 0."""

    heads: dict[int, int]

    @property
    def width(self) -> int:
        """The number of possible codes."""
        return math.prod(self.heads.values())

    @cached_property
    def memberships(self) -> dict[int, np.ndarray]:
        """A one-hot (code, bin) matrix for each feature, mapping per-code sums to sums over its head bins."""
        bins = np.unravel_index(np.arange(self.width), list(self.heads.values()))
        return {
            feature: np.eye(size)[idx]
            for (feature, size), idx in zip(self.heads.items(), bins, strict=True)
        }

    def encode(self, bins: np.ndarray) -> tuple[np.ndarray, dict[int, Tail]]:
        """Encode a (feature, row) bin matrix, returning the codes and any non-empty tails."""
        codes = np.zeros(bins.shape[1], np.uint16)
        tails = {}
        for feature, head_size in self.heads.items():
            feature_bins = bins[feature]
            (rows,) = (in_tail := feature_bins >= head_size).nonzero()
            if len(rows):
                tails[feature], feature_bins = Tail(
                    rows, feature_bins.take(rows)
                ), feature_bins * (~in_tail).view(np.uint8)
            codes *= head_size
            codes += feature_bins
        return codes, tails


class BundledRows(NamedTuple):
    """An encoded batch of rows: one code array per bundle, plus tails keyed by feature."""

    codes: list[np.ndarray]
    tails: dict[int, Tail]


def encode_bundles(bundles: Sequence[Bundle], bins: np.ndarray) -> BundledRows:
    """Encode a (feature, row) bin matrix with each of the given bundles."""
    encoded = [bundle.encode(bins) for bundle in bundles]
    return BundledRows(
        [codes for codes, _ in encoded],
        dict(item for _, tails in encoded for item in tails.items()),
    )


def choose_bundles(bins: np.ndarray) -> list[Bundle]:
    """Choose bundles for a (feature, row) bin matrix. Bundling never affects the sums, so a small sample suffices."""
    head_sizes = {}
    for feature, sample in enumerate(bins[:, :: 1 + bins.shape[1] // _SAMPLED_ROWS]):
        tail_fractions = 1 - np.bincount(sample, minlength=2).cumsum()[1:] / max(
            1, len(sample)
        )
        costs = (
            np.log(2 + np.arange(len(tail_fractions))) / math.log(MAX_CODES)
            + _TAIL_COST * tail_fractions
        )
        if (
            costs.min() < _MAX_COST
            and (head_size := 2 + int(costs.argmin())) <= MAX_CODES // 8
        ):
            head_sizes[feature] = head_size
    groups: list[dict[int, int]] = []
    for feature in sorted(head_sizes, key=head_sizes.get, reverse=True):
        groups_with_capacity = [
            group
            for group in groups
            if math.prod(group.values()) * head_sizes[feature] <= MAX_CODES
        ]
        if groups_with_capacity:
            groups_with_capacity[0][feature] = head_sizes[feature]
        else:
            groups.append({feature: head_sizes[feature]})
    return list(map(Bundle, groups))
