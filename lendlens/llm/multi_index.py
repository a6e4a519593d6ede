"""An inverted multi-index: one codebook for each half of a vector, and a cell for each pair of codewords.

See Babenko and Lempitsky, "The Inverted Multi-Index".
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 2048
_KMEANS_ITERATIONS = 8
_TRIAL_PAIRS = 5000


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows of any magnitude to unit L2 norm in double precision; all-zero rows are unchanged."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)


def fold_to_width(vectors: np.ndarray, width: int) -> np.ndarray:
    """Return unit vectors of dimension `width`; shorter rows are zero-padded and longer ones wrapped and summed."""
    padded = np.pad(l2_normalise(vectors), ((0, 0), (0, -vectors.shape[1] % width)))
    return l2_normalise(padded.reshape(len(vectors), -1, width).sum(axis=1))


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the squared distances to the codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _find_nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [_distances(batch, codebook).argmin(axis=1) for batch in batches]
    )


def _fit_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with k-means++ seeding, so a dense cluster of near-duplicates does not use up many codewords."""
    seeds = []
    min_sq_distances = np.full(len(points), 4.0)
    while len(seeds) < size and min_sq_distances.sum() > 1e-12:
        seeds.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - seeds[-1]) ** 2).sum(axis=1)
        )
    codebook = np.array(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_codewords(points, codebook)
        sums = np.zeros_like(codebook)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(codebook))
        codebook = sums[counts > 0] / counts[counts > 0, None]
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a probe margin, `slack`: the extra squared distance searched beyond the nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float = 0.0

    @property
    def width(self) -> int:
        return 2 * self.codebooks[0].shape[1]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        codewords: int,
        threshold: float,
        recall: float,
        seed: int = 42,
    ) -> "MultiIndex":
        """Fit on unit vectors of even width, calibrating `slack` to reach `recall` for pairs exactly at the threshold.

        A random sample has too few true pairs for calibration, so synthetic pairs are generated by rotating sampled
        vectors by the threshold angle. Recall is higher for more similar pairs.
        """
        rng = np.random.default_rng(seed)
        index = cls(
            tuple(_fit_codebook(half, codewords, rng) for half in np.hsplit(sample, 2))
        )
        originals = rng.choice(sample, _TRIAL_PAIRS)
        noise = rng.normal(size=originals.shape)
        noise = l2_normalise(
            noise - originals * (noise * originals).sum(axis=1, keepdims=True)
        )
        rotated = threshold * originals + np.sqrt(1 - threshold**2) * noise
        swap = (index.cells(rotated) < index.cells(originals))[:, None]
        queries = np.where(swap, rotated, originals)
        targets = np.where(swap, originals, rotated)
        margins = index._distances_to(
            queries, index.cells(targets)
        ) - index._distances_to(queries, index.cells(queries))
        return replace(index, slack=float(np.quantile(margins, recall)) + 1e-9)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of each vector's nearest cell."""
        first, second = map(
            _find_nearest_codewords, np.hsplit(vectors, 2), self.codebooks
        )
        return first * len(self.codebooks[1]) + second

    def _distances_to(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        first, second = np.divmod(cells, len(self.codebooks[1]))
        return (
            (vectors - np.hstack([self.codebooks[0][first], self.codebooks[1][second]]))
            ** 2
        ).sum(axis=1)

    def traverse(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and cell ids: each vector's nearest cell, then its next nearest, while within `slack`.

        This is the multi-sequence algorithm, vectorised over all rows. With both codebooks sorted by distance, the
        frontier tracks, for each codeword in the first codebook, its nearest unvisited pairing in the second.
        """
        distances = list(map(_distances, np.hsplit(vectors, 2), self.codebooks))
        first_codes, second_codes = (np.argsort(half, axis=1) for half in distances)
        first_dists, second_dists = (np.sort(half, axis=1) for half in distances)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = first_dists + second_dists[:, :1]
        visited = np.zeros(first_dists.shape, np.int32)
        rows = np.arange(len(vectors))
        max_dists = frontier[:, 0] + self.slack
        steps = 0
        while len(rows):
            steps += 1
            best = frontier[rows, :steps].argmin(axis=1)
            within_slack = frontier[rows, best] <= max_dists[rows]
            rows = rows[within_slack]
            best = best[within_slack]
            yield rows, first_codes[rows, best] * len(self.codebooks[1]) + second_codes[
                rows, visited[rows, best]
            ]
            visited[rows, best] += 1
            frontier[rows, best] = (
                first_dists[rows, best] + second_dists[rows, visited[rows, best]]
            )
