"""Cores of near-duplicate vector clusters, whose members are guaranteed to match without pairwise comparison.

Two vectors within half the threshold angle of the same centroid are within that angle of each other. Each core is
therefore a clique whose edge count follows from its size. The centroids only affect how many comparisons are
skipped: any choice of centroids produces valid edges.
"""

import math
from dataclasses import dataclass

import numpy as np

NO_CORE = -1

# These limits cap the number of centroids at 2,048 / 8.
_SAMPLE_ROWS, _LEAST_WITNESSES = 2048, 8
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Cores:
    """Unit-norm centroids and the minimum cosine similarity required for core membership."""

    centres: np.ndarray
    least_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float, least_share: float) -> "Cores":
        """Fit a centroid for each cluster with at least `least_share` of the sample. Expects shuffled unit vectors."""
        sample, centroids = sample[:_SAMPLE_ROWS], []
        adjacency = sample @ sample.T >= threshold
        while (degrees := adjacency.sum(axis=1)).max() >= max(
            _LEAST_WITNESSES, least_share * len(sample)
        ):
            cluster = np.flatnonzero(adjacency[degrees.argmax()])
            vector_sum = sample[cluster].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            adjacency[:, cluster] = adjacency[cluster] = False
        return cls(
            np.reshape(centroids, (-1, sample.shape[1])),
            math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN,
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's core index, or `NO_CORE` if it is outside every core."""
        if not len(self.centres):
            return np.full(len(vectors), NO_CORE)
        similarities = vectors @ self.centres.T
        return np.where(
            similarities.max(axis=1) >= self.least_cosine,
            similarities.argmax(axis=1),
            NO_CORE,
        )
