"""Feature binning for the tree learners."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, explode, lit

from lendlens.columns import FEATURE_VALUES
from lendlens.models.trees import Tree, to_feature_matrix
from lendlens.operators.quantiles import find_values_at_ranks
from lendlens.operators.reshape import POSITION, explode_values
from lendlens.session import run_in_parallel, ship_package

# Bin indices still fit in one byte once the missing-value bin is added.
MAX_BINS = 255
# Bin 0 of every feature is reserved for missing values.
MISSING_BIN = 0


def _partition_distinct_values(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's distinct finite values in a partition, or null if there are more than `limit`."""
    distinct = defaultdict(lambda: np.empty(0))
    for batch in batches:
        for position, values in enumerate(to_feature_matrix(batch[FEATURE_VALUES])):
            if len(distinct[position]) <= limit:
                distinct[position] = np.union1d(
                    distinct[position], values[np.isfinite(values)]
                )
    if distinct:
        value_lists = pa.array(
            [v if len(v) <= limit else None for v in distinct.values()],
            pa.list_(pa.float64()),
        )
        yield pa.record_batch({POSITION: list(distinct), "listed": value_lists})


def _collect_low_cardinality_values(
    encoded: DataFrame, limit: int
) -> dict[int, list[float]]:
    """Collect, in one scan, the distinct finite values of each feature that has at most `limit` of them."""
    partials_df = encoded.select(FEATURE_VALUES).mapInArrow(
        partial(_partition_distinct_values, limit=limit),
        f"{POSITION} bigint, listed array<double>",
    )
    distinct_df = partials_df.select(
        POSITION, explode(coalesce("listed", array(lit(None)))).alias("value")
    ).distinct()
    by_feature_df = distinct_df.groupBy(POSITION).agg(
        collect_list("value").alias("listed"), F.count("*").alias("found")
    )
    return dict(
        by_feature_df.filter(f"found = size(listed) AND found <= {limit}")
        .drop("found")
        .collect()
    )


def _compute_exact_quantiles(values: DataFrame, parts: int) -> dict[int, list[float]]:
    """Return the upper bounds of `parts` equal-frequency bins for each feature.

    Unlike approximate quantiles, these are deterministic across runs.
    """

    def get_quantile_ranks(counts: Mapping[int, int]) -> dict[int, set[int]]:
        return {
            key: {-(-count * part // parts) for part in range(1, parts + 1)}
            for key, count in counts.items()
        }

    by_feature = find_values_at_ranks(
        values, POSITION, col("value"), get_quantile_ranks
    )
    return {
        position: list(quantiles.at_rank.values())
        for position, quantiles in by_feature.items()
    }


@dataclass(frozen=True)
class Bins:
    """The lower bin edges of each feature, in ascending order."""

    starts: Sequence[np.ndarray]

    @classmethod
    def learn(cls, encoded: DataFrame, num_features: int, max_bins: int) -> "Bins":
        """Fit one bin per distinct value, however rare, if `max_bins` allows; otherwise fit equal-frequency bins."""
        ship_package(encoded.sparkSession)
        values_df = explode_values(encoded, FEATURE_VALUES).filter(
            "abs(value) < double('inf')"
        )
        scans = [
            partial(_compute_exact_quantiles, values_df, max_bins),
            partial(_collect_low_cardinality_values, encoded, max_bins),
        ]
        quantiles, distinct = run_in_parallel(encoded.sparkSession, scans)
        upper_edges = (
            sorted(set((quantiles | distinct).get(position, ())))[:-1]
            for position in range(num_features)
        )
        return cls([np.nextafter([-np.inf, *edges], np.inf) for edges in upper_edges])

    @property
    def widths(self) -> np.ndarray:
        """The number of bins per feature, including the missing-value bin."""
        return np.array([len(starts) + 1 for starts in self.starts])

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(self.widths.max() - 1)

    def assign(self, matrix: np.ndarray) -> np.ndarray:
        """Map a (feature, row) matrix of values to bin indices."""
        bins = [
            np.searchsorted(starts[1:], row, "right") + 1
            for starts, row in zip(self.starts, matrix, strict=True)
        ]
        return np.where(np.isnan(matrix), MISSING_BIN, bins).astype(self.dtype)

    def unbinned(self, tree: Tree) -> Tree:
        """Return a copy of the tree with its thresholds converted from bin indices to feature values."""
        threshold = tree.threshold.copy()
        for node in tree.inner:
            threshold[node] = self.starts[tree.feature[node]][int(threshold[node]) - 1]
        return replace(tree, threshold=threshold)
