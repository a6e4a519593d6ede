"""Deterministic splits, folds and samples with exact sizes.

Each applicant is assigned a seeded hash of their ID, which is unique per ID and independent of row
order and partitioning. A split is defined by hash thresholds within each class. Finding the
thresholds takes a few aggregation scans over ID and target, and applying them is a row-wise
comparison, so the full rows are never shuffled or sorted.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, when, xxhash64

from lendlens.columns import CUSTOMER_ID, FIT, FOLD, SUBSET, TARGET, VALIDATION
from lendlens.functions.credit import is_defaulted, is_labelled
from lendlens.functions.numeric import total
from lendlens.operators.quantiles import find_values_at_ranks
from lendlens.policy import SEED

CLASSES = (0, 1)
VALIDATION_SHARE = Fraction(1, 5)
FOLDS = 5
EXPLANATION_SAMPLE_SIZE = 1000
# Oversampling to twice the sample size plus this margin keeps the probability of too few candidates below 1e-80.
_SPARE_CANDIDATES = 500

ClassSizes = Mapping[int, int]


def sampling_hash(salt: str, seed: int = SEED) -> Column:
    """Return a seeded 64-bit hash of the customer ID. Different salts give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), col(CUSTOMER_ID).cast("bigint"))


def count_classes(rows: DataFrame) -> ClassSizes:
    """Count repayers (0) and defaulters (1)."""
    return dict.fromkeys(CLASSES, 0) | dict(
        rows.filter(is_labelled()).groupBy(TARGET).count().collect()
    )


def _split_classes_by_rank(
    rows: DataFrame,
    hash_col: Column,
    rank_selector: Callable[[ClassSizes], Mapping[int, list[int]]],
) -> tuple[Column, ClassSizes]:
    """Split each class after the selected hash ranks, and return a 0-based split index column and the class sizes."""

    def get_boundary_ranks(counts: ClassSizes) -> dict[int, list[int]]:
        ranks = rank_selector({target: counts.get(target, 0) for target in CLASSES})
        return {target: [rank for rank in ranks[target] if rank] for target in CLASSES}

    quantiles_by_class = find_values_at_ranks(
        rows, TARGET, hash_col, get_boundary_ranks
    )
    sizes = {target: quantiles_by_class[target].count for target in CLASSES}

    def get_split_index(target: int) -> Column:
        boundary_checks = (
            hash_col > quantiles_by_class[target].at_rank[rank] if rank else lit(True)
            for rank in rank_selector(sizes)[target]
        )
        return total(is_above.cast("int") for is_above in boundary_checks)

    return when(is_defaulted(), get_split_index(1)).otherwise(get_split_index(0)), sizes


def stratified_split(
    rows: DataFrame, share: Fraction = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign each labelled row a `subset` of 'fit' or 'validation', stratified by target.

    The validation size is `share` of all labelled rows, rounded up. Per-class sizes may round up or down.
    """

    def get_validation_sizes(sizes: ClassSizes) -> dict[int, list[int]]:
        exact_sizes = {target: share * size for target, size in sizes.items()}
        remainder = math.ceil(sum(exact_sizes.values())) - sum(
            map(math.floor, exact_sizes.values())
        )
        classes_to_round_up = sorted(
            CLASSES, key=lambda target: -(exact_sizes[target] % 1)
        )[:remainder]
        return {
            target: [math.floor(exact_sizes[target]) + (target in classes_to_round_up)]
            for target in CLASSES
        }

    labelled_df = rows.filter(is_labelled())
    split_index, _ = _split_classes_by_rank(
        labelled_df, sampling_hash("split", seed), get_validation_sizes
    )
    return labelled_df.withColumn(
        SUBSET, when(split_index == 0, VALIDATION).otherwise(FIT)
    )


def stratified_folds(
    rows: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign each labelled row a 0-based `fold`. Fold sizes differ by at most one, per class and overall."""

    def get_fold_boundaries(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            target: [
                fold * (size // folds) + min(fold, size % folds)
                for fold in range(1, folds)
            ]
            for target, size in sizes.items()
        }

    labelled_df = rows.filter(is_labelled())
    split_index, sizes = _split_classes_by_rank(
        labelled_df, sampling_hash("folds", seed), get_fold_boundaries
    )
    # Offset the defaulters so their larger folds follow the repayers' larger folds, balancing total fold sizes.
    return labelled_df.withColumn(
        FOLD, (split_index + col(TARGET) * (sizes[0] % folds)) % folds
    )


def sample(
    rows: DataFrame, size: int = EXPLANATION_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample without replacement the `size` applicants with the lowest hashes, or all if there are fewer.

    Hashes are uniformly distributed, so rows far above the expected cutoff are filtered out before the
    final sort. Otherwise, every partition would send `size` rows to a single task.
    """
    hash_col = sampling_hash("sample", seed)
    candidate_fraction = Fraction(2 * size + _SPARE_CANDIDATES, rows.count() or 1)
    max_hash = math.floor(min(candidate_fraction, 1) * (2**64 - 1)) - 2**63
    return rows.filter(hash_col <= max_hash).orderBy(hash_col).limit(size)


def summarize_subsets(split_df: DataFrame) -> DataFrame:
    """Compute the row count and default rate of each subset."""
    return split_df.groupBy(SUBSET).agg(
        count("*").alias("applicants"), avg(TARGET).alias("default_rate")
    )


def balanced_weights(sizes: ClassSizes) -> tuple[float, float]:
    """Return class weights that give both classes equal total weight, with row weights summing to the row count."""
    repayer_weight, defaulter_weight = (
        sum(sizes.values()) / (2 * max(sizes[target], 1)) for target in CLASSES
    )
    return repayer_weight, defaulter_weight


def ratio_weights(sizes: ClassSizes) -> tuple[float, float]:
    """Return class weights that keep repayers at 1 and scale defaulters to the same total weight."""
    return 1.0, sizes[0] / max(sizes[1], 1)


def class_weight(weights: tuple[float, float]) -> Column:
    """Return a column with each row's class weight."""
    return when(is_defaulted(), weights[1]).otherwise(weights[0])
