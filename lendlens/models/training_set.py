"""Split, encode and checkpoint labelled applicants once, for reuse across models."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from lendlens.columns import (
    CUSTOMER_ID,
    FIT,
    FOLD,
    SUBSET,
    TARGET,
    VALIDATION,
    FEATURE_VALUES,
)
from lendlens.errors import TrainingError
from lendlens.functions import sql
from lendlens.models.binned_rows import Block, memoise_thread_safe, build_packed_blocks
from lendlens.models.bins import Bins
from lendlens.models.preparation import Preparation
from lendlens.operators.sampling import CLASSES, ClassSizes, stratified_split
from lendlens.policy import SEED
from lendlens.session import run_in_parallel
from lendlens.sources.storage import checkpoint_reliably


def _count_subset_classes(rows: DataFrame) -> dict[str, ClassSizes]:
    class_counts = {subset: dict.fromkeys(CLASSES, 0) for subset in (FIT, VALIDATION)}
    for subset, target, count in rows.groupBy(SUBSET, TARGET).count().collect():
        class_counts[subset][target] = count
    return class_counts


def _make_block_loader(
    fit_df: DataFrame, class_counts: ClassSizes, bins: Callable[[int], Bins]
) -> Callable[[int], RDD[Block]]:
    return memoise_thread_safe(
        lambda max_bins: build_packed_blocks(
            fit_df, sum(class_counts.values()), bins(max_bins)
        )
    )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded rows with ID, target and subset, plus preprocessing parameters fitted on the training rows.

    `bins` and `blocks` (the binned training rows) take the maximum number of bins per feature. They are computed
    lazily on first use and cached for subsequent tree learners.
    """

    rows: DataFrame
    sizes: dict[str, ClassSizes]
    preparation: Preparation
    bins: Callable[[int], Bins]
    blocks: Callable[[int], RDD[Block]]

    @classmethod
    def split(
        cls,
        gold_df: DataFrame,
        features: Sequence[str] | None = None,
        keep: Sequence[str] = (),
        seed: int = SEED,
    ) -> "TrainingSet":
        """Split materialised gold rows 80/20 and preprocess them. Each subset must contain both classes."""
        training_set = cls.of(stratified_split(gold_df, seed=seed), features, keep)
        training_set.require_both_classes(FIT, VALIDATION)
        return training_set

    @classmethod
    def of(
        cls,
        split_df: DataFrame,
        features: Sequence[str] | None = None,
        keep: Sequence[str] = (),
    ) -> "TrainingSet":
        """Preprocess labelled rows that have a `subset` column. Validation rows are never used for fitting."""
        is_fit = col(SUBSET) == FIT
        encoder = Preparation.learn_codes(split_df.filter(is_fit), features)
        encoded_df = checkpoint_reliably(
            encoder.encode(split_df, CUSTOMER_ID, TARGET, *keep, SUBSET)
        )
        fit_df = encoded_df.filter(is_fit)
        scans = [
            partial(encoder.learn_figures, fit_df),
            partial(_count_subset_classes, encoded_df),
        ]
        preparation, class_counts = run_in_parallel(encoded_df.sparkSession, scans)
        bins = memoise_thread_safe(partial(Bins.learn, fit_df, len(encoder.features)))
        return cls(
            encoded_df,
            class_counts,
            preparation,
            bins,
            _make_block_loader(fit_df, class_counts[FIT], bins),
        )

    def redivided(self, rows: DataFrame) -> "TrainingSet":
        """Return a copy over some of this set's rows with `subset` reassigned, reusing the preprocessing and bins."""
        resplit = replace(self, rows=rows, sizes=_count_subset_classes(rows))
        return replace(
            resplit,
            blocks=_make_block_loader(resplit.fit, resplit.sizes[FIT], self.bins),
        )

    def holding_out(self, fold: int) -> "TrainingSet":
        """Hold out one `fold` of the training rows for validation. All folds mask the same binned rows."""
        resplit = self.redivided(
            self.fit.withColumn(
                SUBSET, when(col(FOLD) == fold, VALIDATION).otherwise(FIT)
            )
        )
        mask_fold = partial(Block.without_fold, fold=fold)
        return replace(
            resplit, blocks=lambda max_bins: self.blocks(max_bins).map(mask_fold)
        )

    def with_features(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy equivalent to preprocessing only `features`, without another pass over the data."""
        positions = [self.preparation.features.index(name) for name in features]
        return replace(
            self,
            rows=self.rows.withColumn(
                FEATURE_VALUES,
                expr(sql.array_expr(f"{FEATURE_VALUES}[{i}]" for i in positions)),
            ),
            preparation=self.preparation.only(positions),
            bins=lambda max_bins: Bins(
                [self.bins(max_bins).starts[i] for i in positions]
            ),
            blocks=lambda max_bins: self.blocks(max_bins).map(
                lambda block: replace(block, bins=block.bins[positions])
            ),
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def fit(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(col(SUBSET) == FIT)

    @property
    def validation(self) -> DataFrame:
        """The held-out validation rows."""
        return self.rows.filter(col(SUBSET) == VALIDATION)

    def count(self, subset: str) -> int:
        """Return the number of rows in the subset."""
        return sum(self.sizes[subset].values())

    def has_both_classes(self, *subsets: str) -> bool:
        """Return whether every given subset contains both defaulters and non-defaulters."""
        return all(count for subset in subsets for count in self.sizes[subset].values())

    def require_both_classes(self, *subsets: str) -> None:
        """Raise `TrainingError` unless every given subset contains both classes."""
        if not self.has_both_classes(*subsets):
            raise TrainingError(
                f"Both classes must occur among the {' and '.join(subsets)} rows; found {self.sizes}."
            )
