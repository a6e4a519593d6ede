"""Compute the exact validation ROC-AUC after each boosting round.

Using one row per applicant and round would make Spark sort hundreds of times the size of the validation set.
Instead, each batch of applicants emits one sorted array per round and score range (bucket). Pairs within a bucket
are counted after the shuffle, and pairs across buckets are derived from the bucket totals.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from lendlens.columns import TARGET, FEATURE_VALUES
from lendlens.functions.credit import is_labelled
from lendlens.models.trees import (
    Tree,
    to_feature_matrix,
    predict_leaf_values,
    build_routing_grid,
)
from lendlens.operators.sampling import CLASSES
from lendlens.session import ship_package
from lendlens.sources.storage import ensure_checkpoint_folder

SCORES_PER_TASK = 2_000_000
SAMPLES_PER_SLICE = 100
MEASUREMENTS_PER_CHECKPOINT = 16


class _Batch(NamedTuple):
    """A batch of applicants: targets, (feature, row) values, and (round, row) log-odds for the latest rounds."""

    target: np.ndarray
    values: np.ndarray
    log_odds: np.ndarray

    def advanced(self, trees: Sequence[Tree]) -> "_Batch":
        """Return a copy of the batch with the cumulative log-odds after each additional tree."""
        increments = [
            self.log_odds[-1],
            *predict_leaf_values(trees, build_routing_grid(self.values)),
        ]
        return self._replace(log_odds=np.cumsum(increments, axis=0)[1:])


class _Run(NamedTuple):
    """A sorted run of distinct scores, ascending, with the applicant count for each.

    Adjacent scores share their leading bits, so their bit patterns are delta-encoded in `steps`, indexed
    (byte, score). Shuffle compression then almost entirely eliminates the high bytes.
    """

    steps: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, scores: np.ndarray, counts: np.ndarray) -> "_Run":
        """Build a run by delta-encoding the sorted scores."""
        return cls(
            np.diff(scores.view(np.int64), prepend=0)
            .view(np.uint8)
            .reshape(-1, 8)
            .T.copy(),
            counts,
        )

    def scores(self) -> np.ndarray:
        """Decode the scores losslessly."""
        return (
            np.stack(list(self.steps), axis=1)
            .ravel()
            .view(np.int64)
            .cumsum()
            .view(np.float64)
        )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numpy_batch = _Batch(
            batch[TARGET].to_numpy(),
            to_feature_matrix(batch[FEATURE_VALUES]),
            np.zeros((1, len(batch))),
        )
        yield pa.record_batch({"batch": [pickle.dumps(numpy_batch)]})


def _split_scores(scores: np.ndarray, cuts: np.ndarray) -> Iterator[_Run]:
    unique_scores, counts = np.unique(scores, return_counts=True)
    offsets = np.searchsorted(unique_scores, cuts)
    return map(
        _Run.of,
        np.split(unique_scores, offsets),
        np.split(counts.astype(np.min_scalar_type(len(scores))), offsets),
    )


def _iter_score_runs(
    batch: _Batch, cuts: np.ndarray
) -> Iterator[tuple[tuple[int, int], tuple[_Run, _Run]]]:
    """Yield the batch's repayer and defaulter score runs, keyed by (round, bucket)."""
    class_masks = [batch.target == target for target in CLASSES]
    for round_idx, scores in enumerate(batch.log_odds):
        runs_by_class = (
            _split_scores(scores[mask], cuts[round_idx]) for mask in class_masks
        )
        for bucket_idx, runs in enumerate(zip(*runs_by_class, strict=True)):
            yield (round_idx, bucket_idx), runs


def _compute_slice_totals(runs: Iterable[tuple[_Run, _Run]]) -> tuple[int, int, int]:
    """Count a bucket's repayers, defaulters and weighted pairs (2 if the defaulter scores higher, 1 if tied)."""
    repaid_runs, default_runs = zip(*runs, strict=True)
    scores, indices = np.unique(
        np.concatenate([run.scores() for run in default_runs]), return_inverse=True
    )
    defaults_at_score = np.zeros(len(scores) + 1, np.int64)
    np.add.at(
        defaults_at_score,
        indices,
        np.concatenate([run.counts for run in default_runs], dtype=np.int64),
    )
    scores = np.append(scores, np.nan)
    defaults_at_or_above = defaults_at_score[::-1].cumsum()[::-1]
    weighted_pairs = 0
    for run in repaid_runs:
        indices = np.searchsorted(scores, run_scores := run.scores())
        weighted_pairs += int(
            (
                2 * defaults_at_or_above[indices]
                - defaults_at_score[indices] * (scores[indices] == run_scores)
            )
            @ run.counts
        )
    return (
        sum(int(run.counts.sum()) for run in repaid_runs),
        int(defaults_at_or_above[0]),
        weighted_pairs,
    )


def _compute_auc(bucket_totals: Iterable[tuple[int, int, int]]) -> float | None:
    """Compute ROC-AUC from a round's bucket totals in ascending score order; None if either class is absent."""
    repayers = defaulters = weighted_pairs = 0
    for bucket_repayers, bucket_defaulters, bucket_weighted_pairs in bucket_totals:
        weighted_pairs += bucket_weighted_pairs + 2 * bucket_defaulters * repayers
        repayers = repayers + bucket_repayers
        defaulters = defaulters + bucket_defaulters
    return (
        weighted_pairs / (2.0 * defaulters * repayers)
        if defaulters and repayers
        else None
    )


class ValidationEvaluator:
    """Incremental evaluator for `row_count` encoded rows. Caches log-odds so each evaluation applies only new trees."""

    def __init__(self, encoded: DataFrame, row_count: int):
        ship_package(encoded.sparkSession)
        ensure_checkpoint_folder(encoded.sparkSession)
        serialized_df = (
            encoded.filter(is_labelled())
            .select(TARGET, FEATURE_VALUES)
            .mapInArrow(_serialize_batches, "batch binary")
        )
        self._batches = serialized_df.rdd.map(lambda row: pickle.loads(row.batch))
        self._count = max(1, row_count)
        self._measurements = 0

    def auc_after_each(self, trees: Sequence[Tree]) -> list[float]:
        """Return the exact ROC-AUC after each additional tree. Tied pairs count as 0.5."""
        previous_batches = self._batches
        self._batches = previous_batches.map(
            partial(_Batch.advanced, trees=trees)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        self._measurements += 1
        if self._measurements % MEASUREMENTS_PER_CHECKPOINT == 0:
            self._batches.checkpoint()

        num_buckets, num_partitions = (
            math.ceil(num_rounds * self._count / SCORES_PER_TASK)
            for num_rounds in (1, len(trees))
        )
        runs = self._batches.flatMap(
            partial(_iter_score_runs, cuts=self._cuts(len(trees), num_buckets))
        )
        totals_rdd = runs.groupByKey(
            num_partitions, lambda key: key[0] * num_buckets + key[1]
        ).mapValues(_compute_slice_totals)
        totals_by_round = defaultdict(list)
        for (round_idx, _), totals in sorted(totals_rdd.collect()):
            totals_by_round[round_idx].append(totals)
        totals_rdd.cleanShuffleDependencies()
        previous_batches.unpersist()
        return [_compute_auc(totals) for totals in totals_by_round.values()]

    def close(self) -> None:
        """Unpersist the cached batches."""
        self._batches.unpersist()

    def _cuts(self, num_rounds: int, num_buckets: int) -> np.ndarray:
        """Estimate each round's bucket boundaries from a sample. They only affect load balancing across tasks."""
        if num_buckets == 1:
            return np.empty((num_rounds, 0))
        stride = math.ceil(SCORES_PER_TASK / SAMPLES_PER_SLICE)
        sample = np.hstack(
            self._batches.map(lambda batch: batch.log_odds[:, ::stride]).collect()
        )
        return np.quantile(
            sample, np.arange(1, num_buckets) / num_buckets, axis=1, method="lower"
        ).T
