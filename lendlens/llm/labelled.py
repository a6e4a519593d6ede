"""Size-bounded sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    length,
    lit,
    xxhash64,
)

from lendlens.llm.documents import text_bytes
from lendlens.llm.sampling import bottom_k_sample
from lendlens.llm.staging import staging


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split used for evaluation; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


@dataclass(frozen=True)
class LabelledSample:
    """Distinct texts, their labels, and the smoothed positive rate across all labelled documents."""

    texts: list[bytes]
    labels: np.ndarray
    base_rate: float

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def weights(self) -> np.ndarray:
        """Sample weights with a mean of 1 that restore the original class proportions."""
        positive_rate = self.labels.mean()
        return np.where(
            self.labels == 1,
            self.base_rate / positive_rate,
            (1 - self.base_rate) / (1 - positive_rate),
        )


def draw_sample(
    docs: DataFrame, labels: DataFrame, target: str, max_documents: int, max_bytes: int
) -> LabelledSample:
    """Sample whole texts in id hash order, giving each class at most half of the document and byte budgets.

    Rows of `labels` with a null `doc_id`, or a `target` other than 0 or 1, are ignored. If a document or a text
    has both labels, 1 takes precedence. Only the sampled ids are broadcast, so no text is shuffled.
    """
    labelled = labels.filter(col("doc_id").isNotNull() & col(target).isin(0, 1))
    labelled = labelled.groupBy("doc_id").agg(
        F.max(col(target).cast("int")).alias("label")
    )
    with staging(docs.sparkSession, "labelled") as stage:
        labelled = stage(
            labelled.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
                "draw", xxhash64("doc_id")
            )
        )
        total, n_positive = labelled.agg(
            F.count("*"), count_if(col("label") == 1)
        ).first()
        class_samples = [
            bottom_k_sample(
                labelled.filter(col("label") == label),
                count,
                col("draw"),
                max_documents // 2,
            )
            for label, count in enumerate([total - n_positive, n_positive])
        ]
        sampled = docs.select("doc_id", text_bytes().alias("text")).join(
            broadcast(class_samples[0].union(class_samples[1])), "doc_id"
        )
        sampled = stage(sampled.filter(length("text") <= max_bytes // 2))
        sizes = sorted(
            sampled.groupBy("draw", "label").agg(F.sum(length("text") + 1)).collect()
        )

        examples: dict[bytes, int] = {}
        for label in (0, 1):
            id_hashes, byte_counts = (
                np.array(
                    [
                        (id_hash, size)
                        for id_hash, row_label, size in sizes
                        if row_label == label
                    ],
                    np.int64,
                )
                .reshape(-1, 2)
                .T
            )
            for cutoff in id_hashes[np.cumsum(byte_counts) <= max_bytes // 2][
                -1:
            ].tolist():
                texts = (
                    sampled.filter((col("label") == label) & (col("draw") <= cutoff))
                    .select("draw", "text")
                    .collect()
                )
                examples |= {bytes(text): label for _, text in sorted(texts)}
    return LabelledSample(
        list(examples),
        np.array(list(examples.values()), np.int64),
        (n_positive + 1) / (total + 2),
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
