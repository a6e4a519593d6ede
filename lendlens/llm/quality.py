"""Document quality classifier using attention-based multiple instance learning on document-level labels.

Each document is a bag of passages. Passages are encoded and pooled with gated attention before scoring, so a
single low-quality passage can determine the score of a long document. The model is trained on a bounded sample
and has a few thousand parameters; scoring is a single scan without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendlens.llm.arrays import (
    list_array,
    lengths_to_offsets,
    sizes,
    iter_weighted_slices,
)
from lendlens.llm.attention import GatedAttention, train_attention
from lendlens.llm.documents import annotate
from lendlens.llm.labelled import LabelledSample, draw_sample, sigmoid
from lendlens.llm.passages import extract_passage_features

_BATCH_BYTES = 1 << 19
# Prevents standardisation from amplifying noise in features with near-zero variance.
_MIN_STD = 0.15


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling parameters and an attention network. Predicts the label base rate if `network` is None."""

    base_rate: float
    network: GatedAttention | None = None
    centres: np.ndarray | None = None
    spreads: np.ndarray | None = None

    @classmethod
    def from_sample(
        cls, sample: LabelledSample, hidden: int = 32, steps: int = 1000, seed: int = 42
    ) -> "QualityModel":
        """Fit a model on a labelled sample. Training is deterministic for a given sample and seed."""
        if not sample.has_both_labels:
            return cls(sample.base_rate)
        texts = pa.array(sample.texts, pa.binary())
        feature_batches = (
            extract_passage_features(texts[batch_slice])
            for batch_slice in iter_weighted_slices(sizes(texts), _BATCH_BYTES)
        )
        features, passage_counts = map(np.concatenate, zip(*feature_batches))
        means = features.mean(axis=0)
        stds = np.maximum(features.std(axis=0), _MIN_STD)
        network = train_attention(
            (features - means) / stds,
            passage_counts,
            sample.labels,
            hidden,
            steps,
            seed,
        )
        # Training is class-balanced, so adjust the bias to restore the class prior.
        network.parameters["bias"] += np.log(sample.base_rate / (1 - sample.base_rate))
        return cls(sample.base_rate, network, means, stds)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's probability of label 1 and its per-passage attention weights."""
        features, passage_counts = extract_passage_features(texts)
        if self.network is None:
            scores = np.full(len(texts), self.base_rate)
            attention = np.repeat(1 / passage_counts, passage_counts)
        else:
            output = self.network.forward(
                (features - self.centres) / self.spreads, passage_counts
            )
            scores = sigmoid(output.log_odds)
            attention = output.attention
        return scores, list_array(
            attention.astype(np.float32), lengths_to_offsets(passage_counts)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    target: str = "quality",
    max_documents: int = 8000,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Fit on a sample capped at `max_documents` texts and `max_bytes` total. See `draw_sample` for label edge cases."""
    return QualityModel.from_sample(
        draw_sample(docs, labels, target, max_documents, max_bytes)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, `predicted` and `attention` (passage weights in document order) to every row.

    The full text is the only model input, so ids may be null or duplicated and identical texts get the same score.
    Null text is treated as empty. Existing columns are preserved unless an output column has the same name.
    Empty input returns no rows.
    """
    scored_df = annotate(
        docs, model.judge, "score double, attention array<float>", _BATCH_BYTES
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
