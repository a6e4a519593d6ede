"""Column expressions for loan outcomes, scores and decisions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

from lendlens.columns import TARGET
from lendlens.functions.numeric import as_column, total
from lendlens.policy import DECISION_THRESHOLD, TARGETS, BusinessTargets

APPROVE, REJECT = "approve", "reject"
_SCORE_SCALE = 1e12


def is_labelled() -> Column:
    """Return whether the row has a known outcome: 1 (defaulted) or 0 (repaid)."""
    return col(TARGET).isin(0, 1)


def is_defaulted() -> Column:
    """Return whether the applicant defaulted, or null if the outcome is unknown."""
    return col(TARGET) == 1


def is_repaid() -> Column:
    """Return whether the applicant repaid, or null if the outcome is unknown."""
    return col(TARGET) == 0


def valid_score_or_null(score: Column | str) -> Column:
    """Return the score if it is in [0, 1], otherwise null. Failed scoring calls are logged as -1."""
    score = as_column(score)
    return when(score.between(0.0, 1.0), score)


def quantize_score(score: Column | str) -> Column:
    """Round a score to 12 decimals so floating-point noise does not break ties. `round` is much slower than `rint`."""
    return rint(as_column(score) * _SCORE_SCALE) / _SCORE_SCALE


def ensemble_score(scores: Sequence[Column | str]) -> Column:
    """Return the unweighted mean of the model probabilities, or null if any is null."""
    return total(as_column(score) for score in scores) / len(scores)


def decision(
    score: Column | str, threshold: Column | float = DECISION_THRESHOLD
) -> Column:
    """Return 'reject' at or above the threshold, 'approve' below it, or null if either input is null."""
    score = as_column(score)
    return when(score >= threshold, REJECT).when(score < threshold, APPROVE)


def meets_targets(
    approval_rate: Column, default_rate: Column, targets: BusinessTargets = TARGETS
) -> Column:
    """Return whether the minimum approval rate and maximum default rate targets are both met."""
    return (approval_rate >= targets.min_approval_rate) & (
        default_rate <= targets.max_default_rate
    )
