"""Credit policy: the available models, the production model, decision thresholds and business targets."""

from dataclasses import dataclass

LINEAR, FOREST, DEPTHWISE, LEAFWISE = MODELS = ("lr", "rf", "xgb", "lgb")
ENSEMBLE = "ensemble"
PRODUCTION_MODEL = DEPTHWISE

# An applicant is rejected when the probability of default is at or above this threshold.
DECISION_THRESHOLD = 0.8
# Candidates for selecting a new decision threshold, in percent.
CANDIDATE_THRESHOLDS = tuple(range(10, 100, 5))
# Thresholds used in the validation reports, in percent.
MIDPOINT_THRESHOLDS = (50,)
TRADEOFF_THRESHOLDS = tuple(range(10, 90, 5))

# Fraction of the loan amount lost on default. This is a planning assumption, as the tables have no recovery data.
LOSS_GIVEN_DEFAULT = 0.45

SENSITIVE_FEATURES = ("code_gender",)
SEED = 42


@dataclass(frozen=True)
class BusinessTargets:
    """Constraints that a decision threshold must satisfy simultaneously."""

    min_approval_rate: float = 0.7
    max_default_rate: float = 0.07


TARGETS = BusinessTargets()
