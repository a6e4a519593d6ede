"""Operators on the historical score log, which has one `score_<model>` column per model and some invalid scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, struct, when

from lendlens.columns import CUSTOMER_ID, TARGET
from lendlens.functions.credit import (
    quantize_score,
    decision,
    is_defaulted,
    ensemble_score,
    is_labelled,
    valid_score_or_null,
)
from lendlens.functions.dates import utc_date, utc_month
from lendlens.functions.numeric import safe_divide
from lendlens.operators.ranking_quality import (
    MODEL,
    unpivot_scores,
    rank_models,
    ranking_metrics,
)
from lendlens.policy import (
    DECISION_THRESHOLD,
    ENSEMBLE,
    MODELS,
    PRODUCTION_MODEL,
    TARGETS,
    BusinessTargets,
)


def logged_score(model: str) -> Column:
    """Return a model's logged score, or null if invalid. The ensemble score requires all four to be valid."""
    return (
        ensemble_score([*map(logged_score, MODELS)])
        if model == ENSEMBLE
        else valid_score_or_null(f"score_{model}")
    )


def unpivot_logged_scores(
    score_log: DataFrame,
    models: Sequence[str] = MODELS,
    keep: Sequence[Column | str] = (TARGET,),
) -> DataFrame:
    """Unpivot the valid logged scores to long format."""
    return unpivot_scores(
        score_log, {model: logged_score(model) for model in models}, *keep
    )


def _comparable_scores() -> dict[str, Column]:
    return {model: logged_score(model) for model in MODELS} | {
        ENSEMBLE: quantize_score(logged_score(ENSEMBLE))
    }


def compare_models(score_log: DataFrame) -> DataFrame:
    """Rank the models and their ensemble on applicants scored by every model, and flag the best single model."""
    score_columns = _comparable_scores()
    scores = unpivot_scores(
        score_log.filter(isnotnull(logged_score(ENSEMBLE))), score_columns, TARGET
    )
    best_single_rank = F.min(when(col(MODEL) != ENSEMBLE, col("rank_no"))).over(
        Window.partitionBy()
    )
    return rank_models(ranking_metrics(scores), list(score_columns)).select(
        MODEL,
        (col("defaults") + col("repayers")).alias("applicants"),
        "roc_auc",
        "pr_auc",
        "rank_no",
        (col("rank_no") == best_single_rank).alias("is_best"),
    )


def compare_decisions(
    score_log: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the production and ensemble decisions for each applicant, and flag disagreements."""
    production = decision(logged_score(PRODUCTION_MODEL), threshold)
    ensemble = decision("ensemble_score", threshold)
    return score_log.withColumn(
        "ensemble_score", quantize_score(logged_score(ENSEMBLE))
    ).select(
        CUSTOMER_ID,
        "ensemble_score",
        production.alias("production_decision"),
        ensemble.alias("ensemble_decision"),
        (production != ensemble).alias("disagree"),
    )


def compute_swap_sets(
    score_log: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute applicant counts and default rates by challenger, production decision and challenger decision."""
    challengers = _comparable_scores()
    production_decision = decision(challengers.pop(PRODUCTION_MODEL), threshold).alias(
        "production_decision"
    )
    labelled_count = count_if(is_labelled())
    default_count = count_if(is_defaulted())
    return (
        unpivot_scores(score_log, challengers, TARGET, production_decision)
        .filter(isnotnull("production_decision"))
        .withColumns(
            {
                "challenger": col(MODEL),
                "challenger_decision": decision("score", threshold),
            }
        )
        .groupBy("challenger", "production_decision", "challenger_decision")
        .agg(
            count("*").alias("applicants"),
            labelled_count.alias("known_outcomes"),
            default_count.alias("defaults"),
            safe_divide(default_count, labelled_count).alias("default_rate"),
        )
    )


def compute_monthly_ranking_metrics(score_log: DataFrame) -> DataFrame:
    """Compute each model's exact ROC-AUC and average precision for every UTC month with labelled outcomes."""
    scores = unpivot_logged_scores(
        score_log, keep=[TARGET, utc_month("scored_at").alias("score_month")]
    )
    metrics = ranking_metrics(scores.withColumn(MODEL, struct(MODEL, "score_month")))
    return metrics.select(f"{MODEL}.*", "defaults", "repayers", "roc_auc", "pr_auc")


def summarize_daily_decisions(
    score_log: DataFrame,
    threshold: float = DECISION_THRESHOLD,
    targets: BusinessTargets = TARGETS,
) -> DataFrame:
    """Aggregate the production model's volume and approval rate by UTC date. `score_log` may be a stream."""
    score = logged_score(PRODUCTION_MODEL)
    approval_rate = safe_divide(count_if(score < threshold), count(score))
    return score_log.groupBy(utc_date("scored_at").alias("score_date")).agg(
        count("*").alias("applications"),
        count_if(score.isNull()).alias("unscored"),
        count_if(score < threshold).alias("approved"),
        count_if(score >= threshold).alias("rejected"),
        avg(score).alias("mean_score"),
        approval_rate.alias("approval_rate"),
        (approval_rate < targets.min_approval_rate).alias("below_target"),
    )
