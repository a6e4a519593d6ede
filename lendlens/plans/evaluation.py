"""Model evaluation and threshold selection queries over the logged scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlens.functions.numeric import safe_divide
from lendlens.operators import ranking_quality, score_log, thresholds
from lendlens.operators.ranking_quality import MODEL
from lendlens.operators.reshape import fill_missing_keys
from lendlens.plans import inputs
from lendlens.policy import (
    CANDIDATE_THRESHOLDS,
    MIDPOINT_THRESHOLDS,
    MODELS,
    PRODUCTION_MODEL,
    TRADEOFF_THRESHOLDS,
)


def _load_scores(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS
) -> DataFrame:
    return score_log.unpivot_logged_scores(
        inputs.tables(spark, data_dir)["score_history"], models
    )


def _compute_confusion(
    spark: SparkSession, data_dir: str, models: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    return thresholds.confusion_by_threshold(
        _load_scores(spark, data_dir, models), models, percents
    )


def _fill_missing_models(metrics: DataFrame) -> DataFrame:
    return fill_missing_keys(MODELS, MODEL, metrics, zero=["defaults", "repayers"])


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC."""
    return _fill_missing_models(
        ranking_quality.ranking_metrics(_load_scores(spark, data_dir))
    ).drop("pr_auc")


def average_precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision for defaults, along with the base rate."""
    applicant_count = col("defaults") + col("repayers")
    return _fill_missing_models(
        ranking_quality.ranking_metrics(_load_scores(spark, data_dir))
    ).select(
        MODEL,
        applicant_count.alias("applicants"),
        safe_divide("defaults", applicant_count).alias("base_rate"),
        "pr_auc",
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC and average precision from a bounded-size summary."""
    return _fill_missing_models(
        ranking_quality.estimated_ranking_metrics(_load_scores(spark, data_dir))
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four models and their ensemble on the same applicants."""
    return score_log.compare_models(inputs.tables(spark, data_dir)["score_history"])


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC curve."""
    return ranking_quality.compute_roc_curve(_load_scores(spark, data_dir), MODELS)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's precision-recall curve, along with the base rate."""
    return ranking_quality.compute_precision_recall_curve(
        _load_scores(spark, data_dir), MODELS
    )


def ks_statistic_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Kolmogorov-Smirnov (KS) statistic and the threshold at which it occurs."""
    return fill_missing_keys(
        MODELS,
        MODEL,
        ranking_quality.compute_ks_statistic(_load_scores(spark, data_dir)),
    )


def score_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean score, observed default rate, lift and captured defaults by risk decile."""
    return ranking_quality.compute_decile_gains(_load_scores(spark, data_dir))


def challenger_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the swap sets between each challenger and the production model, with their default rates."""
    return score_log.compute_swap_sets(inputs.tables(spark, data_dir)["score_history"])


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each of the four models at threshold 0.5."""
    return _compute_confusion(spark, data_dir, MODELS, MIDPOINT_THRESHOLDS).drop(
        thresholds.THRESHOLD
    )


def class_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for the production model at threshold 0.5."""
    return thresholds.class_report(
        _compute_confusion(spark, data_dir, [PRODUCTION_MODEL], MIDPOINT_THRESHOLDS)
    )


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's recall, precision and approval rate at 16 thresholds."""
    return thresholds.tradeoff(
        _compute_confusion(spark, data_dir, [PRODUCTION_MODEL], TRADEOFF_THRESHOLDS)
    )


def business_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's approval, default and miss rates at the 18 candidate thresholds."""
    return thresholds.business_grid(
        _compute_confusion(spark, data_dir, [PRODUCTION_MODEL], CANDIDATE_THRESHOLDS)
    )


def kpi_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a threshold per model that approves at least 70% with a default rate of at most 7% among approvals."""
    return thresholds.choose_thresholds(
        _compute_confusion(spark, data_dir, MODELS, CANDIDATE_THRESHOLDS)
    )
