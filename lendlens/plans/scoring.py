"""Scoring and decision queries that use the stored release or the score log, without training."""

from pyspark.sql import DataFrame, SparkSession

from lendlens.columns import TRAIN
from lendlens.jobs.scoring import backtest, write_predictions
from lendlens.models.importance import release_importances
from lendlens.operators import score_log
from lendlens.operators.exploration import describe_scores
from lendlens.plans import inputs
from lendlens.policy import DEPTHWISE, ENSEMBLE, LEAFWISE, LINEAR, MODELS
from lendlens.sources.storage import make_temp_path


def stored_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all new applicants with the stored release's four models and their ensemble, and publish the results."""
    gold, release = inputs.load_gold_and_release(spark, data_dir, MODELS)
    return write_predictions(
        release.predict(gold), output or make_temp_path(spark, "predictions")
    )


def stored_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored release against the outcomes of the labelled applicants."""
    return backtest(*inputs.load_gold_and_release(spark, data_dir, MODELS, [TRAIN]))


def stored_model_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored release's features by linear coefficient and boosted-tree importance, without retraining."""
    return release_importances(
        spark, inputs.release(spark, data_dir, [LINEAR, DEPTHWISE, LEAFWISE])
    )


def ensemble_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive production and ensemble decisions from the logged scores, and flag disagreements."""
    return score_log.compare_decisions(inputs.tables(spark, data_dir)["score_history"])


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the logged score distribution of each model and the ensemble, with exact quartiles."""
    models = [*MODELS, ENSEMBLE]
    return describe_scores(
        score_log.unpivot_logged_scores(
            inputs.tables(spark, data_dir)["score_history"], models
        ),
        models,
    )
