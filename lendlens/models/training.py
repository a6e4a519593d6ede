"""Train several models in parallel on the same train/validation split and compare them."""

import json
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, lit, stddev_pop

from lendlens.columns import CUSTOMER_ID, FIT, FOLD, SUBSET, TARGET, VALIDATION
from lendlens.models.boosting import (
    DEPTHWISE_SETTINGS,
    LEAFWISE_SETTINGS,
    BoostingSettings,
    grow_trees,
    train_boosted,
)
from lendlens.models.fitted import BoostedModel
from lendlens.models.forest import ForestSettings, train_forest
from lendlens.models.logistic import LogisticSettings, train_logistic
from lendlens.models.release import Release, score_column
from lendlens.models.training_set import TrainingSet
from lendlens.operators.ranking_quality import (
    unpivot_scores,
    rank_models,
    ranking_metrics,
)
from lendlens.operators.sampling import FOLDS, stratified_folds
from lendlens.policy import DEPTHWISE, FOREST, LEAFWISE, LINEAR
from lendlens.reasons import REASON_TEXTS
from lendlens.session import run_in_parallel
from lendlens.sources.storage import checkpoint_reliably
from lendlens.sources.tables import create_local_df

Settings = LogisticSettings | ForestSettings | BoostingSettings
ModelSettings = Mapping[str, Settings]

DEFAULT_MODELS: ModelSettings = MappingProxyType(
    {
        LINEAR: LogisticSettings(),
        FOREST: ForestSettings(),
        DEPTHWISE: DEPTHWISE_SETTINGS,
        LEAFWISE: LEAFWISE_SETTINGS,
    }
)
_TRAINERS = {
    LogisticSettings: train_logistic,
    ForestSettings: train_forest,
    BoostingSettings: train_boosted,
}


def settings_to_json(settings: Settings) -> str:
    """Serialise the settings to JSON, representing functions by name."""
    return json.dumps(asdict(settings), default=lambda func: func.__name__)


def train_release(
    training_set: TrainingSet, models: ModelSettings = DEFAULT_MODELS
) -> Release:
    """Train one model per entry in `models`; the settings type determines the model family."""
    tasks = [
        partial(_TRAINERS[type(settings)], training_set, settings)
        for settings in models.values()
    ]
    fitted_models = dict(
        zip(models, run_in_parallel(training_set.spark, tasks), strict=True)
    )
    return Release(training_set.preparation, fitted_models, REASON_TEXTS)


def score_validation_set(training_set: TrainingSet, release: Release) -> DataFrame:
    """Return each validation row's ID, target and model scores, checkpointed for reuse across metrics."""
    return checkpoint_reliably(
        release.score(training_set.validation, CUSTOMER_ID, TARGET)
    )


def compute_validation_metrics(
    training_set: TrainingSet, release: Release, scores_df: DataFrame | None = None
) -> DataFrame:
    """Compute each model's validation ROC-AUC, average precision and rank, reusing `scores_df` if provided."""
    scores_df = (
        release.score(training_set.validation, TARGET)
        if scores_df is None
        else scores_df
    )
    unpivoted_df = unpivot_scores(
        scores_df, {name: score_column(name) for name in release.models}, TARGET
    )
    return rank_models(
        ranking_metrics(unpivoted_df, training_set.count(VALIDATION)),
        list(release.models),
    )


def cross_validate(
    gold_df: DataFrame,
    settings: BoostingSettings = DEPTHWISE_SETTINGS,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate a boosted model on stratified folds, returning per-fold ROC-AUC with mean and standard deviation.

    Early stopping is disabled because it would leak the held-out targets into the model, so this
    evaluates a model trained for longer than the released one. Category codes and bins do not use
    the target, so they are fitted and applied once for all folds.
    """
    cv_set = TrainingSet.of(
        stratified_folds(gold_df, num_folds, settings.seed).withColumn(
            SUBSET, lit(FIT)
        ),
        keep=[FOLD],
    )

    def evaluate_fold(fold: int) -> tuple:
        training_set, auc = cv_set.holding_out(fold), None
        if training_set.has_both_classes(VALIDATION):
            # Folds run in parallel and already saturate the cores.
            model = BoostedModel(list(grow_trees(training_set, settings, max_teams=1)))
            release = Release(training_set.preparation, {DEPTHWISE: model})
            auc = compute_validation_metrics(training_set, release).first().roc_auc
        return (
            fold,
            training_set.count(VALIDATION),
            training_set.sizes[VALIDATION][1],
            auc,
        )

    results = run_in_parallel(
        cv_set.spark, [partial(evaluate_fold, fold) for fold in range(num_folds)]
    )
    report_df = create_local_df(
        cv_set.spark,
        results,
        "fold int, fold_rows bigint, fold_defaults bigint, roc_auc double",
    )
    global_window = Window.partitionBy()
    return report_df.withColumns(
        {
            "mean_auc": avg("roc_auc").over(global_window),
            "std_auc": stddev_pop("roc_auc").over(global_window),
        }
    )


def build_learning_curves(
    spark: SparkSession, release: Release, settings: ModelSettings
) -> DataFrame:
    """Return per-round validation ROC-AUC and flag the best round. Covers freshly trained boosted models only."""
    rows = [
        (name, round_no, settings[name].max_rounds, auc, round_no == len(model.trees))
        for name, model in release.models.items()
        if isinstance(model, BoostedModel)
        for round_no, auc in enumerate(model.validation_curve, 1)
    ]
    schema = "model string, round_no int, max_rounds int, validation_auc double, is_best boolean"
    return create_local_df(spark, rows, schema)
