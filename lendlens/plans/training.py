"""Model training queries, from single models to end-to-end runs from the gold layer to published results.

Every query takes `models`, a mapping of model name to settings, and uses the entries for the models it trains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from lendlens.columns import CUSTOMER_ID, SUBSET, TARGET, TEST
from lendlens.functions.credit import ensemble_score, is_labelled
from lendlens.jobs import end_to_end
from lendlens.jobs.calibration import (
    calibrate_models,
    forecast_losses,
    release_calibrated,
)
from lendlens.jobs.decisions import decide_applications, release_and_decide
from lendlens.jobs.explanation import chart_model, explain_model
from lendlens.jobs.scoring import predict
from lendlens.jobs.training import compare_with_blind_model, train_models
from lendlens.jobs.validation import report_validation
from lendlens.models import importance
from lendlens.models.logistic import fit_logistic
from lendlens.models.preparation import Preparation
from lendlens.models.release import Release, load_metadata, load_release, score_column
from lendlens.models.search import search_models
from lendlens.models.training import (
    DEFAULT_MODELS,
    ModelSettings,
    cross_validate,
    build_learning_curves,
    train_release,
)
from lendlens.models.training_set import TrainingSet
from lendlens.operators.reshape import POSITION, explode_values, name_at_position
from lendlens.operators.sampling import count_classes
from lendlens.plans import inputs
from lendlens.policy import (
    DEPTHWISE,
    ENSEMBLE,
    FOREST,
    LEAFWISE,
    LINEAR,
    MODELS,
    PRODUCTION_MODEL,
    SENSITIVE_FEATURES,
)
from lendlens.session import apply_performance_settings
from lendlens.sources.layers import read_split
from lendlens.sources.storage import (
    checkpoint_reliably,
    join,
    scratch_folder,
    make_temp_path,
)
from lendlens.sources.tables import create_local_df


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    with inputs.cached_gold(spark, data_dir) as gold_df:
        return TrainingSet.split(gold_df)


def _train_models(
    spark: SparkSession, data_dir: str, models: ModelSettings, *names: str
) -> tuple[TrainingSet, Release]:
    training_set = _load_training_set(spark, data_dir)
    return training_set, train_release(
        training_set, {name: models[name] for name in names}
    )


def _score_labelled_rows(
    spark: SparkSession, data_dir: str, models: ModelSettings, model: str
) -> DataFrame:
    training_set, release = _train_models(spark, data_dir, models, model)
    return training_set.rows.select(
        CUSTOMER_ID, TARGET, SUBSET, release.probability(spark, model).alias("score")
    )


def logistic_model(
    spark: SparkSession, data_dir: str, models: ModelSettings = DEFAULT_MODELS
) -> DataFrame:
    """Train the baseline logistic regression and score the training and validation sets."""
    return _score_labelled_rows(spark, data_dir, models, LINEAR)


def forest_model(
    spark: SparkSession, data_dir: str, models: ModelSettings = DEFAULT_MODELS
) -> DataFrame:
    """Train the random forest and score the training and validation sets."""
    return _score_labelled_rows(spark, data_dir, models, FOREST)


def depthwise_boosted_model(
    spark: SparkSession, data_dir: str, models: ModelSettings = DEFAULT_MODELS
) -> DataFrame:
    """Train the production model (depth-wise boosted trees) and score the training and validation sets."""
    return _score_labelled_rows(spark, data_dir, models, DEPTHWISE)


def leafwise_boosted_model(
    spark: SparkSession, data_dir: str, models: ModelSettings = DEFAULT_MODELS
) -> DataFrame:
    """Train the challenger model (leaf-wise boosted trees) and score the training and validation sets."""
    return _score_labelled_rows(spark, data_dir, models, LEAFWISE)


def boosted_cross_validation(
    spark: SparkSession, data_dir: str, models: ModelSettings = DEFAULT_MODELS
) -> DataFrame:
    """Return the production model's ROC-AUC on each of five stratified folds, with mean and standard deviation."""
    with inputs.cached_gold(spark, data_dir) as gold_df:
        return cross_validate(gold_df, models[DEPTHWISE])


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, models: ModelSettings = DEFAULT_MODELS
) -> DataFrame:
    """Return the validation ROC-AUC per boosting round for both boosted models, with the selected round."""
    _, release = _train_models(spark, data_dir, models, DEPTHWISE, LEAFWISE)
    return build_learning_curves(spark, release, models)


def boosted_feature_importance(
    spark: SparkSession, data_dir: str, models: ModelSettings = DEFAULT_MODELS
) -> DataFrame:
    """Return the top 25 features of the production model by gain, and of the challenger by split count."""
    _, release = _train_models(spark, data_dir, models, DEPTHWISE, LEAFWISE)
    return importance.importance_table(spark, release)


def logistic_coefficients(
    spark: SparkSession, data_dir: str, models: ModelSettings = DEFAULT_MODELS
) -> DataFrame:
    """Fit the logistic regression on all labelled applicants and return its ranked, signed coefficients."""
    with inputs.cached_gold(spark, data_dir) as gold_df:
        encoder = Preparation.learn_codes(gold_df)
        encoded_df = checkpoint_reliably(encoder.encode(gold_df, TARGET))
    preprocessor = encoder.learn_figures(encoded_df)
    labelled_df = encoded_df.filter(is_labelled())
    model = fit_logistic(
        labelled_df, count_classes(labelled_df), preprocessor, models[LINEAR]
    )
    coefficients_df = importance.coefficient_table(spark, preprocessor.features, model)
    return coefficients_df.withColumn(
        "in_top_20", col("rank_no") <= importance.TOP_COEFFICIENTS
    )


def gender_blind_model(
    spark: SparkSession,
    data_dir: str,
    sensitive: Sequence[str] = SENSITIVE_FEATURES,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Score every labelled applicant using the production model trained with and without gender."""
    with inputs.cached_gold(spark, data_dir) as gold_df:
        scores_df, _ = compare_with_blind_model(
            gold_df, sensitive, models[PRODUCTION_MODEL]
        )
    return scores_df


def automated_model_search(
    spark: SparkSession, data_dir: str, models: ModelSettings = DEFAULT_MODELS
) -> DataFrame:
    """Return a leaderboard of the four manually configured models and random-search variants of each."""
    return search_models(_load_training_set(spark, data_dir), models)


def model_training_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Train and save all four models, and return the comparison recorded in their metadata."""
    output_dir = output or make_temp_path(spark, "models")
    with inputs.gold_folder(spark, data_dir) as gold_dir:
        train_models(spark, gold_dir, output_dir, models)
    metadata = load_metadata(spark, output_dir)
    dataset_stats = [
        metadata[name] for name in ("train_rows", "val_rows", "default_rate")
    ]
    dataset_stats += [
        len(metadata[name]) for name in ("numeric_features", "category_features")
    ]
    return create_local_df(
        spark,
        [
            (name, m["roc_auc"], m["pr_auc"], m["rank_no"], *dataset_stats)
            for name, m in metadata["models"].items()
        ],
        "model string, roc_auc double, pr_auc double, rank_no int, train_rows bigint, val_rows bigint, "
        "default_rate double, numeric_features int, category_features int",
    )


def model_save_and_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Return each new applicant's scores before and after the models are saved and reloaded for deployment.

    The reloaded release receives its columns in reverse order to show that it resolves them by name.
    """
    output_dir = output or make_temp_path(spark, "models")
    with inputs.gold_folder(spark, data_dir) as gold_dir:
        release = train_models(spark, gold_dir, output_dir, models)
        test_df = checkpoint_reliably(read_split(spark, gold_dir, TEST))
    scores = array(*map(score_column, MODELS))
    before_df = release.predict(test_df).select(CUSTOMER_ID, scores.alias("trained"))
    reordered_df = test_df.select(test_df.columns[::-1])
    after_df = (
        load_release(spark, output_dir)
        .predict(reordered_df)
        .select(CUSTOMER_ID, scores.alias("reloaded"))
    )
    return explode_values(
        before_df.join(after_df.hint("merge"), CUSTOMER_ID),
        "trained",
        CUSTOMER_ID,
        "reloaded",
    ).select(
        CUSTOMER_ID,
        name_at_position(MODELS).alias("model"),
        col("value").alias("score_trained"),
        col("reloaded")[col(POSITION)].alias("score_reloaded"),
    )


def batch_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Train the four models and publish per-model and ensemble scores for every new applicant."""
    with inputs.gold_folder(spark, data_dir) as gold_dir, scratch_folder(
        spark, "models"
    ) as release_dir:
        train_models(spark, gold_dir, release_dir, models)
        return predict(
            spark, gold_dir, release_dir, output or make_temp_path(spark, "predictions")
        )


def validation_report_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Train the four models and publish curves, confusion matrices and thresholds from their validation scores."""
    output_dir = output or make_temp_path(spark, "validation")
    with inputs.gold_folder(spark, data_dir) as gold_dir:
        return report_validation(
            spark,
            gold_dir,
            join(output_dir, "models"),
            join(output_dir, "report"),
            models,
        )


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Train the four models and calibrate every applicant's class-weighted scores to probabilities of default."""
    with inputs.gold_folder(spark, data_dir) as gold_dir:
        return calibrate_models(
            spark, gold_dir, output or make_temp_path(spark, "models"), models
        )


def expected_loss_by_segment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Train and calibrate the production model, and forecast the expected loss on approved loans by risk band."""
    output_dir = output or make_temp_path(spark, "models")
    with inputs.gold_folder(spark, data_dir) as gold_dir:
        release_calibrated(
            spark, gold_dir, output_dir, {PRODUCTION_MODEL: models[PRODUCTION_MODEL]}
        )
        return checkpoint_reliably(
            forecast_losses(read_split(spark, gold_dir, TEST), output_dir)
        )


def credit_decision_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Train the production model, select its threshold, and approve or reject every applicant."""
    with inputs.gold_folder(spark, data_dir) as gold_dir:
        return decide_applications(
            spark,
            gold_dir,
            output or make_temp_path(spark, "decisions"),
            models[PRODUCTION_MODEL],
        )


def gender_blind_release_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Train and save the four models without gender, and make all credit decisions from the saved release alone."""
    output_dir = output or make_temp_path(spark, "decisions")
    with inputs.gold_folder(spark, data_dir) as gold_dir:
        decisions_df = release_and_decide(
            spark, gold_dir, output_dir, models, leave_out=SENSITIVE_FEATURES
        )
    ensemble = ensemble_score([score_column(name) for name in models]).alias(
        score_column(ENSEMBLE)
    )
    return decisions_df.select(
        *decisions_df.drop("threshold", "decision").columns,
        ensemble,
        "threshold",
        "decision"
    )


def model_explanation_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Train the production model and compute feature attributions for every validation applicant's score."""
    with inputs.gold_folder(spark, data_dir) as gold_dir:
        return explain_model(
            spark,
            gold_dir,
            output or make_temp_path(spark, "explanation"),
            models[PRODUCTION_MODEL],
        )


def validation_attribution_charts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelSettings = DEFAULT_MODELS,
    model: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Train a model and return the data for its summary, bar and dependence charts on the validation set."""
    with inputs.gold_folder(spark, data_dir) as gold_dir:
        return chart_model(
            spark, gold_dir, output or make_temp_path(spark, "charts"), model, models
        )


def raw_to_predictions_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Run the feature stages, resume with a full run that reuses their results, and summarise the outputs."""
    output_dir = output or make_temp_path(spark, "run")
    end_to_end.run_stages(
        apply_performance_settings(spark), output_dir, ["silver", "gold"], raw=data_dir
    )
    end_to_end.run_stages(spark, output_dir, raw=data_dir, settings=models)
    return end_to_end.run_summary(spark, output_dir)
