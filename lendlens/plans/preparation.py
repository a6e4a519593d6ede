"""Preprocessing queries that split, sample, weight and encode applicants for the models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col

from lendlens.columns import (
    APPLICANT_KEY,
    APPLICATION_CATEGORIES,
    CUSTOMER_ID,
    NUMERIC_FEATURES,
    SPLIT,
    SPLITS,
    SUBSET,
    TARGET,
    TRAIN,
    VALIDATION,
    FEATURE_VALUES,
)
from lendlens.functions.credit import is_labelled
from lendlens.models.preparation import Preparation, feature_quantiles
from lendlens.models.release import Release, save_release
from lendlens.operators import categories, sampling
from lendlens.operators.reshape import explode_values, name_at_position, pack_columns
from lendlens.plans import inputs
from lendlens.sources.storage import checkpoint_reliably, join, store, make_temp_path

log = logging.getLogger(__name__)


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.tables(spark, data_dir)["application_train"].select(
        CUSTOMER_ID, TARGET
    )


def _filter_train(rows: DataFrame) -> DataFrame:
    return rows.filter(col(SPLIT) == TRAIN)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled applicants 80/20 into fit and validation subsets, stratified by target."""
    split_df = sampling.stratified_split(_outcomes(spark, data_dir))
    for subset, applicant_count, default_rate in sampling.summarize_subsets(
        split_df
    ).collect():
        log.info(
            "Subset %s: %d applicants, default rate %.4f",
            subset,
            applicant_count,
            default_rate,
        )
    return split_df


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled applicants to five equal-sized folds, stratified by target."""
    return sampling.stratified_folds(_outcomes(spark, data_dir))


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 validation applicants with their gold features, for plotting."""

    def sample_validation(applicants: DataFrame) -> DataFrame:
        return sampling.sample(
            sampling.stratified_split(applicants).filter(col(SUBSET) == VALIDATION)
        )

    return pack_columns(
        inputs.load_gold_subset(spark, data_dir, TRAIN, sample_validation)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and ratio class weights for each labelled applicant to correct for class imbalance."""
    labelled = _outcomes(spark, data_dir).filter(is_labelled())
    class_counts = sampling.count_classes(labelled)
    return labelled.withColumns(
        {
            "balanced_weight": sampling.class_weight(
                sampling.balanced_weights(class_counts)
            ),
            "ratio_weight": sampling.class_weight(sampling.ratio_weights(class_counts)),
        }
    )


def category_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an alphabetical label encoding of the categorical application columns, using training data only."""
    counts = categories.count_labels(
        inputs.tables(spark, data_dir)["application_train"], APPLICATION_CATEGORIES
    )
    return store(
        categories.assign_label_codes(counts),
        join(output or make_temp_path(spark, "codes"), "category_codes"),
    )


def encode_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the label encoding fitted on training data to new applications, flagging unseen values."""
    tables = inputs.tables(spark, data_dir)
    codes = categories.CategoryCodes.learn(
        tables["application_train"], APPLICATION_CATEGORIES
    )
    return categories.encode_labels(tables["application_test"], codes, CUSTOMER_ID)


def median_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing numeric values in both splits with training medians, and save the medians as a release."""
    gold = inputs.gold(spark, data_dir)
    encoder = Preparation.learn_codes(gold, NUMERIC_FEATURES)
    encoded = checkpoint_reliably(encoder.encode(gold, *APPLICANT_KEY))
    preparation = encoder.with_medians(feature_quantiles(_filter_train(encoded)))
    save_release(
        spark, Release(preparation), output or make_temp_path(spark, "medians")
    )
    return preparation.as_columns(encoded, preparation.filled_terms())


def standardized_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode, impute and standardize both splits using training statistics, which are saved as a release."""
    with inputs.cached_gold(spark, data_dir, SPLITS) as gold:
        encoder = Preparation.learn_codes(_filter_train(gold))
        encoded = checkpoint_reliably(encoder.encode(gold, *APPLICANT_KEY))
    preparation = encoder.learn_figures(_filter_train(encoded))
    save_release(
        spark, Release(preparation), output or make_temp_path(spark, "preparation")
    )
    return pack_columns(preparation.as_columns(encoded, preparation.scaled_terms()))


def stored_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new applicant's encoded, imputed and scaled value for every feature in the stored release."""
    gold, release = inputs.load_gold_and_release(spark, data_dir, models=())
    exploded = explode_values(
        release.preparation.encode(gold, CUSTOMER_ID), FEATURE_VALUES, CUSTOMER_ID
    )
    features = exploded.withColumn(
        "feature", name_at_position(release.preparation.features)
    )
    imputed_value = coalesce("value", "fill_value")
    # The feature count was already validated when the release was loaded.
    return features.join(
        broadcast(inputs.tables(spark, data_dir)["model_features"]), "feature", "left"
    ).select(
        CUSTOMER_ID,
        "feature",
        "feature_no",
        col("value").alias("feature_value"),
        imputed_value.alias("filled_value"),
        ((imputed_value - col("scale_mean")) / col("scale_std")).alias("scaled_value"),
    )
