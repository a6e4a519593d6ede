"""Monitor a deployed model release for monthly score drift and input feature coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from lendlens.columns import FEATURE_VALUES
from lendlens.errors import InputError
from lendlens.functions.dates import utc_month
from lendlens.functions.text import double_array
from lendlens.models.preparation import Preparation, get_feature_columns
from lendlens.operators.drift import (
    ScoreBaseline,
    compute_first_month_baselines,
    compute_monthly_psi,
)
from lendlens.operators.reshape import POSITION, explode_values, name_at_position
from lendlens.operators.score_log import unpivot_logged_scores
from lendlens.sources import storage
from lendlens.sources.tables import create_local_df

BASELINE_FILE = "_baselines.json"


def record_score_drift(score_log_df: DataFrame, output_dir: str) -> DataFrame:
    """Write monthly drift per model and return the table. Only partitions for months in the log are overwritten.

    Each model's baseline is saved with the table, so later logs are compared against the same first month.
    A log that changes a baseline must include all stored months, which would otherwise become stale.
    """
    spark = score_log_df.sparkSession
    baseline_path = storage.join(output_dir, BASELINE_FILE)
    scores_df = unpivot_logged_scores(
        score_log_df, keep=[utc_month("scored_at").alias("score_month")]
    )
    stored_baselines = {
        model: ScoreBaseline(*fields)
        for model, fields in (storage.read_json(spark, baseline_path) or {}).items()
    }
    new_baselines = compute_first_month_baselines(scores_df)
    baselines = stored_baselines | {
        model: baseline
        for model, baseline in new_baselines.items()
        if baseline.month <= stored_baselines.get(model, baseline).month
    }
    drift_df = compute_monthly_psi(scores_df, baselines)

    def read_drift_table() -> DataFrame:
        return (
            spark.read.schema(drift_df.schema)
            .parquet(output_dir)
            .select(drift_df.columns)
        )

    if changed_models := [
        model
        for model in stored_baselines
        if stored_baselines[model] != baselines[model]
    ]:
        if (
            not read_drift_table()
            .filter(col("model").isin(changed_models))
            .join(drift_df, "score_month", "left_anti")
            .isEmpty()
        ):
            raise InputError(
                f"The baseline of {', '.join(changed_models)} has changed; run on all stored months."
            )
    drift_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("score_month").parquet(output_dir)
    storage.write_json(spark, baseline_path, baselines)
    return read_drift_table()


def compute_input_coverage(gold_df: DataFrame, preparation: Preparation) -> DataFrame:
    """Report coverage for every feature in either the gold table or the release, which may predate it.

    `status` is 'matched' if both have the feature, 'absent' if only the release has it, or 'ignored' if only gold
    has it. The counts are the applicants with a missing value or an unseen category after encoding.
    """
    gold_features = get_feature_columns(gold_df)
    expected_features = preparation.features
    category_sizes = preparation.codes.sizes
    statuses = dict.fromkeys(gold_features, "ignored")
    statuses |= {
        name: "matched" if name in gold_features else "absent"
        for name in expected_features
    }
    unseen_code = double_array(
        category_sizes.get(name, 0) for name in expected_features
    )[col(POSITION)]
    is_category = name_at_position(expected_features).isin(preparation.categories)
    counts_df = (
        explode_values(preparation.encode(gold_df), FEATURE_VALUES)
        .groupBy(name_at_position(expected_features).alias("feature"))
        .agg(
            count_if(isnull("value")).alias("missing_rows"),
            count_if(is_category & (col("value") == unseen_code)).alias("unseen_rows"),
        )
    )
    status_df = create_local_df(
        gold_df.sparkSession, statuses.items(), "feature string, status string"
    )
    return status_df.join(counts_df, "feature", "left").fillna(0)
