"""Save and load releases: trained models and their preprocessing parameters, stored as plain tables.

`model_features` holds feature order, vocabularies, fill values, scaling, linear coefficients and
customer-facing reason texts; `model_nodes` holds the trees; the optional `model_labels` holds
vocabularies too large for an array. Nothing else is needed to score an applicant or explain the score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size, when

from lendlens.columns import CUSTOMER_ID, TARGET
from lendlens.errors import InputError, ReleaseError
from lendlens.functions.credit import ensemble_score
from lendlens.models.fitted import BoostedModel, ForestModel, LinearModel, Model
from lendlens.models.node_table import MAX_NODES, trees_to_dataframe, read_trees
from lendlens.models.preparation import Preparation
from lendlens.operators.categories import MAX_INLINE_LABELS, CategoryCodes
from lendlens.policy import ENSEMBLE, FOREST, LINEAR, MODELS
from lendlens.session import run_in_parallel
from lendlens.sources import stages, storage
from lendlens.sources.schemas import SCHEMAS
from lendlens.sources.tables import TableFolder, Tables, create_local_df

METADATA_FILE = "metadata.json"
MAX_FEATURES = 10_000


def score_column(model: str) -> str:
    """Return the output column name for a model's probability of default."""
    return f"{TARGET}_{model}"


@dataclass(frozen=True)
class Release:
    """Models keyed by name, their preprocessing parameters, and optional customer-facing reason texts by feature."""

    preparation: Preparation
    models: Mapping[str, Model] = field(default_factory=dict)
    reasons: Mapping[str, str] = field(default_factory=dict)

    def probability(self, spark: SparkSession, model: str) -> Column:
        """Return one model's probability of default for rows encoded with this release's `preparation`."""
        return self.models[model].probability(spark, self.preparation)

    def score(self, encoded: DataFrame, *keep: str) -> DataFrame:
        """Return the `keep` columns and each model's probability, without a shuffle or a join."""
        spark = encoded.sparkSession
        return encoded.select(
            *keep,
            *(
                self.probability(spark, name).alias(score_column(name))
                for name in self.models
            ),
        )

    def predict(self, gold_df: DataFrame, *keep: str) -> DataFrame:
        """Score gold rows, returning the ID, the `keep` columns, each model's probability and their unweighted mean."""
        scores_df = self.score(
            self.preparation.encode(gold_df, CUSTOMER_ID, *keep), CUSTOMER_ID, *keep
        )
        return scores_df.withColumn(
            score_column(ENSEMBLE),
            ensemble_score([score_column(name) for name in self.models]),
        )


def _build_feature_table(spark: SparkSession, release: Release) -> DataFrame:
    preparation = release.preparation
    linear_model = release.models.get(LINEAR)
    categorical_features = preparation.categories
    rows = [
        (
            name,
            position + 1,
            "category" if name in categorical_features else "numeric",
            list(preparation.codes.vocabularies.get(name, ())),
            preparation.fills[position],
            preparation.means[position],
            preparation.spreads[position],
            linear_model.coefficients[position] if linear_model else 0.0,
            release.reasons.get(name),
        )
        for position, name in enumerate(preparation.features)
    ]
    return create_local_df(spark, rows, SCHEMAS["model_features"])


def save_release(
    spark: SparkSession,
    release: Release,
    folder: str,
    metadata: dict | None = None,
    inputs: Sequence[str] = (),
    settings: str = "",
) -> None:
    """Overwrite the release in `folder`. It cannot be loaded until the write completes."""
    tables = {
        "model_features": _build_feature_table(spark, release).coalesce(1),
        "model_labels": release.preparation.codes.long_labels_table(spark),
        "model_nodes": create_local_df(spark, [], SCHEMAS["model_nodes"]),
    }
    if trees := {name: model.trees for name, model in release.models.items()}:
        nodes_df = trees_to_dataframe(
            spark, trees, release.preparation.features
        ).coalesce(1)
        tables["model_nodes"] = nodes_df.withColumn(
            "missing_left", when(nodes_df.model != FOREST, nodes_df.missing_left)
        )
    with stages.publishing(spark, folder, inputs, settings):
        run_in_parallel(
            spark,
            [
                partial(storage.store, df, storage.join(folder, name))
                for name, df in tables.items()
            ],
        )
        storage.write_json(spark, storage.join(folder, METADATA_FILE), metadata or {})


def load_release(
    spark: SparkSession,
    folder: str,
    models: Sequence[str] = MODELS,
    max_nodes: int = MAX_NODES,
) -> Release:
    """Load the preprocessing parameters and the named models using only the contents of `folder`."""
    try:
        stages.require_finished(spark, folder)
        return build_release_from_tables(TableFolder(spark, folder), models, max_nodes)
    except InputError as error:
        raise ReleaseError(f"The release is incomplete: {error}") from error


def load_metadata(spark: SparkSession, folder: str) -> dict:
    """Load the release metadata written by the training job, or an empty dict if there is none."""
    return storage.read_json(spark, storage.join(folder, METADATA_FILE)) or {}


def build_release_from_tables(
    tables: Tables, models: Sequence[str] = MODELS, max_nodes: int = MAX_NODES
) -> Release:
    """Build a release from its tables, including only the named models."""
    features_df = tables["model_features"]
    exceeds_limit = size("vocabulary") > MAX_INLINE_LABELS
    inline_df = features_df.withColumn(
        "vocabulary", when(~exceeds_limit, col("vocabulary"))
    )
    rows = sorted(
        inline_df.limit(MAX_FEATURES + 1).collect(), key=lambda row: row.feature_no
    )
    if not 0 < len(rows) <= MAX_FEATURES:
        raise ReleaseError(
            f"A release must list between 1 and {MAX_FEATURES:,} features."
        )

    codes = CategoryCodes(
        {row.feature: row.vocabulary for row in rows if row.kind == "category"}
    )
    if not all(codes.vocabularies.values()):
        labels_df = features_df.filter(exceeds_limit).select(
            "feature", posexplode("vocabulary").alias("code", "label")
        )
        if "model_labels" in tables:
            labels_df = tables["model_labels"].unionByName(labels_df)
        codes = codes.with_long(labels_df)
    features, fill_values, means, stds, coefficients = (
        tuple(row[column] for row in rows)
        for column in (
            "feature",
            "fill_value",
            "scale_mean",
            "scale_std",
            "coefficient",
        )
    )

    fitted_models: dict[str, Model] = {}
    for name, trees in (
        read_trees(tables["model_nodes"], features, models, max_nodes) if models else {}
    ).items():
        if name == LINEAR:
            fitted_models[name] = LinearModel(float(trees[0].value[0]), coefficients)
        else:
            fitted_models[name] = (
                ForestModel(trees) if name == FOREST else BoostedModel(trees)
            )
    reasons = {
        row.feature: row.reason_text for row in rows if row.reason_text is not None
    }
    return Release(
        Preparation(features, codes, fill_values, means, stds), fitted_models, reasons
    )
