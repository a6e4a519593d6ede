"""Synthetic applicants with a known default risk function, and model settings that train in seconds."""

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lendlens.models.boosting import DEPTHWISE_SETTINGS, LEAFWISE_SETTINGS
from lendlens.models.forest import ForestSettings
from lendlens.models.logistic import LogisticSettings
from tests.support import make_dataframe

FAST_MODEL_SETTINGS = {
    "lr": LogisticSettings(),
    "rf": ForestSettings(trees=10, max_depth=4),
    "xgb": replace(DEPTHWISE_SETTINGS, max_rounds=12, learning_rate=0.3, max_depth=3),
    "lgb": replace(LEAFWISE_SETTINGS, max_rounds=12, learning_rate=0.3, max_leaves=6),
}


def applicants(n_rows: int, seed: int) -> pd.DataFrame:
    """Generate labelled synthetic applicants.

    Default risk decreases with `outside_score`. It is higher when that score is missing,
    in both tails of `burden`, and for one `trade` category.
    """
    rng = np.random.default_rng(seed)
    score = np.where(rng.random(n_rows) < 0.15, np.nan, rng.random(n_rows))
    burden = rng.normal(size=n_rows)
    occupation = rng.choice(["clerk", "pilot", "Pilot", None], n_rows)
    log_odds = (
        -1.5
        - 4 * np.nan_to_num(score, nan=-0.1)
        + 1.5 * (np.abs(burden) > 1.3)
        + (occupation == "pilot")
    )
    columns = {
        "sk_id_curr": seed * 10**6 + np.arange(n_rows),
        "target": (rng.random(n_rows) < 1 / (1 + np.exp(-log_odds))).astype("int32"),
        "outside_score": score,
        "burden": burden,
        "twice_burden": 2 * burden,
        "payments": np.where(
            np.arange(n_rows) % 1000 == 7, 10**7, rng.poisson(3, n_rows)
        ),
        "constant": 0.1,
        "never_known": np.nan,
        "trade": occupation,
        "code_gender": rng.choice(["F", "M"], n_rows),
    }
    return pd.DataFrame(columns)


def write_gold_layer(spark: SparkSession, output_dir: str) -> str:
    """Write a gold layer of 3,000 training and 300 unlabelled test rows; some test rows have an unseen `trade`."""
    test_pdf = applicants(300, seed=2).drop(columns="target")
    test_pdf.loc[::10, "trade"] = "diver"
    for split, pdf in {"train": applicants(3000, seed=1), "test": test_pdf}.items():
        make_dataframe(spark, pdf).coalesce(2).write.parquet(f"{output_dir}/{split}")
    return output_dir


def as_arrays(encoded_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, feature) matrix and target vector, sorted by id, with nulls as NaN."""
    table = encoded_df.toArrow().sort_by("sk_id_curr")
    return (
        np.array(table["feature_values"].to_pylist(), float),
        table["target"].to_numpy(),
    )
