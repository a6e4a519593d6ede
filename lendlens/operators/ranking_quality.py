"""Ranking metrics for default-risk scores: ROC-AUC, average precision and their curves.

Scores are in long format, one row per model and applicant with `model`, `score` and `target`, and
all models are evaluated in the same job. Tied scores are aggregated before sorting, so heavy ties
add no sort cost.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    percentile_approx,
    struct,
)

from lendlens.columns import TARGET
from lendlens.functions.credit import is_defaulted, is_labelled, is_repaid
from lendlens.functions.numeric import safe_divide
from lendlens.functions.text import double_array, string_array
from lendlens.operators.ordering import (
    rank_top_n,
    with_bin,
    with_running_totals,
    with_slice,
)
from lendlens.operators.quantiles import with_quantile_bin
from lendlens.operators.reshape import (
    fill_missing_keys,
    explode_values,
    name_at_position,
)

MODEL = "model"
# Skip range partitioning when each model is known to have at most this many distinct scores.
MAX_UNSLICED_SCORES = 200_000
RISK_DECILES = 10
# With this many bins, estimates are within 0.0005 of the exact ROC-AUC and 0.01 of average precision.
SUMMARY_BINS = 2000


def unpivot_scores(
    df: DataFrame, scores: Mapping[str, Column | str], *passthrough_cols: Column | str
) -> DataFrame:
    """Unpivot per-model score columns to long format, dropping null scores."""
    exploded_df = explode_values(df, array(*scores.values()), *passthrough_cols).filter(
        isnotnull("value")
    )
    passthrough_names = exploded_df.columns[: len(passthrough_cols)]
    return exploded_df.select(
        name_at_position(list(scores)).alias(MODEL),
        col("value").alias("score"),
        *passthrough_names,
    )


def _count_outcomes_by_score(
    scores: DataFrame, most_scores: int | None = None
) -> DataFrame:
    """Count outcomes per model and distinct score, with running totals in descending score order."""
    outcomes_df = (
        scores.filter(is_labelled())
        .groupBy(MODEL, "score")
        .agg(
            count_if(is_defaulted()).alias("defaults"),
            count_if(is_repaid()).alias("repayers"),
        )
    )
    if most_scores is None or most_scores > MAX_UNSLICED_SCORES:
        outcomes_df = with_slice(outcomes_df, MODEL, desc("score"))
    outcomes_df = outcomes_df.withColumn("points", lit(1))
    return with_running_totals(
        outcomes_df, MODEL, desc("score"), ["defaults", "repayers", "points"]
    )


def _precision() -> Column:
    return col("defaults_so_far") / (col("defaults_so_far") + col("repayers_so_far"))


def ranking_metrics(scores: DataFrame, most_scores: int | None = None) -> DataFrame:
    """Compute `defaults`, `repayers`, exact `roc_auc` (ties count as 0.5) and step-wise `pr_auc` per model.

    Scores are read once and then range-partitioned. `most_scores` is an optional upper bound on distinct
    scores per model; range partitioning is skipped if it is at most `MAX_UNSLICED_SCORES`.
    """
    # Pair counts overflow 64 bits long before row counts do, and exact arithmetic preserves ties between models.
    doubled_concordant_pairs = col("repayers").cast("decimal(19, 0)") * (
        2 * col("defaults_so_far") - col("defaults")
    )
    defaults = F.sum("defaults")
    repayers = F.sum("repayers")
    return (
        _count_outcomes_by_score(scores, most_scores)
        .groupBy(MODEL)
        .agg(
            defaults.alias("defaults"),
            repayers.alias("repayers"),
            safe_divide(
                F.sum(doubled_concordant_pairs).cast("double"),
                2.0 * defaults * repayers,
            ).alias("roc_auc"),
            safe_divide(F.sum(col("defaults") * _precision()), defaults).alias(
                "pr_auc"
            ),
        )
    )


def estimated_ranking_metrics(
    scores: DataFrame, bands: int = SUMMARY_BINS
) -> DataFrame:
    """Approximate `ranking_metrics` using at most `2 * bands + 3` score bins per model.

    Cut points are quantiles of the defaulters' scores, and a score equal to a cut point gets its own
    bin. Ordering is therefore lost among only a few defaulters per bin, even for highly skewed scores.
    """
    approx_quantiles = percentile_approx(
        "score", double_array(index / bands for index in range(bands + 1)), 4 * bands
    )
    cuts = {
        model: [
            edge
            for value in sorted(set(quantiles))
            for edge in (math.nextafter(value, -math.inf), value)
        ]
        for model, quantiles in scores.filter(is_defaulted())
        .groupBy(MODEL)
        .agg(approx_quantiles)
        .collect()
    }
    binned_df = with_bin(scores, MODEL, "score", cuts, "band")
    return ranking_metrics(
        binned_df.select(MODEL, col("band").alias("score"), TARGET), 2 * bands + 3
    )


def rank_models(metrics_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Assign each model a `rank_no` by descending ROC-AUC, breaking ties by position in `models`."""
    order_by = [
        desc_nulls_last("roc_auc"),
        array_position(string_array(models), col(MODEL)),
    ]
    return rank_top_n(
        fill_missing_keys(models, MODEL, metrics_df, zero=["defaults", "repayers"]),
        order_by,
        len(models),
    )


def compute_threshold_rates(scores: DataFrame) -> DataFrame:
    """Compute `tpr`, `fpr` and `precision_default` per model, using each distinct score as an inclusive threshold."""
    return _count_outcomes_by_score(scores).select(
        MODEL,
        "score",
        safe_divide("defaults_so_far", "defaults_in_all").alias("tpr"),
        safe_divide("repayers_so_far", "repayers_in_all").alias("fpr"),
        _precision().alias("precision_default"),
    )


def compute_roc_curve(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return all points on each model's ROC curve, including the origin as `point_no` 0."""
    points_df = _count_outcomes_by_score(scores).select(
        MODEL,
        col("points_so_far").alias("point_no"),
        col("score").alias("threshold"),
        col("defaults_so_far").alias("true_positives"),
        col("repayers_so_far").alias("false_positives"),
        safe_divide("defaults_so_far", "defaults_in_all").alias("tpr"),
        safe_divide("repayers_so_far", "repayers_in_all").alias("fpr"),
    )
    zero_fill_cols = ["point_no", "true_positives", "false_positives", "tpr", "fpr"]
    return fill_missing_keys(
        models, MODEL, points_df.limit(0), zero=zero_fill_cols
    ).unionByName(points_df)


def compute_precision_recall_curve(
    scores: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return all points on each model's precision-recall curve, starting from precision 1 and recall 0."""
    points_df = _count_outcomes_by_score(scores).select(
        MODEL,
        col("points_so_far").alias("point_no"),
        col("score").alias("threshold"),
        _precision().alias("precision_default"),
        safe_divide("defaults_so_far", "defaults_in_all").alias("recall_default"),
        safe_divide(
            "defaults_in_all", col("defaults_in_all") + col("repayers_in_all")
        ).alias("base_rate"),
    )
    base_rates_df = (
        scores.filter(is_labelled()).groupBy(MODEL).agg(avg(TARGET).alias("base_rate"))
    )
    start_points_df = fill_missing_keys(models, MODEL, base_rates_df).withColumns(
        {"point_no": lit(0), "precision_default": lit(1.0), "recall_default": lit(0.0)}
    )
    return points_df.unionByName(start_points_df, allowMissingColumns=True)


def compute_ks_statistic(scores: DataFrame) -> DataFrame:
    """Compute each model's Kolmogorov-Smirnov statistic and the highest threshold that attains it.

    The statistic is the maximum of TPR - FPR over all thresholds, with defaulters as the positive class.
    """
    tpr = safe_divide("defaults_so_far", "defaults_in_all")
    fpr = safe_divide("repayers_so_far", "repayers_in_all")
    separation_df = (
        _count_outcomes_by_score(scores)
        .select(MODEL, "score", (tpr - fpr).alias("lead"))
        .filter(isnotnull("lead"))
    )
    max_separation = F.max(struct("lead", "score"))
    return separation_df.groupBy(MODEL).agg(
        max_separation["lead"].alias("ks_statistic"),
        max_separation["score"].alias("threshold"),
    )


def compute_decile_gains(scores: DataFrame) -> DataFrame:
    """Build a gains table of predicted and observed defaults per model and score decile (1 is riskiest).

    Uses labelled rows only. Tied scores share a decile, so heavy ties can cause uneven or missing deciles.
    """
    labelled_df = scores.filter(is_labelled())
    deciles_df = (
        with_quantile_bin(labelled_df, labelled_df, MODEL, "score", RISK_DECILES)
        .groupBy(MODEL, (RISK_DECILES - col("bin")).alias("risk_decile"))
        .agg(
            count("*").alias("applicants"),
            count_if(is_defaulted()).alias("defaults"),
            F.min("score").alias("min_score"),
            avg("score").alias("mean_score"),
            avg(TARGET).alias("default_rate"),
        )
    )
    model_window = Window.partitionBy(MODEL)
    total_defaults = F.sum("defaults").over(model_window)
    total_applicants = F.sum("applicants").over(model_window)
    return deciles_df.withColumns(
        {
            "lift": safe_divide("default_rate", total_defaults / total_applicants),
            "defaults_captured": safe_divide(
                F.sum("defaults").over(model_window.orderBy("risk_decile")),
                total_defaults,
            ),
        }
    )
