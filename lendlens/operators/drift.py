"""Measure drift from a baseline with the population stability index (PSI).

PSI sums (a - e) * ln(a / e) over bins, where e and a are the bin's share of the baseline and of the new
population. Values below 0.1 are usually considered stable, and values above 0.25 a significant shift.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    struct,
    when,
    zip_with,
)

from lendlens.columns import TARGET
from lendlens.functions.credit import is_defaulted, is_labelled, is_repaid
from lendlens.functions.numeric import array_sum, safe_divide
from lendlens.operators.categories import count_labels
from lendlens.operators.ordering import Cuts, with_bin
from lendlens.operators.quantiles import (
    get_quantile_levels,
    compute_exact_quantiles,
    with_quantile_bin,
)
from lendlens.operators.reshape import (
    POSITION,
    to_double_array,
    fill_missing_keys,
    unpivot_labels,
    explode_values,
    name_at_position,
    union_by_name,
)
from lendlens.sources.tables import create_local_df

BINS = 10
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_SHARE = 1e-6
# Derived features carry rounding error, so values within this tolerance of a bin edge stay in that edge's bin.
FEATURE_TOLERANCE = 1e-8
# For information value, bins with a lower expected minority-class count are dominated by noise.
MIN_EXPECTED_COUNT = 10
PSEUDOCOUNT = 0.5


def psi_term(expected: Column, actual: Column) -> Column:
    """Compute one bin's PSI term from its expected and actual shares; null if either is null."""
    expected, actual = (
        when(share < MIN_SHARE, MIN_SHARE).otherwise(share)
        for share in (expected, actual)
    )
    return (actual - expected) * log(actual / expected)


def compute_numeric_psi(
    df: DataFrame, is_baseline: Column, features: Sequence[str]
) -> DataFrame:
    """Compute each numeric feature's PSI between baseline and non-baseline rows. Nulls form their own bin."""
    values_df = explode_values(
        df, to_double_array(features), is_baseline.alias("is_baseline")
    )
    bin_counts = (
        with_quantile_bin(
            values_df,
            values_df.filter("is_baseline"),
            POSITION,
            "value",
            BINS,
            FEATURE_TOLERANCE,
        )
        .groupBy(POSITION, "bin")
        .agg(
            count_if("is_baseline").alias("baseline_rows"),
            count_if(~col("is_baseline")).alias("new_rows"),
        )
    )
    shares = (
        safe_divide(count_col, F.sum(count_col).over(Window.partitionBy(POSITION)))
        for count_col in ("baseline_rows", "new_rows")
    )
    report_df = (
        bin_counts.withColumn("term", psi_term(*shares))
        .groupBy(POSITION)
        .agg(
            name_at_position(features).alias("feature"),
            count("*").cast("int").alias("bin_count"),
            F.sum("term").alias("psi"),
        )
    )
    return fill_missing_keys(
        features, "feature", report_df.drop(POSITION), zero=["bin_count"]
    )


def compute_label_drift(
    baseline_counts: DataFrame, new_counts: DataFrame, num_features: int
) -> DataFrame:
    """Compute `baseline_rows`, `new_rows` and `psi_term` per feature and label from two `count_labels` results.

    Every row has one label per feature, so each population's size is its total count divided by `num_features`.
    """
    populations = {"baseline_rows": baseline_counts, "new_rows": new_counts}
    baseline_df, new_df = (
        counts.withColumnRenamed("row_count", name)
        for name, counts in populations.items()
    )
    combined_df = baseline_df.unionByName(new_df, allowMissingColumns=True).fillna(0)
    label_counts = combined_df.groupBy("feature", "label").agg(
        *(F.sum(name).alias(name) for name in populations)
    )
    shares = (
        safe_divide(name, counts.agg(F.sum("row_count") / num_features).scalar())
        for name, counts in populations.items()
    )
    return label_counts.withColumn("psi_term", psi_term(*shares))


def compute_category_psi(
    baseline_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each categorical feature's PSI with one bin per label, and count new rows with unseen labels."""
    drift_df = compute_label_drift(
        count_labels(baseline_df, features),
        count_labels(new_df, features),
        len(features),
    )
    report_df = drift_df.groupBy("feature").agg(
        count("*").alias("label_count"),
        F.sum(when(col("baseline_rows") == 0, col("new_rows"))).alias("unseen_rows"),
        F.sum("psi_term").alias("psi"),
    )
    return fill_missing_keys(
        features, "feature", report_df, zero=["label_count", "unseen_rows"]
    )


class ScoreBaseline(NamedTuple):
    """A model's baseline score distribution: the month as an ISO date, decile boundaries and share per bin."""

    month: str
    cuts: list[float]
    shares: list[float]


def _compute_monthly_bin_shares(scores: DataFrame, cuts: Cuts) -> DataFrame:
    shares = array(
        *(count_if(col("bin") == bin_idx) / count("*") for bin_idx in range(BINS))
    )
    monthly_groups = with_bin(scores, "model", "score", cuts, "bin").groupBy(
        "model", "score_month"
    )
    return monthly_groups.agg(count("*").alias("score_count"), shares.alias("shares"))


def compute_first_month_baselines(scores: DataFrame) -> dict[str, ScoreBaseline]:
    """Build each model's baseline from its earliest `score_month` in the long-format scores."""
    min_months_df = scores.groupBy("model").agg(
        F.min("score_month").alias("score_month")
    )
    local_months_df = create_local_df(
        scores.sparkSession, min_months_df.collect(), min_months_df.schema
    )
    baseline_df = scores.join(
        broadcast(local_months_df), local_months_df.columns, "left_semi"
    )
    quantiles_by_model = compute_exact_quantiles(
        baseline_df, "model", "score", get_quantile_levels(BINS)
    )
    cuts = {
        model: list(map(quantiles.covering, get_quantile_levels(BINS)))
        for model, quantiles in quantiles_by_model.items()
    }
    baseline_rows = _compute_monthly_bin_shares(baseline_df, cuts).collect()
    return {
        row.model: ScoreBaseline(
            row.score_month.isoformat(), cuts[row.model], row.shares
        )
        for row in baseline_rows
    }


def compute_monthly_psi(
    scores: DataFrame, baselines: Mapping[str, ScoreBaseline]
) -> DataFrame:
    """Compute each model's PSI against its baseline for every `score_month` in the long-format scores."""
    monthly_df = _compute_monthly_bin_shares(
        scores, {model: baseline.cuts for model, baseline in baselines.items()}
    )
    baseline_shares = [
        (model, baseline.shares) for model, baseline in baselines.items()
    ]
    expected = broadcast(
        create_local_df(
            scores.sparkSession, baseline_shares, "model string, expected array<double>"
        )
    )
    psi = array_sum(zip_with("expected", "shares", psi_term))
    return monthly_df.join(expected, "model").select(
        "model", "score_month", "score_count", psi.alias("psi")
    )


def compute_information_values(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's information value (IV), the PSI formula applied to defaulters versus repayers.

    Unlike correlation, IV handles categorical features, missing values and non-monotonic effects. Bins are the
    repayers' deciles or the category labels. Bins with an expected minority-class count below `MIN_EXPECTED_COUNT`
    are merged, and `PSEUDOCOUNT` is added to every count, so that many rare labels don't inflate the result.
    """
    labelled_df = df.filter(is_labelled())
    class_aggs = (
        count_if(is_repaid()).alias("repayers"),
        count_if(is_defaulted()).alias("defaults"),
    )
    class_sizes = labelled_df.agg(*class_aggs).first().asDict()

    values_df = explode_values(labelled_df, to_double_array(numeric_cols), TARGET)
    binned_df = with_quantile_bin(
        values_df,
        values_df.filter(is_repaid()),
        POSITION,
        "value",
        BINS,
        FEATURE_TOLERANCE,
    )
    decile_counts = binned_df.groupBy(
        name_at_position(numeric_cols).alias("feature"), "bin"
    ).agg(*class_aggs)
    label_counts = (
        unpivot_labels(labelled_df, categorical_cols, TARGET)
        .groupBy("feature", "label")
        .agg(*class_aggs)
    )
    counts_by_kind = {"numeric": decile_counts, "category": label_counts}
    bin_counts = union_by_name(
        counts.withColumn("kind", lit(kind)) for kind, counts in counts_by_kind.items()
    )

    meets_min_count = (col("repayers") + col("defaults")) * float(
        min(class_sizes.values())
    ) >= MIN_EXPECTED_COUNT * sum(class_sizes.values())
    merged_bins = bin_counts.groupBy(
        "feature", "kind", when(meets_min_count, struct("bin", "label"))
    )
    merged_bins = merged_bins.agg(*(F.sum(name).alias(name) for name in class_sizes))
    bin_stats_df = merged_bins.join(
        merged_bins.groupBy("feature").agg(count("*").alias("bin_count")), "feature"
    )
    good_share, bad_share = (
        (col(name) + PSEUDOCOUNT) / (size + PSEUDOCOUNT * col("bin_count"))
        for name, size in class_sizes.items()
    )
    iv_term = when(
        lit(all(class_sizes.values())),
        (bad_share - good_share) * log(bad_share / good_share),
    )
    return bin_stats_df.groupBy("feature", "kind", "bin_count").agg(
        F.sum(iv_term).alias("information_value")
    )
