"""Local explanations, customer-facing reason codes and global summaries built from feature contributions.

Each applicant's contributions are stored in a single array, so sorting, top-N selection and
cumulative sums need no window function or shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    regr_sxx,
    regr_sxy,
    struct,
    transform,
    when,
)

from lendlens.columns import CUSTOMER_ID, FEATURE_VALUES
from lendlens.functions import sql
from lendlens.functions.credit import APPROVE, REJECT, quantize_score, decision
from lendlens.functions.numeric import array_sum, coalesce_zero, safe_divide
from lendlens.functions.text import double_array, string_array
from lendlens.operators.ordering import rank_top_n
from lendlens.operators.quantiles import with_quantile_bin
from lendlens.operators.reshape import (
    POSITION,
    fill_missing_keys,
    explode_values,
    name_at_position,
)
from lendlens.policy import DECISION_THRESHOLD
from lendlens.sources.storage import checkpoint_reliably

CONTRIBUTIONS = "contributions"
IMPORTANCE_COLUMNS = (
    "feature",
    "rank_no",
    "mean_abs_contribution",
    "mean_contribution",
)
TOP_FEATURES = 10
LEADING_FEATURES = 20
DEPENDENCE_FEATURES = 3
OTHER_FEATURES = "__other__"
# Contributions are rounded to ten decimal places for sorting, and treated as zero within the tolerance.
_ORDER_SCALE = 10**10
CONTRIBUTION_TOLERANCE = 1e-9
_INTERACTION_BINS = 20


def filter_by_ids(df: DataFrame, ids: DataFrame | Iterable[int] | int) -> DataFrame:
    """Filter by a single applicant ID, a small collection of IDs, or a DataFrame of IDs of any size."""
    if isinstance(ids, DataFrame):
        return df.join(ids.select(CUSTOMER_ID), CUSTOMER_ID, "left_semi")
    return df.filter(
        col(CUSTOMER_ID).isin([ids] if isinstance(ids, int) else list(ids))
    )


def get_score_extremes(scored_df: DataFrame, *keep: str) -> DataFrame:
    """Return the applicants with the 'highest' and 'lowest' scores in one scan, breaking ties by smallest ID."""
    quantized_score = quantize_score("score")

    def first_by(extreme: str, sort_key: Column) -> Column:
        return F.min(
            struct(
                sort_key.alias("order"),
                CUSTOMER_ID,
                lit(extreme).alias("extreme"),
                *keep,
            )
        )

    extremes_df = scored_df.agg(
        array_compact(
            array(
                first_by("highest", -quantized_score),
                first_by("lowest", quantized_score),
            )
        ).alias("both")
    )
    return extremes_df.select(inline("both")).drop("order")


@dataclass(frozen=True)
class Attributions:
    """Feature attributions: one row per applicant with ID, score, and arrays of feature values and contributions."""

    rows: DataFrame
    features: Sequence[str]
    base_value: float

    def stored(self) -> "Attributions":
        """Checkpoint IDs, feature values and contributions to avoid recomputation in multi-pass views."""
        return replace(
            self,
            rows=checkpoint_reliably(
                self.rows.select(CUSTOMER_ID, FEATURE_VALUES, CONTRIBUTIONS)
            ),
        )

    def _at_position(self) -> list[Column]:
        return [
            name_at_position(self.features).alias("feature"),
            col(FEATURE_VALUES)[col(POSITION)].alias("feature_value"),
            col(CONTRIBUTIONS)[col(POSITION)].alias("contribution"),
        ]

    def _per_position(self, positions: Column, rank_col: str) -> DataFrame:
        exploded_df = self.rows.select(
            "*", posexplode_outer(positions).alias(rank_col, POSITION)
        )
        return exploded_df.withColumn(rank_col, col(rank_col) + 1)

    def _weightiest(self, top_n: int) -> Column:
        """Return the positions of the `top_n` largest absolute contributions, breaking ties by model feature order.

        Where possible, magnitude and position are packed into one bigint, which sorts much faster than a struct.
        This supports contributions in the millions; rows with larger values fall back to sorting structs.
        """
        num_features = len(self.features)
        scaled_abs = f"rint(abs(part) * {_ORDER_SCALE})"
        max_abs = f"{2**62 // num_features // _ORDER_SCALE}"
        sorted_keys = f"sort_array(transform({CONTRIBUTIONS}, (part, place) -> place - {num_features} * bigint({scaled_abs})))"
        struct_key = f"named_struct('size', -if(abs(part) < {max_abs}, {scaled_abs} / {_ORDER_SCALE}, abs(part)), 'place', place)"
        sorted_structs = (
            f"sort_array(transform({CONTRIBUTIONS}, (part, place) -> {struct_key}))"
        )
        fits_in_bigint = expr(
            f"greatest(array_max({CONTRIBUTIONS}), -array_min({CONTRIBUTIONS})) < {max_abs}"
        )
        unpacked_positions = expr(
            f"transform(slice({sorted_keys}, 1, {top_n}), key -> int(pmod(key, {num_features})))"
        )
        return when(fits_in_bigint, unpacked_positions).otherwise(
            expr(f"slice({sorted_structs}, 1, {top_n}).place")
        )

    def long(self) -> DataFrame:
        """Return one row per applicant and feature, including the base value and score."""
        exploded_df = explode_values(self.rows, CONTRIBUTIONS, "*")
        return exploded_df.select(
            CUSTOMER_ID,
            *self._at_position(),
            lit(self.base_value).alias("base_value"),
            "score",
        )

    def _means(self) -> DataFrame:
        return (
            explode_values(self.rows, CONTRIBUTIONS)
            .groupBy(POSITION)
            .agg(
                name_at_position(self.features).alias("feature"),
                count("*").alias("applicants"),
                avg(F.abs("value")).alias("mean_abs_contribution"),
                avg("value").alias("mean_contribution"),
            )
        )

    def _ranked(self, means_df: DataFrame, limit: int) -> DataFrame:
        model_order = array_position(string_array(self.features), col("feature"))
        return rank_top_n(means_df, [desc("mean_abs_contribution"), model_order], limit)

    def importance(self, limit: int = LEADING_FEATURES) -> DataFrame:
        """Return the top features by mean absolute contribution, breaking ties by model feature order."""
        return self._ranked(self._means(), limit)

    def importance_of_all(self) -> DataFrame:
        """Return `importance` for every feature, even if there are no applicants."""
        return self._ranked(
            fill_missing_keys(self.features, "feature", self._means(), ["applicants"]),
            len(self.features),
        )

    def _leading(self, limit: int) -> list[int]:
        return [
            position
            for _, position in sorted(
                self.importance(limit).select("rank_no", POSITION).collect()
            )
        ]

    def summary_points(self, limit: int = LEADING_FEATURES) -> DataFrame:
        """Return each applicant's feature value, contribution and direction for the top features."""
        points_df = self._per_position(_int_array(self._leading(limit)), "feature_rank")
        feature, value, contribution = self._at_position()
        return points_df.select(
            CUSTOMER_ID, feature, "feature_rank", value, contribution
        ).withColumn("direction", _contribution_direction())

    def _partner(self, top_positions: Sequence[int]) -> list[Column]:
        """Return the strongest interacting feature's name and value; null for a `feature_rank` beyond `top_positions`."""
        _, value, contribution = self._at_position()
        points_df = self._per_position(_int_array(top_positions), "feature_rank")
        interactions = _find_interaction_features(
            points_df.select(POSITION, value, contribution, FEATURE_VALUES)
        )
        interaction_idx = get(
            _int_array([interactions.get(position, -1) for position in top_positions]),
            col("feature_rank") - 1,
        )
        return [
            get(string_array(self.features), interaction_idx).alias("partner_feature"),
            get(FEATURE_VALUES, interaction_idx).alias("partner_value"),
        ]

    def dependence(self, limit: int = DEPENDENCE_FEATURES) -> DataFrame:
        """Return dependence plot data for the top features: value, contribution and strongest interacting feature."""
        top_positions = self._leading(limit)
        points_df = self._per_position(_int_array(top_positions), "feature_rank")
        feature, value, contribution = self._at_position()
        return points_df.select(
            CUSTOMER_ID,
            feature,
            "feature_rank",
            value,
            contribution,
            *self._partner(top_positions),
        )

    def chart_points(self, *keep: str) -> DataFrame:
        """Combine summary, bar and dependence chart data, with each applicant's total for the remaining features."""
        importance_rows = sorted(
            self.importance()
            .select("rank_no", POSITION, "mean_abs_contribution")
            .collect()
        )
        top_positions = [row[POSITION] for row in importance_rows]
        other_contributions = F.filter(
            CONTRIBUTIONS,
            lambda _, position: ~array_contains(_int_array(top_positions), position),
        )
        attributions = replace(
            self,
            rows=self.rows.withColumn(
                "other_contribution", array_sum(other_contributions)
            ),
        )
        feature, value, contribution = self._at_position()
        mean_abs = get(
            double_array(row.mean_abs_contribution for row in importance_rows),
            col("feature_rank") - 1,
        )
        points_df = attributions._per_position(
            _int_array(top_positions), "feature_rank"
        ).withColumn("contribution", contribution)
        return points_df.select(
            CUSTOMER_ID,
            feature,
            "feature_rank",
            mean_abs.alias("mean_abs_contribution"),
            value,
            "contribution",
            _contribution_direction().alias("direction"),
            *self._partner(top_positions[:DEPENDENCE_FEATURES]),
            "other_contribution",
            lit(self.base_value).alias("base_value"),
            "score",
            *keep,
        )

    def in_name_order(self) -> "Attributions":
        """Return a copy with the features sorted by name, so that ties are broken by name."""
        sorted_indices = sorted(
            range(len(self.features)), key=self.features.__getitem__
        )
        reordered_arrays = {
            name: expr(sql.array_expr(f"{name}[{idx}]" for idx in sorted_indices))
            for name in (FEATURE_VALUES, CONTRIBUTIONS)
        }
        return replace(
            self,
            rows=self.rows.withColumns(reordered_arrays),
            features=sorted(self.features),
        )

    def top(self, top_n: int = TOP_FEATURES, *keep: str) -> DataFrame:
        """Return each applicant's top features by absolute contribution, with `rank_no` starting at 1."""
        exploded_df = self._per_position(self._weightiest(top_n), "rank_no")
        return exploded_df.select(
            *keep, CUSTOMER_ID, "rank_no", *self._at_position(), "score"
        )

    def waterfall(self, max_steps: int = TOP_FEATURES) -> DataFrame:
        """Return waterfall steps from the base value to each applicant's total: top features, then the rest combined."""
        steps_df = self.rows.withColumn("order", self._weightiest(max_steps - 1))
        steps_df = steps_df.withColumn(
            "parts", transform("order", lambda position: col(CONTRIBUTIONS)[position])
        )
        if len(self.features) >= max_steps:
            remainder_step = {
                "order": len(self.features),
                "parts": array_sum(CONTRIBUTIONS) - array_sum("parts"),
            }
            steps_df = steps_df.withColumns(
                {
                    name: array_append(name, value)
                    for name, value in remainder_step.items()
                }
            )
        step_idx = col("steps_before")
        return steps_df.select(
            CUSTOMER_ID,
            "parts",
            posexplode_outer("order").alias("steps_before", POSITION),
        ).select(
            CUSTOMER_ID,
            (step_idx + 1).alias("step_no"),
            name_at_position([*self.features, OTHER_FEATURES]).alias("feature"),
            col("parts")[step_idx].alias("contribution"),
            array_sum(F.slice("parts", 1, step_idx), self.base_value).alias(
                "start_value"
            ),
            array_sum(F.slice("parts", 1, step_idx + 1), self.base_value).alias(
                "end_value"
            ),
        )

    def decisions(
        self,
        reason_texts: Mapping[str, str],
        threshold: Column | float = DECISION_THRESHOLD,
        top_n: int = TOP_FEATURES,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return each applicant's decision with a `reasons` array of the top features that support it.

        Features missing from `reason_texts` fall back to their name. A null threshold yields no decision or reasons.
        """
        decision_sign = when(col("decision") == REJECT, 1).when(
            col("decision") == APPROVE, -1
        )
        supporting_positions = F.filter(
            self._weightiest(top_n),
            lambda position: decision_sign * col(CONTRIBUTIONS)[position]
            > CONTRIBUTION_TOLERANCE,
        )
        fields = {
            "feature": string_array(self.features),
            "contribution": col(CONTRIBUTIONS),
            "reason_text": string_array(
                [reason_texts.get(name, name) for name in self.features]
            ),
        }
        reasons = transform(
            supporting_positions,
            lambda position: struct(
                *(values[position].alias(name) for name, values in fields.items())
            ),
        )
        decisions_df = self.rows.withColumn("decision", decision("score", threshold))
        return decisions_df.select(
            CUSTOMER_ID, *keep, "decision", "score", reasons.alias("reasons")
        )

    def reason_codes(
        self,
        reason_texts: Mapping[str, str],
        threshold: Column | float = DECISION_THRESHOLD,
        top_n: int = TOP_FEATURES,
    ) -> DataFrame:
        """Explode `decisions` to one row per reason. Applicants with no reasons get a single row with `reason_no` 0."""
        exploded_df = self.decisions(reason_texts, threshold, top_n).select(
            "*", posexplode_outer("reasons").alias("place", "reason")
        )
        return exploded_df.select(
            CUSTOMER_ID,
            coalesce_zero(col("place") + 1).alias("reason_no"),
            "decision",
            "score",
            "reason.*",
        )


def _contribution_direction() -> Column:
    contribution = col("contribution")
    return (
        when(contribution > CONTRIBUTION_TOLERANCE, "raises")
        .when(contribution < -CONTRIBUTION_TOLERANCE, "lowers")
        .otherwise("none")
    )


def _int_array(values: Sequence[int]) -> Column:
    return lit(list(values)).cast("array<int>")


def _find_interaction_features(points_df: DataFrame) -> dict[int, int]:
    """Map each top feature's position to the position of its strongest interacting feature.

    Applicants are binned by the top feature's quantiles. Within each bin, its contribution is regressed on
    each other feature, and the feature that explains the most variance across all bins is selected.
    """
    binned_df = with_quantile_bin(
        points_df, points_df, POSITION, "feature_value", _INTERACTION_BINS
    )
    pairs_df = binned_df.select(
        POSITION,
        "bin",
        "contribution",
        posexplode_outer(FEATURE_VALUES).alias("partner", "other"),
    )
    min_value = F.min("other")
    max_value = F.max("other")
    explained_sum_squares = safe_divide(
        F.pow(regr_sxy("contribution", "other"), 2), regr_sxx("contribution", "other")
    )
    bin_groups = pairs_df.filter(col("partner") != col(POSITION)).groupBy(
        POSITION, "partner", "bin"
    )
    bin_stats_df = bin_groups.agg(
        when(min_value < max_value, explained_sum_squares).alias("explained"),
        min_value.alias("least"),
        max_value.alias("greatest"),
        bool_or(isnull("other")).alias("has_null"),
    )
    ranking_flags = struct(
        coalesce(F.min("least") < F.max("greatest"), lit(False)).alias("varies"),
        (bool_or("has_null") & isnotnull(F.min("least"))).alias("partly_null"),
    )
    candidates_df = bin_stats_df.groupBy(POSITION, "partner").agg(
        ranking_flags.alias("merit"),
        F.round(coalesce_zero(F.sum("explained")), 9).alias("explained"),
    )
    sort_key = struct("merit.varies", "explained", "merit.partly_null", -col("partner"))
    return dict(
        candidates_df.groupBy(POSITION).agg(max_by("partner", sort_key)).collect()
    )
