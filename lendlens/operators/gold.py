"""Gold layer: model-ready features. All silver-to-gold transformations are row-wise and need no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendlens.columns import (
    CUSTOMER_ID,
    GOLD_FEATURES,
    BUREAU_LOAN_ID,
    SPLIT,
    SPLITS,
    TARGET,
)
from lendlens.functions import sql
from lendlens.operators import history
from lendlens.operators.applications import applicants, with_application_features
from lendlens.operators.silver import (
    build_history_summaries,
    build_silver,
    with_history,
)
from lendlens.sources.schemas import HISTORY_TABLES, get_join_key
from lendlens.sources.tables import Tables

# Features where silver's default of 0 for "no history" could be mistaken for a real value, keyed by source table.
FALSE_ZERO_AGGS = {
    "bureau": {
        "bureau_avg_credit_age_years": history.BUREAU_LOAN_AGGS[
            "bureau_avg_credit_age_years"
        ]
    },
    "installments_payments": {"inst_avg_days_late": f"avg({history.PAYMENT_DELAY})"},
    "credit_card_balance": {
        name: history.CARD_USAGE_AGGS[name]
        for name in ("card_avg_utilization", "card_max_utilization")
    },
}
FALSE_ZERO_FEATURES = tuple(name for aggs in FALSE_ZERO_AGGS.values() for name in aggs)
LATE_RATE_FEATURES = ("inst_pct_late", "pos_pct_dpd", "bureau_avg_bb_dpd_rate")

# Exclusive upper bounds for each band, and thresholds for the risk flags.
DEBT_TO_INCOME_BANDS = {"low": 1.0, "medium": 2.0, "high": 4.0}
CREDIT_AGE_BANDS = {"new": 1.0, "short": 3.0, "medium": 7.0}
HIGH_CARD_UTILIZATION = 0.8
HIGH_RISK_PROFILE = {
    "prev_app_rejection_rate": 0.3,
    "inst_pct_late": 0.2,
    "card_avg_utilization": 0.6,
}

CROSS_TABLE_FORMULAS = {
    "combined_late_signal": f"{sql.total(LATE_RATE_FEATURES)} / {len(LATE_RATE_FEATURES)}",
    "total_all_debt_to_income": f"try_divide({sql.total(['amt_credit', 'bureau_total_debt'])}, amt_income_total)",
    "bureau_active_ratio": "try_divide(bureau_active_count, bureau_total_loans)",
    "annuity_per_person": "try_divide(amt_annuity, cnt_fam_members)",
    "inst_underpay_ratio": "try_divide(inst_avg_underpay, amt_annuity)",
    "prev_credit_vs_current": "try_divide(prev_avg_credit, amt_credit)",
}
SEGMENT_FORMULAS = {
    "flag_high_card_util": sql.flag_expr(
        f"card_avg_utilization > {HIGH_CARD_UTILIZATION}"
    ),
    "flag_high_risk_profile": sql.flag_expr(
        " AND ".join(
            f"{name} > {threshold}" for name, threshold in HIGH_RISK_PROFILE.items()
        )
    ),
    "flag_no_credit_history": sql.flag_expr("bureau_total_loans = 0"),
    "dti_risk_bin": sql.bucket_expr(
        "debt_to_income", DEBT_TO_INCOME_BANDS, "very_high", missing="very_high"
    ),
    "credit_age_bin": sql.bucket_expr(
        "bureau_avg_credit_age_years", CREDIT_AGE_BANDS, "long", missing="no_history"
    ),
}


def repair_false_zeros(silver_df: DataFrame) -> DataFrame:
    """Replace 0 with null in any `FALSE_ZERO_FEATURES` columns present. Genuine zeros are also replaced."""
    present_features = [
        name for name in FALSE_ZERO_FEATURES if name in silver_df.columns
    ]
    return sql.with_formulas(
        silver_df, {name: f"nullif({name}, 0)" for name in present_features}
    )


def compute_nullable_features(tables: Tables) -> DataFrame:
    """Compute `FALSE_ZERO_FEATURES` per applicant, with null only where there are no values to aggregate.

    `<table>_rows` is the applicant's row count in each history table, or null if there are no rows.
    """
    features_df = applicants(tables).select(SPLIT, CUSTOMER_ID)
    for table, aggs in FALSE_ZERO_AGGS.items():
        agg_df = (
            tables[table]
            .groupBy(CUSTOMER_ID)
            .agg(*sql.columns({**aggs, f"{table}_rows": "count(*)"}))
        )
        features_df = features_df.join(agg_df, CUSTOMER_ID, "left")
    return features_df


def with_cross_table_ratios(silver_df: DataFrame) -> DataFrame:
    """Add the combined late-payment signal and five ratios derived from history and application columns."""
    return sql.with_formulas(silver_df, CROSS_TABLE_FORMULAS)


def with_risk_segments(repaired_df: DataFrame) -> DataFrame:
    """Add three risk flags and two binned features. A null debt-to-income ratio falls in the highest bin."""
    return sql.with_formulas(repaired_df, SEGMENT_FORMULAS)


def build_gold(silver_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the keys, target, ordered gold features and `passthrough_cols`, skipping missing columns.

    Also accepts a gold DataFrame, to recompute derived features after an input column has changed.
    """
    derived_df = with_risk_segments(
        with_cross_table_ratios(repair_false_zeros(silver_df))
    )
    available_cols = set(derived_df.columns)
    return derived_df.selectExpr(
        [
            name
            for name in (SPLIT, CUSTOMER_ID, TARGET, *GOLD_FEATURES, *passthrough_cols)
            if name in available_cols
        ]
    )


def find_missing_features(gold_df: DataFrame) -> list[str]:
    """Return the gold feature columns missing from the DataFrame."""
    available_cols = set(gold_df.columns)
    return [name for name in GOLD_FEATURES if name not in available_cols]


def segment_applicants(tables: Tables, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Return applications with their risk flags and bins, reading only the required history tables."""
    summaries = [
        history.summarize_bureau(tables["bureau"]),
        history.summarize_installments(tables["installments_payments"]),
        history.summarize_previous_applications(tables["previous_application"]),
        history.summarize_cards(tables["credit_card_balance"]),
    ]
    applications_df = with_application_features(applicants(tables, splits))
    return with_risk_segments(
        repair_false_zeros(with_history(applications_df, summaries))
    )


def build_gold_from_raw(tables: Tables, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Build gold features for the given splits from the raw tables, without persisting intermediate layers."""
    return build_gold(
        build_silver(applicants(tables, splits), build_history_summaries(tables))
    )


def build_gold_for_subset(applications_df: DataFrame, tables: Tables) -> DataFrame:
    """Build gold features for a small subset of applicants, filtering history with semi joins before aggregating.

    Spark broadcasts the IDs if they are small enough, and falls back to a shuffle join otherwise.
    """
    customer_ids_df = applications_df.select(CUSTOMER_ID)
    filtered_tables = {
        table: tables[table].join(customer_ids_df, CUSTOMER_ID, "left_semi")
        for table in HISTORY_TABLES
        if get_join_key(table) == CUSTOMER_ID
    }
    loan_ids_df = filtered_tables["bureau"].select(BUREAU_LOAN_ID).distinct()
    filtered_tables["bureau_balance"] = tables["bureau_balance"].join(
        loan_ids_df, BUREAU_LOAN_ID, "left_semi"
    )
    return build_gold(
        build_silver(applications_df, build_history_summaries(filtered_tables))
    )
