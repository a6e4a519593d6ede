"""Aggregate each history table to one row per customer.

Every metric reduces to a count, sum or max, so Spark partially aggregates before the shuffle. Even
a hot key, such as a pooled account holding a third of a table, shuffles only one row per task.
Input rows are not deduplicated, and no aggregate is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.columns import CUSTOMER_ID, BUREAU_LOAN_ID, PREVIOUS_LOAN_ID
from lendlens.functions import sql
from lendlens.operators.applications import NEGATIVE_DAYS_PER_YEAR

# Monthly statuses that mark a bureau loan as past due.
PAST_DUE = "status IN ('1', '2', '3', '4', '5')"
# Days from due date to payment date, negative if paid early; null if either date is missing.
PAYMENT_DELAY = "(bigint(days_entry_payment) - days_instalment)"
# Monthly card balance as a fraction of the credit limit; null if the limit is zero or missing.
CARD_UTILIZATION = f"try_divide({sql.finite('amt_balance')}, amt_credit_limit_actual)"
CARD_PAYMENT_RATIO = f"try_divide({sql.finite('amt_payment_current')}, {sql.finite('amt_inst_min_regularity')})"
# The theta sketch retains at most 2**13 hashes: counts are exact up to that size, with about 1% error above it.
LOAN_SKETCH_BITS = 13

LOAN_STATUS_AGGS = {
    "bb_months_count": "count(*)",
    "bb_dpd_months": f"count_if({PAST_DUE})",
    "bb_dpd_rate": f"count_if({PAST_DUE}) / count(*)",
}
BUREAU_LOAN_AGGS = {
    "bureau_total_loans": "count(*)",
    "bureau_active_count": "count_if(credit_active = 'Active')",
    "bureau_avg_credit_age_years": f"avg(days_credit) / {NEGATIVE_DAYS_PER_YEAR}",
    "bureau_total_credit": f"sum({sql.finite('amt_credit_sum')})",
    "bureau_total_debt": f"sum({sql.finite('amt_credit_sum_debt')})",
}
BUREAU_ARREARS_AGGS = {
    "bureau_avg_bb_dpd_rate": "avg(bb_dpd_rate)",
    "bureau_total_bb_dpd_months": "sum(bb_dpd_months)",
}
# An unpaid installment has a null delay and counts as neither late nor underpaid.
PAYMENT_TOTAL_AGGS = {
    "payments": "count(*)",
    "dated_payments": f"count({PAYMENT_DELAY})",
    "delay_days": f"sum({PAYMENT_DELAY})",
    "late_payments": f"count_if({PAYMENT_DELAY} > 0)",
    "underpaid": f"sum(greatest({sql.finite('amt_instalment')} - {sql.finite('amt_payment')}, 0))",
}
PAYMENT_FEATURE_FORMULAS = {
    "inst_total_payments": "payments",
    "inst_avg_days_late": "coalesce(try_divide(delay_days, dated_payments), 0)",
    "inst_pct_late": "late_payments / payments",
    "inst_count_late": "late_payments",
    "inst_avg_underpay": "underpaid / payments",
}
PREVIOUS_APPLICATION_AGGS = {
    "prev_app_count": "count(*)",
    "prev_approved_count": "count_if(name_contract_status = 'Approved')",
    "prev_refused_count": "count_if(name_contract_status = 'Refused')",
    "prev_app_rejection_rate": "count_if(name_contract_status = 'Refused') / count(*)",
    "prev_avg_credit": f"avg({sql.finite('amt_credit')})",
}
CARD_USAGE_AGGS = {
    "card_avg_utilization": f"avg({CARD_UTILIZATION})",
    "card_max_utilization": f"max({CARD_UTILIZATION})",
    "card_avg_balance": f"avg({sql.finite('amt_balance')})",
    "card_avg_payment_ratio": f"avg({CARD_PAYMENT_RATIO})",
}
POS_LOAN_AGGS = {
    "pos_count_months": "count(*)",
    "pos_pct_dpd": "count_if(sk_dpd > 0) / count(*)",
    "pos_max_dpd": "max(sk_dpd)",
    "pos_loan_count": f"count(DISTINCT {PREVIOUS_LOAN_ID})",
}
APPROX_POS_LOAN_AGGS = {
    "pos_count_months": "count(*)",
    "loan_estimate": f"theta_sketch_estimate(theta_sketch_agg({PREVIOUS_LOAN_ID}, {LOAN_SKETCH_BITS}))",
}


def aggregate_by_customer(
    df: DataFrame, aggs: sql.Formulas, *extra_aggs: Column
) -> DataFrame:
    """Compute `aggs` per customer, replacing null results with 0, and append `extra_aggs` unchanged."""
    coalesced_aggs = {name: f"coalesce({expr}, 0)" for name, expr in aggs.items()}
    return df.groupBy(CUSTOMER_ID).agg(*sql.columns(coalesced_aggs), *extra_aggs)


def summarize_loan_status(bureau_balance_df: DataFrame) -> DataFrame:
    """Compute months reported, months past due and the past-due rate for each bureau loan."""
    return bureau_balance_df.groupBy(BUREAU_LOAN_ID).agg(*sql.columns(LOAN_STATUS_AGGS))


def summarize_bureau(
    bureau_df: DataFrame, bureau_balance_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate bureau loan counts, age and amounts per customer, plus arrears if monthly statuses are given.

    The arrears rate weights all loans with status history equally, regardless of their duration.
    """
    if bureau_balance_df is None:
        return aggregate_by_customer(bureau_df, BUREAU_LOAN_AGGS)
    # AQE splits a skewed loan ID only if both join sides come directly from a shuffle.
    # Joining on the ID's bitwise complement forces this, at the cost of reshuffling the small summary.
    status_df = summarize_loan_status(bureau_balance_df).withColumnRenamed(
        BUREAU_LOAN_ID, "reported_loan"
    )
    loans_df = bureau_df.join(
        status_df, F.expr(f"~{BUREAU_LOAN_ID} = ~reported_loan"), "left"
    )
    return aggregate_by_customer(loans_df, BUREAU_LOAN_AGGS | BUREAU_ARREARS_AGGS)


def compute_payment_totals(payments_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the additive per-customer totals used by the payment features. Supports streaming input."""
    return aggregate_by_customer(payments_df, PAYMENT_TOTAL_AGGS, *extra_aggs)


def derive_payment_features(
    totals_df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Derive the five payment features from `compute_payment_totals` output and append `passthrough_cols`."""
    return totals_df.select(
        CUSTOMER_ID, *sql.columns(PAYMENT_FEATURE_FORMULAS), *passthrough_cols
    )


def summarize_installments(payments_df: DataFrame) -> DataFrame:
    """Compute late-payment and underpayment features from each customer's installment payments."""
    return derive_payment_features(compute_payment_totals(payments_df))


def summarize_previous_applications(previous_applications_df: DataFrame) -> DataFrame:
    """Aggregate the count, outcomes and mean amount of each customer's previous applications with this lender."""
    return aggregate_by_customer(previous_applications_df, PREVIOUS_APPLICATION_AGGS)


def summarize_cards(card_balance_df: DataFrame) -> DataFrame:
    """Aggregate card utilization, balance and payment-to-minimum ratio per customer. Values are not clipped."""
    return aggregate_by_customer(card_balance_df, CARD_USAGE_AGGS)


def summarize_pos_loans(pos_balance_df: DataFrame) -> DataFrame:
    """Aggregate arrears and the exact distinct count of point-of-sale and cash loans per customer.

    Spark first groups by customer and loan, which distributes a skewed customer's loans across all tasks.
    """
    return aggregate_by_customer(pos_balance_df, POS_LOAN_AGGS)


def estimate_pos_loan_counts(pos_balance_df: DataFrame) -> DataFrame:
    """Count months and estimate distinct loans per customer, using one shuffle and bounded memory per key.

    A theta sketch needs only a few bytes for a typical customer, and its estimate is unaffected
    by row order or duplicates.
    """
    return aggregate_by_customer(pos_balance_df, APPROX_POS_LOAN_AGGS)
