"""Column names of the applicant tables, grouped by source."""

CUSTOMER_ID = "sk_id_curr"
BUREAU_LOAN_ID = "sk_id_bureau"
PREVIOUS_LOAN_ID = "sk_id_prev"
TARGET = "target"

SPLIT = "split"
TRAIN, TEST = SPLITS = ("train", "test")
APPLICANT_KEY = (SPLIT, CUSTOMER_ID)

SUBSET = "subset"
FIT, VALIDATION = ("fit", "validation")
FOLD = "fold"

# Array column of an applicant's features in model input order: numeric values and category codes, nulls preserved.
FEATURE_VALUES = "feature_values"

AMOUNTS = ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price")
EXT_SOURCES = ("ext_source_1", "ext_source_2", "ext_source_3")
APPLICATION_CATEGORIES = (
    "name_contract_type",
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "occupation_type",
    "organization_type",
    "weekday_appr_process_start",
    "fondkapremont_mode",
    "housetype_mode",
    "wallsmaterial_mode",
    "emergencystate_mode",
)
AFFORDABILITY_RATIOS = (
    "debt_to_income",
    "annuity_to_income",
    "goods_credit_ratio",
    "income_per_person",
    "employed_to_age_ratio",
)
BUREAU_FEATURES = (
    "bureau_total_loans",
    "bureau_active_count",
    "bureau_avg_credit_age_years",
    "bureau_total_credit",
    "bureau_total_debt",
    "bureau_avg_bb_dpd_rate",
    "bureau_total_bb_dpd_months",
)
BUREAU_RATIOS = ("bureau_debt_utilization", "total_debt_to_income")
INSTALLMENT_FEATURES = (
    "inst_total_payments",
    "inst_avg_days_late",
    "inst_pct_late",
    "inst_count_late",
    "inst_avg_underpay",
)
PREVIOUS_APPLICATION_FEATURES = (
    "prev_app_count",
    "prev_approved_count",
    "prev_refused_count",
    "prev_app_rejection_rate",
    "prev_avg_credit",
)
CARD_FEATURES = (
    "card_avg_utilization",
    "card_max_utilization",
    "card_avg_balance",
    "card_avg_payment_ratio",
)
POS_FEATURES = ("pos_count_months", "pos_pct_dpd", "pos_max_dpd", "pos_loan_count")
CROSS_TABLE_RATIOS = (
    "combined_late_signal",
    "total_all_debt_to_income",
    "bureau_active_ratio",
    "annuity_per_person",
    "inst_underpay_ratio",
    "prev_credit_vs_current",
)
RISK_FLAGS = ("flag_high_card_util", "flag_high_risk_profile", "flag_no_credit_history")
RISK_BINS = ("dti_risk_bin", "credit_age_bin")
RISK_SEGMENTS = RISK_FLAGS + RISK_BINS

# The 72 model features, in gold-layer column order.
GOLD_FEATURES = (
    *AMOUNTS,
    "days_birth",
    "days_employed_years",
    "cnt_fam_members",
    *EXT_SOURCES,
    "ext_source_mean",
    "ext_source_std",
    "ext_source_count",
    "is_unemployed",
    *APPLICATION_CATEGORIES,
    *AFFORDABILITY_RATIOS,
    *BUREAU_FEATURES,
    *BUREAU_RATIOS,
    *INSTALLMENT_FEATURES,
    *PREVIOUS_APPLICATION_FEATURES,
    *CARD_FEATURES,
    *POS_FEATURES,
    *CROSS_TABLE_RATIOS,
    *RISK_SEGMENTS,
)
CATEGORY_FEATURES = APPLICATION_CATEGORIES + RISK_BINS
NUMERIC_FEATURES = tuple(
    name for name in GOLD_FEATURES if name not in CATEGORY_FEATURES
)
