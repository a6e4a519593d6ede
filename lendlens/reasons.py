"""Customer-facing reason text for each feature, worded to suit both approvals and rejections."""

from lendlens.columns import (
    CARD_FEATURES,
    EXT_SOURCES,
    INSTALLMENT_FEATURES,
    POS_FEATURES,
    PREVIOUS_APPLICATION_FEATURES,
)

_FEATURES_BY_TOPIC = {
    "Your income": ("amt_income_total", "income_per_person", "name_income_type"),
    "The kind and size of the loan": (
        "name_contract_type",
        "amt_credit",
        "amt_annuity",
        "prev_credit_vs_current",
    ),
    "The price of the goods financed": ("amt_goods_price", "goods_credit_ratio"),
    "The loan in relation to your income": (
        "debt_to_income",
        "dti_risk_bin",
        "annuity_to_income",
    ),
    "Your total debt in relation to your income": (
        "total_debt_to_income",
        "total_all_debt_to_income",
    ),
    "Your scores with credit agencies": (
        *EXT_SOURCES,
        "ext_source_mean",
        "ext_source_std",
        "ext_source_count",
    ),
    "How long you have been in your job": (
        "days_employed_years",
        "employed_to_age_ratio",
        "is_unemployed",
    ),
    "Your occupation and education": (
        "occupation_type",
        "organization_type",
        "name_education_type",
    ),
    "Your age": ("days_birth",),
    "Your gender": ("code_gender",),
    "Your household": ("cnt_fam_members", "annuity_per_person", "name_family_status"),
    "The property you own": ("flag_own_car", "flag_own_realty"),
    "Your housing": ("name_housing_type", "housetype_mode"),
    "The state of your home": (
        "fondkapremont_mode",
        "wallsmaterial_mode",
        "emergencystate_mode",
    ),
    "The day on which you applied": ("weekday_appr_process_start",),
    "The number of your loans with other lenders": (
        "bureau_total_loans",
        "bureau_active_count",
        "bureau_active_ratio",
    ),
    "What you owe other lenders": (
        "bureau_total_credit",
        "bureau_total_debt",
        "bureau_debt_utilization",
    ),
    "The length of your credit history": (
        "bureau_avg_credit_age_years",
        "credit_age_bin",
        "flag_no_credit_history",
    ),
    "Your payment record with other lenders": (
        "bureau_avg_bb_dpd_rate",
        "bureau_total_bb_dpd_months",
    ),
    "Your payment record with us": (
        *INSTALLMENT_FEATURES,
        "inst_underpay_ratio",
        *POS_FEATURES,
    ),
    "Your credit record as a whole": ("combined_late_signal", "flag_high_risk_profile"),
    "Your earlier applications with us": PREVIOUS_APPLICATION_FEATURES,
    "How you use your credit cards": (*CARD_FEATURES, "flag_high_card_util"),
}

REASON_TEXTS = {
    feature: topic
    for topic, features in _FEATURES_BY_TOPIC.items()
    for feature in features
}
