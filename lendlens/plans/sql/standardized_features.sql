-- uses: standardized_values
SELECT
    [*COLUMNS('^amt_')] AS amounts,
    [*COLUMNS('^ext_source_[123]')] AS ext_sources,
    [*COLUMNS('^(name|code|flag_own|weekday)_|_(type|mode)$')] AS app_categories,
    COLUMNS(lambda name: NOT regexp_matches(name, '^(amt|name|code|flag_own|weekday)_|_(type|mode|[123])$'))
FROM (
    PIVOT standardized_values ON feature IN (
        'amt_income_total', 'amt_credit', 'amt_annuity', 'amt_goods_price', 'days_birth', 'days_employed_years',
        'cnt_fam_members', 'ext_source_1', 'ext_source_2', 'ext_source_3', 'ext_source_mean', 'ext_source_std',
        'ext_source_count', 'is_unemployed', 'name_contract_type', 'code_gender', 'flag_own_car', 'flag_own_realty',
        'name_income_type', 'name_education_type', 'name_family_status', 'name_housing_type', 'occupation_type',
        'organization_type', 'weekday_appr_process_start', 'fondkapremont_mode', 'housetype_mode',
        'wallsmaterial_mode', 'emergencystate_mode', 'debt_to_income', 'annuity_to_income', 'goods_credit_ratio',
        'income_per_person', 'employed_to_age_ratio', 'bureau_total_loans', 'bureau_active_count',
        'bureau_avg_credit_age_years', 'bureau_total_credit', 'bureau_total_debt', 'bureau_avg_bb_dpd_rate',
        'bureau_total_bb_dpd_months', 'bureau_debt_utilization', 'total_debt_to_income', 'inst_total_payments',
        'inst_avg_days_late', 'inst_pct_late', 'inst_count_late', 'inst_avg_underpay', 'prev_app_count',
        'prev_approved_count', 'prev_refused_count', 'prev_app_rejection_rate', 'prev_avg_credit',
        'card_avg_utilization', 'card_max_utilization', 'card_avg_balance', 'card_avg_payment_ratio',
        'pos_count_months', 'pos_pct_dpd', 'pos_max_dpd', 'pos_loan_count', 'combined_late_signal',
        'total_all_debt_to_income', 'bureau_active_ratio', 'annuity_per_person', 'inst_underpay_ratio',
        'prev_credit_vs_current', 'flag_high_card_util', 'flag_high_risk_profile', 'flag_no_credit_history',
        'dti_risk_bin', 'credit_age_bin'
    ) USING first(value) GROUP BY split, sk_id_curr
)
