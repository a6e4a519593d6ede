-- uses: silver_rows
SELECT
    split, sk_id_curr,
    (card_avg_utilization > 0.8)::INT AS flag_high_card_util,
    (prev_app_rejection_rate > 0.3 AND inst_pct_late > 0.2 AND card_avg_utilization > 0.6)::INT
        AS flag_high_risk_profile,
    (bureau_total_loans = 0)::INT AS flag_no_credit_history,
    CASE
        WHEN debt_to_income < 1 THEN 'low'
        WHEN debt_to_income < 2 THEN 'medium'
        WHEN debt_to_income < 4 THEN 'high'
        ELSE 'very_high'
    END AS dti_risk_bin,
    CASE
        WHEN bureau_avg_credit_age_years = 0 THEN 'no_history'
        WHEN bureau_avg_credit_age_years < 1 THEN 'new'
        WHEN bureau_avg_credit_age_years < 3 THEN 'short'
        WHEN bureau_avg_credit_age_years < 7 THEN 'medium'
        ELSE 'long'
    END AS credit_age_bin
FROM silver_rows
