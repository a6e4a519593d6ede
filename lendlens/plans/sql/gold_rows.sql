-- uses: silver_rows, false_zero_repair, cross_table_ratios, risk_bins_and_flags
SELECT *
FROM (
    SELECT * EXCLUDE (
        days_employed, bureau_avg_credit_age_years, inst_avg_days_late, card_avg_utilization, card_max_utilization
    )
    FROM silver_rows
)
JOIN false_zero_repair USING (split, sk_id_curr)
JOIN cross_table_ratios USING (split, sk_id_curr)
JOIN risk_bins_and_flags USING (split, sk_id_curr)
