-- uses: silver_rows
SELECT
    split, sk_id_curr,
    nullif(bureau_avg_credit_age_years, 0) AS bureau_avg_credit_age_years,
    nullif(inst_avg_days_late, 0) AS inst_avg_days_late,
    nullif(card_avg_utilization, 0) AS card_avg_utilization,
    nullif(card_max_utilization, 0) AS card_max_utilization
FROM silver_rows
