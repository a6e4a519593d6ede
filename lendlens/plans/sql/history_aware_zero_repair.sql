-- uses: clean_applications, card_months
SELECT split, sk_id_curr, bureau_avg_credit_age_years, inst_avg_days_late, card_avg_utilization, card_max_utilization
FROM clean_applications
LEFT JOIN (
    SELECT sk_id_curr, avg(days_credit) / -365 AS bureau_avg_credit_age_years FROM bureau GROUP BY 1
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, avg(days_entry_payment::BIGINT - days_instalment) AS inst_avg_days_late
    FROM installments_payments GROUP BY 1
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, avg(utilization) AS card_avg_utilization, max(utilization) AS card_max_utilization
    FROM card_months GROUP BY 1
) USING (sk_id_curr)
