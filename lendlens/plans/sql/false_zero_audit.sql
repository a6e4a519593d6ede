-- uses: clean_applications, card_months
WITH figures AS (
    SELECT sk_id_curr, 'bureau_avg_credit_age_years' AS feature, avg(days_credit) AS value FROM bureau GROUP BY 1
    UNION ALL
    SELECT sk_id_curr, 'inst_avg_days_late', avg(days_entry_payment::BIGINT - days_instalment)
    FROM installments_payments GROUP BY 1
    UNION ALL SELECT sk_id_curr, 'card_avg_utilization', avg(utilization) FROM card_months GROUP BY 1
    UNION ALL SELECT sk_id_curr, 'card_max_utilization', max(utilization) FROM card_months GROUP BY 1
), wanted AS (
    SELECT split, unnest(
        ['bureau_avg_credit_age_years', 'inst_avg_days_late', 'card_avg_utilization', 'card_max_utilization']
    ) AS feature
    FROM unnest(['train', 'test']) AS splits (split)
)
SELECT
    wanted.split, wanted.feature,
    count(a.sk_id_curr) - count(figures.feature) AS no_history,
    count(figures.feature) - count(value) AS no_usable_row,
    count(*) FILTER (value = 0) AS true_zero,
    count(*) FILTER (value <> 0) AS non_zero
FROM wanted
LEFT JOIN clean_applications a ON a.split = wanted.split
LEFT JOIN figures ON figures.sk_id_curr = a.sk_id_curr AND figures.feature = wanted.feature
GROUP BY ALL
