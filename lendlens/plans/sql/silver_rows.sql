-- uses: clean_applications, application_features, bureau_features, installment_features
-- uses: previous_application_features, card_features, pos_features
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '^(bureau|inst|prev|card|pos)_')),
    coalesce(COLUMNS('^(bureau|inst|prev|card|pos)_.*'), 0) AS "\0",
    bureau_total_debt / nullif(bureau_total_credit, 0) AS bureau_debt_utilization,
    coalesce(bureau_total_debt, 0) / nullif(amt_income_total, 0) AS total_debt_to_income
FROM clean_applications
JOIN application_features USING (split, sk_id_curr)
LEFT JOIN bureau_features USING (sk_id_curr)
LEFT JOIN installment_features USING (sk_id_curr)
LEFT JOIN previous_application_features USING (sk_id_curr)
LEFT JOIN card_features USING (sk_id_curr)
LEFT JOIN pos_features USING (sk_id_curr)
