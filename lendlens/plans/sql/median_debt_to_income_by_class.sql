-- uses: clean_applications, application_features
SELECT
    target,
    count(*) AS applicants,
    count(debt_to_income) AS ratio_count,
    median(debt_to_income) AS median_debt_to_income
FROM clean_applications JOIN application_features USING (split, sk_id_curr)
WHERE target IN (0, 1)
GROUP BY target
