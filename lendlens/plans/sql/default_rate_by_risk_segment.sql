-- uses: gold_rows
SELECT
    flag_high_card_util, flag_high_risk_profile, flag_no_credit_history, dti_risk_bin, credit_age_bin,
    count(*) AS applicants,
    sum(target)::BIGINT AS defaults,
    avg(target) AS default_rate,
    avg(target) / nullif((SELECT avg(target) FROM application_train WHERE target IN (0, 1)), 0) AS lift,
    coalesce(sum(amt_credit), 0) AS total_credit,
    coalesce(sum(amt_credit * target), 0) AS defaulted_credit
FROM gold_rows
WHERE target IN (0, 1)
GROUP BY flag_high_card_util, flag_high_risk_profile, flag_no_credit_history, dti_risk_bin, credit_age_bin
