-- uses: logged_scores
WITH decided AS (
    SELECT
        coalesce(nullif(code_gender, ''), '__missing__') AS gender,
        CASE WHEN target IN (0, 1) THEN target END AS outcome,
        (score < 0.8)::INT AS approved
    FROM logged_scores
    WHERE model = 'xgb'
)
SELECT
    gender,
    count(*) AS applicants,
    avg(approved) AS approval_rate,
    approval_rate / nullif((SELECT avg(approved) FROM decided), 0) AS approval_ratio,
    avg(outcome) FILTER (approved = 1) AS default_rate,
    avg(1 - approved) FILTER (outcome = 0) AS false_reject_rate,
    avg(approved) FILTER (outcome = 1) AS miss_rate
FROM decided
GROUP BY gender
