-- uses: release_scores
WITH scores AS (
    SELECT substr(name, 8) AS model, round(score, 12) AS score, target
    FROM (UNPIVOT release_scores ON COLUMNS('^target_') INTO NAME name VALUE score)
    JOIN application_train USING (sk_id_curr)
    WHERE split = 'train' AND target IN (0, 1)
), placed AS (
    SELECT
        *,
        sum(1 - target) OVER (PARTITION BY model ORDER BY score)
            - sum(1 - target) OVER (PARTITION BY model, score) / 2 AS repayers_below,
        avg(target) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here
    FROM scores
)
SELECT
    model,
    count(score) AS applicants,
    avg(repayers_below) FILTER (target = 1) / nullif(sum(1 - target), 0) AS roc_auc,
    avg(precision_here) FILTER (target = 1) AS pr_auc,
    coalesce(avg((score < 0.8)::INT), 0) AS approval_rate,
    coalesce(avg(target) FILTER (score < 0.8), 0) AS default_rate,
    approval_rate >= 0.7 AND default_rate <= 0.07 AS meets_targets
FROM unnest(['lr', 'rf', 'xgb', 'lgb', 'ensemble']) AS models (model) LEFT JOIN placed USING (model)
GROUP BY model
