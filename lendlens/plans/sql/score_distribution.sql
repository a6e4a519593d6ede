-- uses: logged_scores
WITH scores AS (
    SELECT model, score FROM logged_scores
    UNION ALL
    SELECT 'ensemble', avg(score) FROM logged_scores GROUP BY sk_id_curr HAVING count(*) = 4
)
SELECT
    model,
    count(score) AS score_count,
    avg(score) AS score_mean,
    stddev_samp(score) AS score_std,
    min(score) AS score_min,
    quantile_cont(score, 0.25) AS p25,
    quantile_cont(score, 0.5) AS p50,
    quantile_cont(score, 0.75) AS p75,
    max(score) AS score_max
FROM unnest(['lr', 'rf', 'xgb', 'lgb', 'ensemble']) AS models (model) LEFT JOIN scores USING (model)
GROUP BY model
