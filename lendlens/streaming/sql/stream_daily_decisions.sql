SELECT
    make_timestamp(epoch_us(scored_at))::DATE AS score_date,
    count(*) AS applications,
    count(*) - count(score) AS unscored,
    count(*) FILTER (score < 0.8) AS approved,
    count(*) FILTER (score >= 0.8) AS rejected,
    avg(score) AS mean_score,
    approved / nullif(count(score), 0) AS approval_rate,
    approval_rate < 0.7 AS below_target
FROM (SELECT scored_at, CASE WHEN score_xgb BETWEEN 0 AND 1 THEN score_xgb END AS score FROM score_history)
GROUP BY score_date
