-- The confusion counts of every model at every candidate threshold.
-- uses: logged_scores
SELECT
    model, threshold_pct::INT AS threshold_pct,
    count(*) FILTER (target = 0 AND score < threshold_pct / 100) AS true_negatives,
    count(*) FILTER (target = 0 AND score >= threshold_pct / 100) AS false_positives,
    count(*) FILTER (target = 1 AND score < threshold_pct / 100) AS false_negatives,
    count(*) FILTER (target = 1 AND score >= threshold_pct / 100) AS true_positives,
    true_negatives + false_negatives AS approved,
    true_positives + false_positives AS rejected,
    approved > 0 AND 100 * approved >= 70 * (approved + rejected) AND 100 * false_negatives <= 7 * approved
        AS meets_targets
FROM (
    SELECT model, unnest(range(10, 100, 5)) AS threshold_pct FROM unnest(['lr', 'rf', 'xgb', 'lgb']) AS models (model)
)
LEFT JOIN logged_scores USING (model)
GROUP BY model, threshold_pct
