-- uses: release_inputs, gold_numbers, gold_labels
WITH offered AS (
    SELECT feature FROM gold_numbers UNION SELECT feature FROM gold_labels
), counts AS (
    SELECT
        feature,
        count(*) - count(feature_value) AS missing,
        count(*) FILTER (kind = 'category' AND feature_value = len(vocabulary)) AS unseen
    FROM release_inputs JOIN model_features USING (feature)
    WHERE split = 'test'
    GROUP BY feature
)
SELECT
    coalesce(offered.feature, expected.feature) AS feature,
    CASE WHEN offered.feature IS NULL THEN 'absent' WHEN kind IS NULL THEN 'ignored' ELSE 'matched' END AS status,
    coalesce(missing, 0) AS missing_rows,
    coalesce(unseen, 0) AS unseen_rows
FROM offered
FULL JOIN model_features expected ON expected.feature = offered.feature
LEFT JOIN counts ON counts.feature = expected.feature
