-- The production model's rates at every threshold in whole thousandths and ten-thousandths, halves to even.
-- uses: confusion_by_threshold
WITH fractions AS (
    SELECT
        threshold_pct, meets_targets,
        unnest(['recall', 'precision', 'approval', 'default', 'miss']) AS rate,
        unnest([true_positives, true_positives, approved, false_negatives, false_negatives]) AS part,
        unnest([
            true_positives + false_negatives, rejected, approved + rejected, approved, true_positives + false_negatives
        ]) AS whole
    FROM confusion_by_threshold
    WHERE model = 'xgb'
)
SELECT
    threshold_pct, meets_targets, rate, scale,
    part * scale // greatest(whole, 1) AS floored,
    floored + (2 * (part * scale - floored * whole) + floored % 2 > whole)::INT AS units
FROM (SELECT *, unnest([1000, 10000]) AS scale FROM fractions)
