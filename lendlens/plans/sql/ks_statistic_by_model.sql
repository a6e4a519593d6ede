-- uses: roc_curve_points
SELECT
    model,
    max(tpr - fpr) FILTER (point_no > 0) AS ks_statistic,
    first(threshold ORDER BY tpr - fpr DESC, point_no) FILTER (point_no > 0 AND tpr - fpr IS NOT NULL) AS threshold
FROM roc_curve_points
GROUP BY model
