-- uses: confusion_by_threshold
SELECT
    model,
    count(*) FILTER (meets_targets)::INT AS qualifying,
    max(c.threshold_pct) FILTER (meets_targets) AS threshold_pct,
    min(c.threshold_pct) FILTER (meets_targets) AS strictest_pct,
    arg_max(approved / (approved + rejected), c.threshold_pct) FILTER (meets_targets) AS approval_rate,
    arg_max(false_negatives / approved, c.threshold_pct) FILTER (meets_targets) AS default_rate
FROM confusion_by_threshold c
GROUP BY model
