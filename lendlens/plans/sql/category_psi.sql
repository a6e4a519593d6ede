-- uses: label_drift
SELECT
    feature,
    count(*) AS label_count,
    coalesce(sum(new_rows) FILTER (baseline_rows = 0), 0)::BIGINT AS unseen_rows,
    sum(psi_term) AS psi
FROM label_drift
GROUP BY feature
