SELECT
    sk_id_bureau,
    count(*) AS bb_months_count,
    count(*) FILTER (status IN ('1', '2', '3', '4', '5')) AS bb_dpd_months,
    bb_dpd_months / bb_months_count AS bb_dpd_rate
FROM bureau_balance
GROUP BY sk_id_bureau
