SELECT
    sk_id_curr,
    count(*) AS pos_count_months,
    count(*) FILTER (sk_dpd > 0) / count(*) AS pos_pct_dpd,
    coalesce(max(sk_dpd), 0) AS pos_max_dpd,
    count(DISTINCT sk_id_prev) AS pos_loan_count
FROM pos_cash_balance
GROUP BY sk_id_curr
