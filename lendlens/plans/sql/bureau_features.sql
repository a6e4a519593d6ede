-- uses: bureau_loan_status
SELECT
    sk_id_curr,
    count(*) AS bureau_total_loans,
    count(*) FILTER (credit_active = 'Active') AS bureau_active_count,
    coalesce(avg(days_credit::DOUBLE) / -365, 0) AS bureau_avg_credit_age_years,
    coalesce(sum(amt_credit_sum) FILTER (isfinite(amt_credit_sum)), 0) AS bureau_total_credit,
    coalesce(sum(amt_credit_sum_debt) FILTER (isfinite(amt_credit_sum_debt)), 0) AS bureau_total_debt,
    coalesce(avg(bb_dpd_rate), 0) AS bureau_avg_bb_dpd_rate,
    coalesce(sum(bb_dpd_months), 0)::BIGINT AS bureau_total_bb_dpd_months
FROM bureau LEFT JOIN bureau_loan_status USING (sk_id_bureau)
GROUP BY sk_id_curr
