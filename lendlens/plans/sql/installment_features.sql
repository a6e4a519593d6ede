WITH payments AS (
    SELECT
        sk_id_curr,
        days_entry_payment::DOUBLE - days_instalment AS delay,
        CASE
            WHEN isfinite(amt_instalment) AND isfinite(amt_payment) AND amt_instalment > amt_payment
            THEN amt_instalment - amt_payment ELSE 0
        END AS underpayment
    FROM installments_payments
)
SELECT
    sk_id_curr,
    count(*) AS inst_total_payments,
    coalesce(avg(delay), 0) AS inst_avg_days_late,
    count(*) FILTER (delay > 0) / count(*) AS inst_pct_late,
    count(*) FILTER (delay > 0) AS inst_count_late,
    avg(underpayment) AS inst_avg_underpay
FROM payments
GROUP BY sk_id_curr
