-- uses: card_months
SELECT
    sk_id_curr,
    coalesce(avg(utilization), 0) AS card_avg_utilization,
    coalesce(max(utilization), 0) AS card_max_utilization,
    coalesce(avg(balance), 0) AS card_avg_balance,
    coalesce(avg(payment_ratio), 0) AS card_avg_payment_ratio
FROM card_months
GROUP BY sk_id_curr
