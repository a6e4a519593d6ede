-- Whether each customer's payments were loaded before the cutoff, since, or both.
SELECT
    sk_id_curr,
    CASE
        WHEN max(loaded_at) < TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 'kept'
        WHEN min(loaded_at) < TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 'updated'
        ELSE 'inserted'
    END AS origin
FROM installments_payments
GROUP BY sk_id_curr
