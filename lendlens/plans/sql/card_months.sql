-- Each card's month with its usable balance, utilization and payment ratio.
SELECT
    sk_id_curr,
    CASE WHEN isfinite(amt_balance) THEN amt_balance END AS balance,
    balance / nullif(amt_credit_limit_actual, 0) AS utilization,
    CASE
        WHEN isfinite(amt_payment_current) AND isfinite(amt_inst_min_regularity)
        THEN amt_payment_current / nullif(amt_inst_min_regularity, 0)
    END AS payment_ratio
FROM credit_card_balance
