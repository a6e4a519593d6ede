-- uses: installment_features
SELECT *
FROM installment_features
JOIN (
    SELECT sk_id_curr, make_timestamp(epoch_us(max(loaded_at)))::DATE AS last_loaded_on
    FROM installments_payments
    GROUP BY sk_id_curr
) USING (sk_id_curr)
