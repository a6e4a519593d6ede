-- uses: installment_features, payment_origins
SELECT * FROM installment_features JOIN payment_origins USING (sk_id_curr)
