-- uses: gold_layer, payment_origins
SELECT gold_layer.*, coalesce(origin <> 'kept', false) AS refreshed
FROM gold_layer LEFT JOIN payment_origins USING (sk_id_curr)
