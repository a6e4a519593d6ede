-- Every gold row's value of each input of the stored release.
-- uses: gold_rows, gold_numbers, gold_labels
SELECT
    split, sk_id_curr, feature, feature_no, coefficient,
    CASE
        WHEN kind = 'numeric' THEN value
        WHEN label IS NOT NULL THEN coalesce(list_position(vocabulary, label) - 1, len(vocabulary))
    END AS feature_value,
    coalesce(feature_value, fill_value) AS filled_value,
    (filled_value - scale_mean) / scale_std AS scaled_value
FROM (SELECT split, sk_id_curr, unnest((SELECT list(feature) FROM model_features)) AS feature FROM gold_rows)
JOIN model_features USING (feature)
LEFT JOIN gold_numbers USING (split, sk_id_curr, feature)
LEFT JOIN gold_labels USING (split, sk_id_curr, feature)
