-- uses: application_labels, category_codes
SELECT
    sk_id_curr, feature, label,
    coalesce(known.code, sizes.labels, 0)::INT AS code,
    coalesce(known.code, -1) AS ordinal_code,
    known.code IS NULL AS unseen
FROM application_labels
LEFT JOIN category_codes known USING (feature, label)
LEFT JOIN (SELECT feature, count(*) AS labels FROM category_codes GROUP BY feature) sizes USING (feature)
WHERE split = 'test'
