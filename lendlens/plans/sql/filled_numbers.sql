-- Numeric gold features with training medians in place of nulls.
-- uses: gold_numbers
SELECT split, sk_id_curr, feature, coalesce(value, middle, 0) AS value
FROM gold_numbers
LEFT JOIN (SELECT feature, median(value) AS middle FROM gold_numbers WHERE split = 'train' GROUP BY 1) USING (feature)
