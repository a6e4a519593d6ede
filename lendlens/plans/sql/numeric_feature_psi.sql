-- uses: gold_numbers
WITH deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT feature, list_sort(list(value)) AS sorted
        FROM gold_numbers
        WHERE split = 'train' AND value IS NOT NULL
        GROUP BY feature
    )
), bins AS (
    SELECT
        feature,
        CASE WHEN value IS NOT NULL THEN coalesce(len([cut FOR cut IN cuts IF value - cut > 1e-8]), 0) END AS bin,
        count(*) FILTER (split = 'train') / nullif((SELECT count(*) FROM application_train), 0) AS e,
        count(*) FILTER (split = 'test') / nullif((SELECT count(*) FROM application_test), 0) AS a
    FROM gold_numbers LEFT JOIN deciles USING (feature)
    GROUP BY feature, bin
)
SELECT
    feature,
    count(*)::INT AS bin_count,
    sum((greatest(a, 1e-6) - greatest(e, 1e-6)) * ln(greatest(a, 1e-6) / greatest(e, 1e-6)))
        FILTER (a + e IS NOT NULL) AS psi
FROM bins
GROUP BY feature
