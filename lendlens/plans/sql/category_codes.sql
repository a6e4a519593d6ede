-- uses: application_labels
SELECT feature, label, (row_number() OVER (PARTITION BY feature ORDER BY label) - 1)::INT AS code, count(*) AS row_count
FROM application_labels
WHERE split = 'train'
GROUP BY feature, label
