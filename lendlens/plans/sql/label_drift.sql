-- Each label's rows in both application tables and its part in the stability index.
-- uses: application_labels
WITH shares AS (
    SELECT
        feature, label,
        count(*) FILTER (split = 'train') AS baseline_rows,
        count(*) FILTER (split = 'test') AS new_rows,
        baseline_rows / nullif((SELECT count(*) FROM application_train), 0) AS e,
        new_rows / nullif((SELECT count(*) FROM application_test), 0) AS a
    FROM application_labels
    GROUP BY feature, label
)
SELECT
    * EXCLUDE (e, a),
    CASE
        WHEN a + e IS NOT NULL
        THEN (greatest(a, 1e-6) - greatest(e, 1e-6)) * ln(greatest(a, 1e-6) / greatest(e, 1e-6))
    END AS psi_term
FROM shares
