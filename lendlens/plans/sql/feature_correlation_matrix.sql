-- uses: gold_numbers
WITH cells AS (
    SELECT sk_id_curr, feature, value FROM gold_numbers WHERE split = 'train'
    UNION ALL
    SELECT sk_id_curr, 'target', CASE WHEN target IN (0, 1) THEN target END FROM application_train
), pairs AS (
    SELECT a.feature AS column_a, b.feature AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b ON a.sk_id_curr = b.sk_id_curr AND a.feature < b.feature
)
SELECT
    column_a, column_b,
    count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY column_a, column_b
