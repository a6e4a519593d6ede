-- One row per gold row and feature: coded or filled, then centred and scaled by the training split.
-- uses: filled_numbers, gold_labels
WITH vocabularies AS (
    SELECT feature, list_sort(list(DISTINCT label)) AS labels FROM gold_labels WHERE split = 'train' GROUP BY feature
), plain AS (
    SELECT * FROM filled_numbers
    UNION ALL
    SELECT split, sk_id_curr, feature, coalesce(list_position(labels, label) - 1, len(labels), 0)
    FROM gold_labels LEFT JOIN vocabularies USING (feature)
), scaling AS (
    SELECT feature, avg(value) AS centre, CASE WHEN min(value) < max(value) THEN stddev_pop(value) END AS spread
    FROM plain
    WHERE split = 'train'
    GROUP BY feature
)
SELECT split, sk_id_curr, feature, (value - coalesce(centre, 0)) / coalesce(spread, 1) AS value
FROM plain LEFT JOIN scaling USING (feature)
