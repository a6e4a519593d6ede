SELECT
    sk_id_curr, target,
    count(*) OVER () / (2 * count(*) OVER own_class) AS balanced_weight,
    count(*) FILTER (target = 0) OVER () / count(*) OVER own_class AS ratio_weight
FROM application_train
WHERE target IN (0, 1)
WINDOW own_class AS (PARTITION BY target)
