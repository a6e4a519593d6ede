WITH RECURSIVE below AS (
    SELECT node_id, cover, leaf_value FROM model_nodes WHERE left_id IS NULL
    UNION ALL
    SELECT parent.node_id, below.cover, below.leaf_value
    FROM below JOIN (SELECT node_id, unnest([left_id, right_id]) AS child FROM model_nodes) AS parent ON child = below.node_id
), worths AS (
    SELECT node_id, sum(cover) AS cover, sum(cover * leaf_value) / sum(cover) AS worth FROM below GROUP BY node_id
), splits AS (
    SELECT
        model, feature,
        count(*) AS split_count,
        avg(low.cover * (low.worth - own.worth) ** 2 + high.cover * (high.worth - own.worth) ** 2) AS gain
    FROM model_nodes
    JOIN worths AS own USING (node_id)
    JOIN worths AS low ON low.node_id = left_id
    JOIN worths AS high ON high.node_id = right_id
    GROUP BY model, feature
), measured AS (
    SELECT
        model, feature,
        coalesce(split_count, 0) AS split_count,
        coalesce(
            CASE model
                WHEN 'lr' THEN coefficient
                WHEN 'lgb' THEN split_count
                ELSE gain / nullif(sum(gain) OVER (PARTITION BY model), 0)
            END,
            0
        ) AS importance
    FROM (SELECT unnest(['lr', 'xgb', 'lgb']) AS model, feature, coefficient FROM model_features)
    LEFT JOIN splits USING (model, feature)
)
SELECT
    *,
    (row_number() OVER (PARTITION BY model ORDER BY round(abs(importance), 10) DESC, feature))::INTEGER AS rank_no,
    rank_no <= if(model = 'lr', 20, 25) AS in_top
FROM measured
