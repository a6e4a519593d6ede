-- Every gold row scored by the stored release, by walking each tree from its root.
-- uses: gold_rows, release_inputs
WITH RECURSIVE roots AS (
    SELECT list(node_id) AS ids FROM model_nodes
    WHERE node_id NOT IN (SELECT unnest([left_id, right_id]) FROM model_nodes WHERE left_id IS NOT NULL)
), walk AS (
    SELECT split, sk_id_curr, unnest((SELECT ids FROM roots)) AS node_id FROM gold_rows
    UNION ALL
    SELECT
        split, sk_id_curr,
        CASE
            WHEN coalesce(if(model = 'rf', filled_value, feature_value) < threshold, missing_left) THEN left_id
            ELSE right_id
        END
    FROM walk JOIN model_nodes USING (node_id) JOIN release_inputs USING (split, sk_id_curr, feature)
), linear AS (
    SELECT split, sk_id_curr, sum(coefficient * scaled_value) AS terms FROM release_inputs GROUP BY ALL
)
SELECT
    split, sk_id_curr,
    1 / (1 + exp(-terms - sum(leaf_value) FILTER (model = 'lr'))) AS target_lr,
    avg(leaf_value) FILTER (model = 'rf') AS target_rf,
    1 / (1 + exp(-sum(leaf_value) FILTER (model = 'xgb'))) AS target_xgb,
    1 / (1 + exp(-sum(leaf_value) FILTER (model = 'lgb'))) AS target_lgb,
    (target_lr + target_rf + target_xgb + target_lgb) / 4 AS target_ensemble
FROM walk JOIN model_nodes USING (node_id) JOIN linear USING (split, sk_id_curr)
GROUP BY split, sk_id_curr, terms
