-- uses: ensemble_decisions
WITH scores AS (
    UNPIVOT (
        SELECT target, score_lr AS lr, score_rf AS rf, score_xgb AS xgb, score_lgb AS lgb, ensemble_score AS ensemble
        FROM score_history JOIN ensemble_decisions USING (sk_id_curr)
        WHERE target IN (0, 1) AND ensemble_score IS NOT NULL
    ) ON lr, rf, xgb, lgb, ensemble INTO NAME model VALUE score
), placed AS (
    SELECT
        *,
        sum(1 - target) OVER (PARTITION BY model ORDER BY score)
            - sum(1 - target) OVER (PARTITION BY model, score) / 2 AS repayers_below,
        avg(target) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here
    FROM scores
), measured AS (
    SELECT
        model, place,
        count(score) AS applicants,
        avg(repayers_below) FILTER (target = 1) / nullif(sum(1 - target), 0) AS roc_auc,
        avg(precision_here) FILTER (target = 1) AS pr_auc
    FROM (VALUES ('lr', 1), ('rf', 2), ('xgb', 3), ('lgb', 4), ('ensemble', 5)) AS models (model, place)
    LEFT JOIN placed USING (model)
    GROUP BY model, place
)
SELECT
    * EXCLUDE (place),
    row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, place)::INT AS rank_no,
    row_number() OVER (ORDER BY model = 'ensemble', roc_auc DESC NULLS LAST, place) = 1 AS is_best
FROM measured
