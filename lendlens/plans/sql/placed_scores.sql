-- Each labelled score with the repayers below it, ties counting half, and the precision at it.
-- uses: logged_scores
WITH scores AS (
    SELECT model, score, target FROM logged_scores WHERE target IN (0, 1)
), placed AS (
    SELECT
        *,
        sum(1 - target) OVER (PARTITION BY model ORDER BY score)
            - sum(1 - target) OVER (PARTITION BY model, score) / 2 AS repayers_below,
        avg(target) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here
    FROM scores
)
SELECT * FROM unnest(['lr', 'rf', 'xgb', 'lgb']) AS models (model) LEFT JOIN placed USING (model)
