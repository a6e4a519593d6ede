-- uses: logged_scores
WITH scores AS (
    SELECT model, score, target, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS score_month
    FROM logged_scores
    WHERE target IN (0, 1)
), placed AS (
    SELECT
        *,
        sum(1 - target) OVER (PARTITION BY model, score_month ORDER BY score)
            - sum(1 - target) OVER (PARTITION BY model, score_month, score) / 2 AS repayers_below,
        avg(target) OVER (PARTITION BY model, score_month ORDER BY score DESC) AS precision_here
    FROM scores
)
SELECT
    model, score_month,
    count(*) FILTER (target = 1) AS defaults,
    count(*) FILTER (target = 0) AS repayers,
    avg(repayers_below) FILTER (target = 1) / nullif(repayers, 0) AS roc_auc,
    avg(precision_here) FILTER (target = 1) AS pr_auc
FROM placed
GROUP BY 1, 2
