-- uses: placed_scores
SELECT
    model,
    count(*) FILTER (target = 1) AS defaults,
    count(*) FILTER (target = 0) AS repayers,
    avg(repayers_below) FILTER (target = 1) / nullif(repayers, 0) AS roc_auc
FROM placed_scores
GROUP BY model
