-- uses: placed_scores
SELECT model, count(score) AS applicants, avg(target) AS base_rate, avg(precision_here) FILTER (target = 1) AS pr_auc
FROM placed_scores
GROUP BY model
