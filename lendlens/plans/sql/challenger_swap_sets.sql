-- uses: logged_scores, ensemble_decisions
WITH challenges AS (
    SELECT sk_id_curr, model AS challenger, if(score >= 0.8, 'reject', 'approve') AS challenger_decision
    FROM logged_scores WHERE model <> 'xgb'
    UNION ALL
    SELECT sk_id_curr, 'ensemble', ensemble_decision FROM ensemble_decisions WHERE ensemble_decision IS NOT NULL
)
SELECT
    challenger, production_decision, challenger_decision,
    count(*) AS applicants,
    count(*) FILTER (target IN (0, 1)) AS known_outcomes,
    count(*) FILTER (target = 1) AS defaults,
    defaults / nullif(known_outcomes, 0) AS default_rate
FROM challenges JOIN ensemble_decisions USING (sk_id_curr) JOIN score_history USING (sk_id_curr)
WHERE production_decision IS NOT NULL
GROUP BY 1, 2, 3
