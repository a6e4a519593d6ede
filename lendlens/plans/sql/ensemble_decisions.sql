WITH usable AS (
    SELECT sk_id_curr, CASE WHEN COLUMNS('^score_.*') BETWEEN 0 AND 1 THEN COLUMNS('^score_.*') END AS "\0"
    FROM score_history
)
SELECT
    sk_id_curr,
    round((score_lr + score_rf + score_xgb + score_lgb) / 4, 12) AS ensemble_score,
    ['approve', 'reject'][1 + (score_xgb >= 0.8)::INT] AS production_decision,
    ['approve', 'reject'][1 + (ensemble_score >= 0.8)::INT] AS ensemble_decision,
    production_decision <> ensemble_decision AS disagree
FROM usable
