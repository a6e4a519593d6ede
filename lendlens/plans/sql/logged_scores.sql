-- One row per logged applicant and model with a usable score.
SELECT sk_id_curr, scored_at, code_gender, target, substr(name, 7) AS model, score
FROM (UNPIVOT score_history ON COLUMNS('^score_') INTO NAME name VALUE score)
WHERE score BETWEEN 0 AND 1
