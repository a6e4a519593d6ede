-- uses: stored_model_scores
SELECT sk_id_curr, target_xgb AS score, if(target_xgb >= 0.8, 'reject', 'approve') AS decision
FROM stored_model_scores
