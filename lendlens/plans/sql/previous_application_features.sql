SELECT
    sk_id_curr,
    count(*) AS prev_app_count,
    count(*) FILTER (name_contract_status = 'Approved') AS prev_approved_count,
    count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count,
    prev_refused_count / prev_app_count AS prev_app_rejection_rate,
    coalesce(avg(amt_credit) FILTER (isfinite(amt_credit)), 0) AS prev_avg_credit
FROM previous_application
GROUP BY sk_id_curr
