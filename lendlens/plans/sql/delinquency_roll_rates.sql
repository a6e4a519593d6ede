WITH months AS (
    SELECT
        sk_id_bureau,
        months_balance::BIGINT AS month,
        coalesce(
            max(status) FILTER (status IN ('0', '1', '2', '3', '4', '5')), max(status) FILTER (status = 'C'), 'X'
        ) AS worst
    FROM bureau_balance
    GROUP BY 1, 2
)
SELECT
    earlier.worst AS from_status,
    later.worst AS to_status,
    count(*) AS loan_months,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.worst) AS roll_rate
FROM months earlier JOIN months later ON later.sk_id_bureau = earlier.sk_id_bureau AND later.month = earlier.month + 1
GROUP BY 1, 2
