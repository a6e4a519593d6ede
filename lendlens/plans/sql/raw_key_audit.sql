WITH customers AS (
    SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test
), whole_rows AS (
    SELECT 'application_train' AS table_name, sk_id_curr AS link, t::VARCHAR AS whole FROM application_train t
    UNION ALL SELECT 'application_test', sk_id_curr, t::VARCHAR FROM application_test t
    UNION ALL SELECT 'bureau', sk_id_curr, t::VARCHAR FROM bureau t
    UNION ALL SELECT 'bureau_balance', sk_id_bureau, t::VARCHAR FROM bureau_balance t
    UNION ALL SELECT 'installments_payments', sk_id_curr, t::VARCHAR FROM installments_payments t
    UNION ALL SELECT 'previous_application', sk_id_curr, t::VARCHAR FROM previous_application t
    UNION ALL SELECT 'credit_card_balance', sk_id_curr, t::VARCHAR FROM credit_card_balance t
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr, t::VARCHAR FROM pos_cash_balance t
), links AS (
    SELECT
        table_name, count(*) AS size, count(DISTINCT whole) AS different,
        CASE
            WHEN table_name = 'bureau_balance' THEN link IN (SELECT sk_id_bureau FROM bureau)
            ELSE link IN (SELECT sk_id_curr FROM customers)
        END AS has_parent
    FROM whole_rows
    GROUP BY table_name, link
)
SELECT
    table_name,
    coalesce(sum(size), 0)::BIGINT AS row_count,
    coalesce(sum(size - different), 0)::BIGINT AS repeated_rows,
    count(size) AS key_count,
    coalesce(max(size), 0) AS max_rows_per_key,
    coalesce(sum(size) FILTER (NOT has_parent), 0)::BIGINT AS orphan_rows
FROM unnest([
    'application_train', 'application_test', 'bureau', 'bureau_balance',
    'installments_payments', 'previous_application', 'credit_card_balance', 'pos_cash_balance'
]) AS names (table_name)
LEFT JOIN links USING (table_name)
GROUP BY table_name
