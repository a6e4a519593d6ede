-- Every value of the raw tables as text, and a null with no copies that keeps an empty table's columns.
SELECT 'application_train' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS copies FROM application_train UNION ALL BY NAME SELECT 0 AS copies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE copies)))
UNION ALL
SELECT 'application_test' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS copies FROM application_test UNION ALL BY NAME SELECT 0 AS copies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE copies)))
UNION ALL
SELECT 'bureau' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS copies FROM bureau UNION ALL BY NAME SELECT 0 AS copies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE copies)))
UNION ALL
SELECT 'bureau_balance' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS copies FROM bureau_balance UNION ALL BY NAME SELECT 0 AS copies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE copies)))
UNION ALL
SELECT 'installments_payments' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS copies FROM installments_payments UNION ALL BY NAME SELECT 0 AS copies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE copies)))
UNION ALL
SELECT 'previous_application' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS copies FROM previous_application UNION ALL BY NAME SELECT 0 AS copies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE copies)))
UNION ALL
SELECT 'credit_card_balance' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS copies FROM credit_card_balance UNION ALL BY NAME SELECT 0 AS copies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE copies)))
UNION ALL
SELECT 'pos_cash_balance' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS copies FROM pos_cash_balance UNION ALL BY NAME SELECT 0 AS copies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE copies)))
