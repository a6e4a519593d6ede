-- uses: gold_rows
WITH nulls AS (
    UNPIVOT (SELECT split, COLUMNS(* EXCLUDE (split)) IS NULL FROM gold_rows)
    ON COLUMNS(* EXCLUDE (split)) INTO NAME column_name VALUE is_null
), types AS (
    UNPIVOT (SELECT typeof(any_value(COLUMNS(* EXCLUDE (split)))) FROM gold_rows)
    ON COLUMNS(*) INTO NAME column_name VALUE type_name
)
SELECT
    split, column_name,
    CASE type_name WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type_name) END AS data_type,
    CASE
        WHEN column_name = 'sk_id_curr' THEN 'id'
        WHEN column_name = 'target' THEN 'target'
        WHEN type_name = 'VARCHAR' THEN 'category'
        ELSE 'numeric'
    END AS kind,
    count(is_null) AS row_count,
    count(*) FILTER (is_null) AS null_count,
    null_count / nullif(row_count, 0) AS null_share
FROM (SELECT *, unnest(['train', 'test']) AS split FROM types)
LEFT JOIN nulls USING (split, column_name)
WHERE NOT (split = 'test' AND column_name = 'target')
GROUP BY split, column_name, type_name
