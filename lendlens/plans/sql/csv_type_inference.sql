-- uses: csv_columns, csv_fields
SELECT
    file_name, field_no, column_name,
    ['int', 'bigint', 'double', 'string'][coalesce(max(narrowest), 4)] AS inferred_type,
    count(content) AS value_count
FROM csv_columns LEFT JOIN csv_fields USING (file_name, field_no, column_name)
GROUP BY file_name, field_no, column_name
