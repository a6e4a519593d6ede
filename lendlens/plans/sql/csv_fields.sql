-- The fields of the well-formed delivered lines, each with the narrowest type that fits it.
-- uses: csv_columns
WITH split_lines AS (
    SELECT file_name, line_no, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM application_csv_lines
    WHERE line_no <> 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT
    file_name, line_no, field_no, column_name,
    nullif(
        CASE WHEN fields[field_no] LIKE '"%' THEN replace(fields[field_no][2:-2], '""', '"') ELSE fields[field_no] END,
        ''
    ) AS content,
    CASE
        WHEN content IS NULL THEN NULL
        WHEN regexp_full_match(content, '-?[0-9]+') AND try_cast(content AS INT) IS NOT NULL THEN 1
        WHEN regexp_full_match(content, '-?[0-9]+') AND try_cast(content AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
            AND isfinite(try_cast(content AS DOUBLE)) THEN 3
        ELSE 4
    END AS narrowest
FROM split_lines JOIN csv_columns USING (file_name)
WHERE len(fields) = width
