-- uses: raw_cells
WITH typed AS (
    SELECT
        table_name, column_name, copies, nullif(cell, '') AS cell,
        regexp_matches(column_name, '^(name|code|flag|weekday)_|_(type|mode|active)$|^(status|remark)$') AS is_text,
        CASE WHEN NOT is_text THEN try_cast(cell AS DOUBLE) END AS number
    FROM raw_cells
)
SELECT
    table_name, column_name,
    sum(copies)::BIGINT AS row_count,
    row_count - count(cell) AS null_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    CASE WHEN is_text THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_length
FROM typed
GROUP BY table_name, column_name, is_text
