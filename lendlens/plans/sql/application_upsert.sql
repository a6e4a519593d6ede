-- uses: application_csv_intake
WITH winners AS (
    SELECT
        intake.* EXCLUDE (file_name, line_no, status),
        if(sk_id_curr IN (SELECT sk_id_curr FROM application_test), 'updated', 'inserted') AS origin,
        file_name AS source_file,
        line_no AS source_line
    FROM application_csv_intake intake JOIN application_csv_lines USING (file_name, line_no)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT *, 'kept' AS origin FROM application_test ANTI JOIN winners USING (sk_id_curr)
