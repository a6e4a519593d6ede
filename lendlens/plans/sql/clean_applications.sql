-- Both application tables, with empty text and non-finite numbers as nulls.
SELECT
    split, sk_id_curr, target,
    CASE WHEN isfinite(COLUMNS('^amt_.*')) THEN COLUMNS('^amt_.*') END AS "\0",
    days_birth, days_employed, cnt_fam_members,
    CASE WHEN isfinite(COLUMNS('^ext_source_.*')) THEN COLUMNS('^ext_source_.*') END AS "\0",
    nullif(COLUMNS('^(name|code|flag|weekday)_.*|.*_(type|mode)$'), '') AS "\0"
FROM (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
)
