-- One row per application and text column.
-- uses: clean_applications
UNPIVOT (
    SELECT
        split, sk_id_curr, target,
        coalesce(COLUMNS('^(name|code|flag|weekday)_.*|.*_(type|mode)$'), '__missing__') AS "\0"
    FROM clean_applications
) ON COLUMNS(* EXCLUDE (split, sk_id_curr, target)) INTO NAME feature VALUE label
