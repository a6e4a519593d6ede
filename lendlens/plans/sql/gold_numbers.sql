-- One row per gold row and numeric feature, nulls kept.
-- uses: gold_rows
SELECT *
FROM (
    SELECT
        split, sk_id_curr, target,
        COLUMNS(lambda name: NOT regexp_matches(
            name, '^(split|sk_id_curr|target)$|^(name|code|flag_own|weekday)_|_(type|mode|bin)$'
        ))::DOUBLE
    FROM gold_rows
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, sk_id_curr, target))))
