-- The application's amounts, outside scores and categories as three lists.
-- uses: clean_applications
SELECT
    split, sk_id_curr,
    [*COLUMNS('^amt_')] AS amounts,
    [*COLUMNS('^ext_source_')] AS ext_sources,
    [*COLUMNS('^(name|code|flag|weekday)_|_(type|mode)$')] AS app_categories
FROM clean_applications
