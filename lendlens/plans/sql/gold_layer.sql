-- uses: gold_rows, packed_applications
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(amt|name|code|flag_own|weekday)_|_(type|mode|[123])$'))
FROM gold_rows JOIN packed_applications USING (split, sk_id_curr)
