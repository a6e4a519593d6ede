-- uses: gold_numbers
SELECT feature, row_number() OVER strongest::INT AS rank_no, correlation, pair_count
FROM (
    SELECT feature, corr(value, target) AS correlation, count(*) AS pair_count
    FROM gold_numbers
    WHERE target IN (0, 1) AND value IS NOT NULL
    GROUP BY feature
    HAVING min(value) < max(value) AND min(target) < max(target)
)
WINDOW strongest AS (ORDER BY round(abs(correlation), 10) DESC, feature)
QUALIFY rank_no <= 20
