-- uses: gold_numbers, gold_labels
WITH deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT feature, list_sort(list(value)) AS sorted
        FROM gold_numbers
        WHERE target = 0 AND value IS NOT NULL
        GROUP BY feature
    )
), binned AS (
    SELECT
        feature, 'numeric' AS kind, target,
        CASE WHEN value IS NOT NULL THEN coalesce(len([cut FOR cut IN cuts IF value - cut > 1e-8]), 0) END::TEXT AS bin
    FROM gold_numbers LEFT JOIN deciles USING (feature)
    UNION ALL
    SELECT feature, 'category', target, label
    FROM gold_labels JOIN application_train USING (sk_id_curr)
    WHERE split = 'train'
), bins AS (
    SELECT feature, kind, bin, count(*) FILTER (target = 0) AS good, count(*) FILTER (target = 1) AS bad
    FROM binned
    WHERE target IN (0, 1)
    GROUP BY feature, kind, bin
), sized AS (
    SELECT *, least(sum(good) OVER own, sum(bad) OVER own) AS rarer, sum(good + bad) OVER own AS everyone
    FROM bins
    WINDOW own AS (PARTITION BY feature)
), pooled AS (
    SELECT feature, kind, rarer, sum(good)::DOUBLE + 0.5 AS good, sum(bad)::DOUBLE + 0.5 AS bad
    FROM sized
    GROUP BY feature, kind, rarer, CASE WHEN (sized.good + sized.bad) * rarer >= 10 * everyone THEN [bin] END
), shares AS (
    SELECT feature, kind, rarer, good / sum(good) OVER own AS e, bad / sum(bad) OVER own AS a
    FROM pooled
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, kind, count(*) AS bin_count, sum((a - e) * ln(a / e)) FILTER (rarer > 0) AS information_value
FROM shares
GROUP BY feature, kind
