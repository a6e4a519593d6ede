-- uses: logged_scores
WITH scores AS (
    SELECT model, score, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS score_month
    FROM logged_scores
), months AS (
    SELECT model, score_month, list_sort(list(score)) AS own FROM scores GROUP BY model, score_month
), compared AS (
    SELECT *, first(own) OVER (PARTITION BY model ORDER BY score_month) AS baseline FROM months
), bins AS (
    SELECT
        model, score_month, len(own) AS score_count,
        if(k = 0, -1, baseline[(k * len(baseline) + 9) // 10]) AS low,
        if(k = 9, 1, baseline[((k + 1) * len(baseline) + 9) // 10]) AS high,
        greatest(len([s FOR s IN baseline IF s > low AND s <= high]) / len(baseline), 1e-6) AS e,
        greatest(len([s FOR s IN own IF s > low AND s <= high]) / len(own), 1e-6) AS a
    FROM (SELECT *, unnest(range(10)) AS k FROM compared)
)
SELECT model, score_month, score_count, sum((a - e) * ln(a / e)) AS psi
FROM bins
GROUP BY ALL
