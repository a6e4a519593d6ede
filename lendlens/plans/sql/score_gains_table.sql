-- uses: logged_scores
WITH placed AS (
    SELECT
        model, score, target,
        10 - 10 * (rank() OVER (PARTITION BY model ORDER BY score) - 1) // count(*) OVER (PARTITION BY model) AS decile
    FROM logged_scores
    WHERE target IN (0, 1)
), deciles AS (
    SELECT
        model, decile::INT AS risk_decile, count(*) AS applicants, sum(target)::BIGINT AS defaults,
        min(score) AS min_score, avg(score) AS mean_score, avg(target) AS default_rate
    FROM placed
    GROUP BY 1, 2
)
SELECT
    *,
    default_rate * sum(applicants) OVER own / nullif(sum(defaults) OVER own, 0) AS lift,
    sum(defaults) OVER (own ORDER BY risk_decile) / nullif(sum(defaults) OVER own, 0) AS defaults_captured
FROM deciles
WINDOW own AS (PARTITION BY model)
