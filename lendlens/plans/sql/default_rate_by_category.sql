-- uses: application_labels
SELECT
    feature, label,
    count(*) AS applicants,
    sum(target)::BIGINT AS defaults,
    avg(target) AS default_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS label_share
FROM application_labels
WHERE target IN (0, 1)
GROUP BY feature, label
