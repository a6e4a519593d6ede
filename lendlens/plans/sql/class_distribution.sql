SELECT target, count(*) AS applicants, count(*) / sum(count(*)) OVER () AS class_share
FROM application_train
WHERE target IN (0, 1)
GROUP BY target
