-- uses: release_scores
SELECT * EXCLUDE (split) FROM release_scores WHERE split = 'test'
