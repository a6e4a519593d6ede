-- uses: release_inputs
SELECT * EXCLUDE (split, coefficient) FROM release_inputs WHERE split = 'test'
