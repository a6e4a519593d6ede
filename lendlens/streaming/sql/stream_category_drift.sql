-- uses: label_drift
SELECT * FROM label_drift
