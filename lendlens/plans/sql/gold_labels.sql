-- One row per gold row and category feature.
-- uses: application_labels, risk_bins_and_flags
SELECT split, sk_id_curr, feature, label FROM application_labels
UNION ALL
SELECT split, sk_id_curr, feature, label
FROM (UNPIVOT risk_bins_and_flags ON dti_risk_bin, credit_age_bin INTO NAME feature VALUE label)
