-- uses: silver_rows
SELECT
    split, sk_id_curr,
    (inst_pct_late + pos_pct_dpd + bureau_avg_bb_dpd_rate) / 3 AS combined_late_signal,
    (coalesce(amt_credit, 0) + bureau_total_debt) / nullif(amt_income_total, 0) AS total_all_debt_to_income,
    bureau_active_count / nullif(bureau_total_loans, 0) AS bureau_active_ratio,
    amt_annuity / nullif(cnt_fam_members, 0) AS annuity_per_person,
    inst_avg_underpay / nullif(amt_annuity, 0) AS inst_underpay_ratio,
    prev_avg_credit / nullif(amt_credit, 0) AS prev_credit_vs_current
FROM silver_rows
