-- uses: clean_applications
WITH scored AS (
    SELECT *, nullif(days_employed, 365243) AS days_in_job, [ext_source_1, ext_source_2, ext_source_3] AS scores
    FROM clean_applications
)
SELECT
    split, sk_id_curr,
    (days_employed IS NOT DISTINCT FROM 365243)::INT AS is_unemployed,
    days_in_job / -365 AS days_employed_years,
    list_count(scores)::INT AS ext_source_count,
    list_avg(scores) AS ext_source_mean,
    CASE WHEN ext_source_count >= 2 THEN sqrt(list_var_pop(scores) * ext_source_count / 3) END AS ext_source_std,
    amt_credit / nullif(amt_income_total, 0) AS debt_to_income,
    amt_annuity / nullif(amt_income_total, 0) AS annuity_to_income,
    amt_goods_price / nullif(amt_credit, 0) AS goods_credit_ratio,
    amt_income_total / nullif(cnt_fam_members, 0) AS income_per_person,
    days_in_job / nullif(days_birth, 0) AS employed_to_age_ratio
FROM scored
