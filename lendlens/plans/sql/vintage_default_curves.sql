WITH loans AS (
    SELECT sk_id_prev, days_decision::BIGINT AS days, floor(epoch(applied_at) / 86400)::BIGINT + days AS day_number
    FROM previous_application JOIN application_dates USING (sk_id_curr)
    WHERE name_contract_status = 'Approved' AND days_decision IS NOT NULL AND applied_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_prev ORDER BY days_decision, sk_id_curr) = 1
), reports AS (
    SELECT
        sk_id_prev, sk_dpd,
        date_trunc('month', DATE '1970-01-01' + day_number::INTEGER)::DATE AS vintage_month,
        months_balance + floor(-days / 30)::BIGINT AS age
    FROM (SELECT * FROM loans WHERE abs(day_number) < 1e9) JOIN pos_cash_balance USING (sk_id_prev)
    WHERE sk_dpd IS NOT NULL AND age >= 0
), counts AS (
    SELECT
        vintage_month,
        try_cast(ages.age AS INTEGER) AS months_on_book,
        count(DISTINCT sk_id_prev) AS loans,
        count(DISTINCT sk_id_prev) FILTER (reports.age = ages.age) AS loans_reporting,
        count(DISTINCT sk_id_prev) FILTER (reports.age <= ages.age AND sk_dpd > 0) AS arrears_loans,
        count(DISTINCT sk_id_prev) FILTER (reports.age <= ages.age AND sk_dpd > 90) AS default_loans
    FROM (SELECT DISTINCT vintage_month, age FROM reports) AS ages JOIN reports USING (vintage_month)
    GROUP BY vintage_month, ages.age
)
SELECT *, arrears_loans / loans AS arrears_rate, default_loans / loans AS default_rate FROM counts
