-- uses: csv_fields
WITH named AS (
    SELECT *, translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM csv_fields
    QUALIFY field_no = min(field_no) OVER (PARTITION BY file_name, name)
), records AS (
    SELECT
        file_name, line_no,
        map_from_entries(list((name, content))) AS field,
        bool_or(narrowest > CASE
            WHEN name IN ('days_birth', 'days_employed', 'cnt_fam_members') THEN 1
            WHEN name = 'sk_id_curr' THEN 2
            WHEN regexp_full_match(name, 'amt_(income_total|credit|annuity|goods_price)|ext_source_[123]') THEN 3
        END) AS has_misfit
    FROM named
    GROUP BY file_name, line_no
), checked AS (
    SELECT
        file_name, line_no,
        CASE
            WHEN field IS NULL THEN 'malformed'
            WHEN has_misfit THEN 'bad_value'
            WHEN field['sk_id_curr'] IS NULL THEN 'no_key'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN field END AS good
    FROM application_csv_lines LEFT JOIN records USING (file_name, line_no)
    WHERE line_no <> 1
)
SELECT
    file_name, line_no, status,
    good['sk_id_curr']::BIGINT AS sk_id_curr,
    good['amt_income_total']::DOUBLE AS amt_income_total,
    good['amt_credit']::DOUBLE AS amt_credit,
    good['amt_annuity']::DOUBLE AS amt_annuity,
    good['amt_goods_price']::DOUBLE AS amt_goods_price,
    good['days_birth']::INT AS days_birth,
    good['days_employed']::INT AS days_employed,
    good['cnt_fam_members']::INT AS cnt_fam_members,
    good['ext_source_1']::DOUBLE AS ext_source_1,
    good['ext_source_2']::DOUBLE AS ext_source_2,
    good['ext_source_3']::DOUBLE AS ext_source_3,
    good['name_contract_type'] AS name_contract_type,
    good['code_gender'] AS code_gender,
    good['flag_own_car'] AS flag_own_car,
    good['flag_own_realty'] AS flag_own_realty,
    good['name_income_type'] AS name_income_type,
    good['name_education_type'] AS name_education_type,
    good['name_family_status'] AS name_family_status,
    good['name_housing_type'] AS name_housing_type,
    good['occupation_type'] AS occupation_type,
    good['organization_type'] AS organization_type,
    good['weekday_appr_process_start'] AS weekday_appr_process_start,
    good['fondkapremont_mode'] AS fondkapremont_mode,
    good['housetype_mode'] AS housetype_mode,
    good['wallsmaterial_mode'] AS wallsmaterial_mode,
    good['emergencystate_mode'] AS emergencystate_mode
FROM checked
