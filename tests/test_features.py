"""Tests for null, zero and boundary handling in features, using inputs small enough to verify by hand."""

import math

import pytest

from lendlens.operators import history
from lendlens.operators.applications import with_application_features
from lendlens.operators.gold import (
    build_gold_for_subset,
    build_gold_from_raw,
    compute_nullable_features,
)
from lendlens.operators.roll_rates import compute_roll_rates
from lendlens.sources.schemas import RAW_TABLES
from lendlens.sources.tables import TableFolder
from tests.support import assert_same_rows, collect_by_key, make_input_table


def make_raw_tables(spark, **rows_by_table):
    return {
        name: make_input_table(spark, name, *rows_by_table.get(name, ()))
        for name in RAW_TABLES
    }


def compute_application_features(spark, **application):
    return with_application_features(
        make_input_table(spark, "application_test", {"sk_id_curr": 1, **application})
    ).first()


def test_unemployed_sentinel_sets_flag_and_nulls_duration(spark):
    row = compute_application_features(spark, days_employed=365243, days_birth=-10_000)
    assert (row.is_unemployed, row.days_employed_years, row.employed_to_age_ratio) == (
        1,
        None,
        None,
    )


def test_ext_source_std_uses_divisor_of_three_when_one_score_is_missing(spark):
    row = compute_application_features(
        spark, ext_source_1=0.2, ext_source_2=math.nan, ext_source_3=0.8
    )
    assert (row.ext_source_count, row.ext_source_mean) == (2, 0.5)
    assert row.ext_source_std == pytest.approx(math.sqrt(0.18 / 3))


def test_ratios_are_null_for_zero_or_infinite_divisors(spark):
    row = compute_application_features(
        spark,
        amt_income_total=0.0,
        amt_annuity=5.0,
        amt_goods_price=1.0,
        amt_credit=math.inf,
    )
    assert (row.annuity_to_income, row.goods_credit_ratio, row.ext_source_mean) == (
        None,
        None,
        None,
    )


def test_unpaid_installment_is_neither_late_nor_underpaid(spark):
    due = {"sk_id_curr": 1, "days_instalment": -10, "amt_instalment": 100.0}
    late = {"days_entry_payment": -4, "amt_payment": 70.0}
    early = {"days_entry_payment": -12, "amt_payment": 150.0}
    row = history.summarize_installments(
        make_input_table(spark, "installments_payments", due, due | late, due | early)
    ).first()
    assert tuple(row) == (1, 3, 2.0, 1 / 3, 1, 10.0)


def test_bureau_dpd_rate_weights_reported_loans_equally(spark):
    bureau_df = make_input_table(
        spark,
        "bureau",
        *({"sk_id_curr": 1, "sk_id_bureau": loan_id} for loan_id in (10, 11, 12)),
    )
    statuses = [(10, "1"), (11, "0"), (11, "01"), (11, None), (11, "5"), (99, "1")]
    balance_df = make_input_table(
        spark,
        "bureau_balance",
        *({"sk_id_bureau": loan_id, "status": status} for loan_id, status in statuses),
    )
    row = history.summarize_bureau(bureau_df, balance_df).first()
    assert (
        row.bureau_total_loans,
        row.bureau_avg_bb_dpd_rate,
        row.bureau_total_bb_dpd_months,
    ) == (3, 0.625, 2)


def test_gold_handles_missing_history_and_bin_boundaries(spark):
    tables = make_raw_tables(
        spark,
        application_train=[{"sk_id_curr": 1, "target": 0}],
        application_test=[
            {"sk_id_curr": 2, "amt_credit": 200.0, "amt_income_total": 100.0}
        ],
        bureau=[
            {
                "sk_id_curr": customer_id,
                "sk_id_bureau": customer_id,
                "days_credit": -1095,
            }
            for customer_id in (2, 3)
        ],
    )
    rows = collect_by_key(build_gold_from_raw(tables), "sk_id_curr")
    assert sorted(rows) == [1, 2]
    assert (
        rows[1].bureau_total_loans,
        rows[1].bureau_active_ratio,
        rows[1].card_avg_utilization,
    ) == (0, None, None)
    assert (rows[1].dti_risk_bin, rows[1].credit_age_bin) == ("very_high", "no_history")
    assert (rows[2].dti_risk_bin, rows[2].credit_age_bin) == ("high", "medium")
    assert (rows[1].flag_no_credit_history, rows[2].flag_no_credit_history) == (1, 0)


def test_nullable_features_distinguish_zero_days_late_from_no_history(spark):
    tables = make_raw_tables(
        spark,
        application_test=[{"sk_id_curr": 1}, {"sk_id_curr": 2}],
        installments_payments=[
            {"sk_id_curr": 1, "days_instalment": -5, "days_entry_payment": -5}
        ],
    )
    assert dict(
        compute_nullable_features(tables)
        .select("sk_id_curr", "inst_avg_days_late")
        .collect()
    ) == {1: 0.0, 2: None}


def test_gold_for_subset_matches_filtered_full_build(spark, odd_dir):
    tables = TableFolder(spark, odd_dir)
    predicate = "amt_credit > 500000"
    expected_df = build_gold_from_raw(tables, ["train"]).filter(predicate).drop("split")
    subset_df = tables["application_train"].filter(
        f"{predicate} AND amt_credit < 1e300"
    )
    assert_same_rows(build_gold_for_subset(subset_df, tables), expected_df)


def test_roll_rates_use_worst_status_of_consecutive_months(spark):
    reports = [
        (1, -4, "0"),
        (1, -3, "0"),
        (1, -3, "2"),
        (1, -2, "c"),
        (1, 0, "0"),
        (2, -1, "0"),
        (2, 0, "0"),
    ]
    balance_rows = [
        {"sk_id_bureau": loan_id, "months_balance": month, "status": status}
        for loan_id, month, status in reports
    ]
    transitions_df = compute_roll_rates(
        make_input_table(
            spark, "bureau_balance", *balance_rows, {"sk_id_bureau": 2, "status": "5"}
        )
    )
    assert sorted(map(tuple, transitions_df.collect())) == [
        ("0", "0", 1, 0.5),
        ("0", "2", 1, 0.5),
        ("2", "X", 1, 1.0),
    ]
