"""Explicit schemas for all input tables, which avoid an extra pass for schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lendlens.columns import (
    AMOUNTS,
    APPLICATION_CATEGORIES,
    CUSTOMER_ID,
    EXT_SOURCES,
    BUREAU_LOAN_ID,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_INSTANT = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_APPLICATION_FIELDS = {
    **dict.fromkeys(AMOUNTS, _DOUBLE),
    **dict.fromkeys(("days_birth", "days_employed", "cnt_fam_members"), _INT),
    **dict.fromkeys(EXT_SOURCES, _DOUBLE),
    **dict.fromkeys(APPLICATION_CATEGORIES, _TEXT),
}

RAW_SCHEMAS = {
    "application_train": _build_schema(
        sk_id_curr=_LONG, target=_INT, **_APPLICATION_FIELDS
    ),
    "application_test": _build_schema(sk_id_curr=_LONG, **_APPLICATION_FIELDS),
    "bureau": _build_schema(
        sk_id_curr=_LONG,
        sk_id_bureau=_LONG,
        credit_active=_TEXT,
        days_credit=_INT,
        amt_credit_sum=_DOUBLE,
        amt_credit_sum_debt=_DOUBLE,
    ),
    "bureau_balance": _build_schema(
        sk_id_bureau=_LONG, months_balance=_INT, status=_TEXT
    ),
    "installments_payments": _build_schema(
        sk_id_curr=_LONG,
        sk_id_prev=_LONG,
        num_instalment_number=_INT,
        days_instalment=_INT,
        days_entry_payment=_INT,
        amt_instalment=_DOUBLE,
        amt_payment=_DOUBLE,
        loaded_at=_INSTANT,
    ),
    "previous_application": _build_schema(
        sk_id_curr=_LONG,
        sk_id_prev=_LONG,
        name_contract_type=_TEXT,
        name_contract_status=_TEXT,
        amt_credit=_DOUBLE,
        days_decision=_INT,
        remark=_TEXT,
    ),
    "credit_card_balance": _build_schema(
        sk_id_curr=_LONG,
        sk_id_prev=_LONG,
        months_balance=_INT,
        amt_balance=_DOUBLE,
        amt_credit_limit_actual=_INT,
        amt_payment_current=_DOUBLE,
        amt_inst_min_regularity=_DOUBLE,
    ),
    "pos_cash_balance": _build_schema(
        sk_id_curr=_LONG, sk_id_prev=_LONG, months_balance=_INT, sk_dpd=_INT
    ),
}
RAW_TABLES = tuple(RAW_SCHEMAS)
HISTORY_TABLES = tuple(
    table for table in RAW_TABLES if not table.startswith("application_")
)

SCHEMAS = {
    **RAW_SCHEMAS,
    "application_csv_lines": _build_schema(
        file_name=_TEXT, line_no=_LONG, received_at=_INSTANT, line_text=_TEXT
    ),
    "application_dates": _build_schema(sk_id_curr=_LONG, applied_at=_INSTANT),
    "score_history": _build_schema(
        sk_id_curr=_LONG,
        scored_at=_INSTANT,
        code_gender=_TEXT,
        target=_INT,
        score_lr=_DOUBLE,
        score_rf=_DOUBLE,
        score_xgb=_DOUBLE,
        score_lgb=_DOUBLE,
    ),
    "model_features": _build_schema(
        feature=_TEXT,
        feature_no=_LONG,
        kind=_TEXT,
        vocabulary=ArrayType(_TEXT),
        fill_value=_DOUBLE,
        scale_mean=_DOUBLE,
        scale_std=_DOUBLE,
        coefficient=_DOUBLE,
        reason_text=_TEXT,
    ),
    "model_nodes": _build_schema(
        node_id=_LONG,
        model=_TEXT,
        tree_no=_INT,
        feature=_TEXT,
        threshold=_DOUBLE,
        left_id=_LONG,
        right_id=_LONG,
        missing_left=BooleanType(),
        cover=_DOUBLE,
        leaf_value=_DOUBLE,
        gain=_DOUBLE,
    ),
    "model_labels": _build_schema(feature=_TEXT, label=_TEXT, code=_INT),
}


def get_join_key(table: str) -> str:
    """Return the column that joins a raw table to its parent table."""
    return BUREAU_LOAN_ID if table == "bureau_balance" else CUSTOMER_ID
