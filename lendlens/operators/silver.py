"""Silver layer transformations: enrich each application with derived features and customer history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendlens.columns import CUSTOMER_ID
from lendlens.functions import sql
from lendlens.operators import history
from lendlens.operators.applications import with_application_features
from lendlens.operators.reshape import union_by_name
from lendlens.sources.tables import Tables

BUREAU_DEBT_RATIOS = {
    "bureau_debt_utilization": "try_divide(bureau_total_debt, bureau_total_credit)",
    "total_debt_to_income": "try_divide(bureau_total_debt, amt_income_total)",
}


def build_history_summaries(
    tables: Tables, payment_features: DataFrame | None = None
) -> list[DataFrame]:
    """Build the five per-customer summaries in silver column order. Pass `payment_features` to skip the largest scan."""
    if payment_features is None:
        payment_features = history.summarize_installments(
            tables["installments_payments"]
        )
    return [
        history.summarize_bureau(tables["bureau"], tables["bureau_balance"]),
        payment_features,
        history.summarize_previous_applications(tables["previous_application"]),
        history.summarize_cards(tables["credit_card_balance"]),
        history.summarize_pos_loans(tables["pos_cash_balance"]),
    ]


def build_customer_history(tables: Tables) -> DataFrame:
    """Combine all summaries into one row per customer with any history, for enriching future applications."""
    df = union_by_name(build_history_summaries(tables))
    return history.aggregate_by_customer(
        df, {name: f"max({name})" for name in df.columns if name != CUSTOMER_ID}
    )


def with_history(applications: DataFrame, summaries: Sequence[DataFrame]) -> DataFrame:
    """Left join the summaries to the applications, filling nulls in the summary columns with 0.

    Summaries have one row per customer and are already partitioned by the join key, so the joins
    neither drop nor duplicate applications, and only the applications are shuffled.
    """
    joined = applications
    for summary in summaries:
        joined = joined.join(summary, CUSTOMER_ID, "left")
    summary_columns = [
        name for summary in summaries for name in summary.columns if name != CUSTOMER_ID
    ]
    fill_exprs = (f"coalesce({name}, 0) AS {name}" for name in summary_columns)
    return joined.selectExpr(*map(sql.name, applications.columns), *fill_exprs)


def build_silver(applications: DataFrame, summaries: Sequence[DataFrame]) -> DataFrame:
    """Build one silver row per application. `applications` may be a stream."""
    return sql.with_formulas(
        with_history(with_application_features(applications), summaries),
        BUREAU_DEBT_RATIOS,
    )
