"""Vintage curves: cumulative arrears and default rates by origination month and months on book."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    isnotnull,
    struct,
    transform,
    trunc,
    unix_date,
    when,
)

from lendlens.columns import CUSTOMER_ID
from lendlens.functions.dates import utc_date

LOAN_KEY = "sk_id_prev"
DAYS_PER_MONTH = 30
# A loan is in default when it is more than this many days past due.
DEFAULT_DPD_THRESHOLD = 90


def get_originations(applications: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each approved loan's `vintage_month` and its age at the customer's current application (`months_before`).

    Loans are deduplicated by keeping the earliest decision. Loans whose decision date is null or
    out of range are dropped.
    """
    applied = dates.filter(isnotnull("applied_at")).select(
        CUSTOMER_ID, utc_date("applied_at").alias("applied_on")
    )
    approved = applications.filter(
        (col("name_contract_status") == "Approved") & isnotnull("days_decision")
    )
    earliest = F.min(struct("days_decision", CUSTOMER_ID, "applied_on")).alias(
        "earliest"
    )
    loans = (
        approved.join(applied, CUSTOMER_ID)
        .groupBy(LOAN_KEY)
        .agg(earliest)
        .select(LOAN_KEY, "earliest.*")
    )
    offset_days = col("days_decision").cast("bigint")
    epoch_day = unix_date("applied_on") + offset_days
    return loans.filter(F.abs(epoch_day) < 10**9).select(
        LOAN_KEY,
        trunc(date_from_unix_date(epoch_day.try_cast("int")), "month").alias(
            "vintage_month"
        ),
        floor(-offset_days / DAYS_PER_MONTH).alias("months_before"),
    )


def compute_vintage_curves(loans: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute cumulative arrears and defaults for each vintage at every age with a reported balance.

    Balances are aggregated to one row per loan before the join, so duplicate records have no effect. The
    running totals are computed over just one row per vintage and age.
    """
    month = col("months_balance")
    dpd = col("sk_dpd")
    conditions = {
        "reported": dpd.isNotNull(),
        "in_arrears": dpd > 0,
        "in_default": dpd > DEFAULT_DPD_THRESHOLD,
    }
    status_months = balances.groupBy(LOAN_KEY).agg(
        *(
            collect_set(when(condition, month)).alias(name)
            for name, condition in conditions.items()
        )
    )
    ages = {
        name: F.filter(
            transform(name, lambda offset: offset + col("months_before")),
            lambda age: age >= 0,
        )
        for name in conditions
    }
    min_ages = (
        array_min(status_ages).alias(f"first_{name}")
        for name, status_ages in ages.items()
    )
    loan_ages = loans.join(status_months, LOAN_KEY).select(
        "vintage_month", *min_ages, ages["reported"].alias("ages")
    )
    age = col("age")
    counts = loan_ages.withColumn("age", explode("ages")).groupBy(
        "vintage_month", "age"
    )
    counts = counts.agg(
        count("*").alias("loans_reporting"),
        *(count_if(age == col(f"first_{name}")).alias(name) for name in ages),
    )

    vintage_window = Window.partitionBy("vintage_month")
    total_loans = F.sum("reported").over(vintage_window)
    arrears, defaults = (
        F.sum(name).over(vintage_window.orderBy(age))
        for name in ("in_arrears", "in_default")
    )
    return counts.select(
        "vintage_month",
        age.try_cast("int").alias("months_on_book"),
        total_loans.alias("loans"),
        "loans_reporting",
        arrears.alias("arrears_loans"),
        defaults.alias("default_loans"),
        (arrears / total_loans).alias("arrears_rate"),
        (defaults / total_loans).alias("default_rate"),
    )
