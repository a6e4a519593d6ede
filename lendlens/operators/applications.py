"""Features derived from application data only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendlens.columns import EXT_SOURCES, SPLIT, SPLITS
from lendlens.functions import sql
from lendlens.operators.reshape import union_by_name
from lendlens.sources.tables import Tables

# Sentinel value of days_employed for unemployed applicants.
UNEMPLOYED_SENTINEL = 365243
# Day columns are negative offsets from the application date, so dividing by this gives years before it.
NEGATIVE_DAYS_PER_YEAR = -365

_DAYS_EMPLOYED = f"nullif(days_employed, {UNEMPLOYED_SENTINEL})"
_SCORE_COUNT = sql.total(f"int(isnotnull({name}))" for name in EXT_SOURCES)
_SCORE_MEAN = f"try_divide({sql.total(EXT_SOURCES)}, {_SCORE_COUNT})"
_SCORE_SQUARED_DEVIATIONS = sql.total(
    f"({name} - ext_source_mean) * ({name} - ext_source_mean)" for name in EXT_SOURCES
)

EMPLOYMENT_AND_SCORE_FORMULAS = {
    "is_unemployed": sql.flag_expr(f"days_employed = {UNEMPLOYED_SENTINEL}"),
    "days_employed_years": f"{_DAYS_EMPLOYED} / {NEGATIVE_DAYS_PER_YEAR}",
    "ext_source_count": _SCORE_COUNT,
    "ext_source_mean": _SCORE_MEAN,
}
SPREAD_AND_AFFORDABILITY_FORMULAS = {
    # Always divide by three scores, which is equivalent to imputing a missing score with the mean of the others.
    "ext_source_std": f"if(ext_source_count > 1, sqrt({_SCORE_SQUARED_DEVIATIONS} / {len(EXT_SOURCES)}), NULL)",
    "debt_to_income": "try_divide(amt_credit, amt_income_total)",
    "annuity_to_income": "try_divide(amt_annuity, amt_income_total)",
    "goods_credit_ratio": "try_divide(amt_goods_price, amt_credit)",
    "income_per_person": "try_divide(amt_income_total, cnt_fam_members)",
    "employed_to_age_ratio": f"try_divide({_DAYS_EMPLOYED}, days_birth)",
}

_CLEANERS = {"double": sql.finite, "string": sql.non_empty}


def clean_applications(applications: DataFrame) -> DataFrame:
    """Replace empty strings and non-finite numbers with nulls."""
    cleaning_exprs = {
        name: _CLEANERS[dtype](sql.name(name))
        for name, dtype in applications.dtypes
        if dtype in _CLEANERS
    }
    return sql.with_formulas(applications, cleaning_exprs)


def applicants(tables: Tables, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Union the applications from the given splits so that history only needs to be aggregated once."""
    return union_by_name(
        tables[f"application_{split}"].selectExpr(f"'{split}' AS {SPLIT}", "*")
        for split in splits
    )


def with_application_features(applications: DataFrame) -> DataFrame:
    """Clean the applications and add employment, external score and affordability features."""
    return sql.with_formulas(
        sql.with_formulas(
            clean_applications(applications), EMPLOYMENT_AND_SCORE_FORMULAS
        ),
        SPREAD_AND_AFFORDABILITY_FORMULAS,
    )
