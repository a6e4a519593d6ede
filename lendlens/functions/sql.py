"""SQL string builders for feature definitions and for expressions repeated across dozens of columns.

SQL strings can be stored in plain name-to-formula mappings, and Spark parses a whole formula in one call,
whereas the Column API needs several JVM round trips per operator.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Formulas = Mapping[str, str]


def name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Build a double literal with no loss of precision."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Build a string literal that safely handles quotes, escapes and control characters."""
    return (
        f"'{value}'"
        if value.isascii() and value.isidentifier()
        else f"string(x'{value.encode().hex()}')"
    )


def array_expr(exprs: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(exprs)})"


def texts(values: Iterable[str]) -> str:
    """Build an array<string> literal, which may be empty."""
    return f"cast({array_expr(map(text, values))} AS array<string>)"


def total(exprs: Iterable[str]) -> str:
    """Sum the expressions, treating null as 0."""
    return "(" + " + ".join(f"coalesce({expr}, 0)" for expr in exprs) + ")"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def non_empty(value: str) -> str:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return f"if({value} <> '', {value}, NULL)"


def flag_expr(condition: str) -> str:
    """Build a flag that is 1 if the condition is true and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def bucket_expr(
    value: str, upper_bounds: Mapping[str, float], top_label: str, missing: str
) -> str:
    """Assign the first label whose upper bound exceeds the value, otherwise `top_label`. Null maps to `missing`."""
    cases = " ".join(
        f"WHEN {value} < {double_literal(bound)} THEN {text(label)}"
        for label, bound in upper_bounds.items()
    )
    return f"CASE WHEN {value} IS NULL THEN {text(missing)} {cases} ELSE {text(top_label)} END"


def columns(formulas: Formulas) -> list[Column]:
    """Convert formulas to aliased columns for `select` or `agg`."""
    return [
        F.expr(f"{formula} AS {name(column)}") for column, formula in formulas.items()
    ]


def with_formulas(df: DataFrame, formulas: Formulas) -> DataFrame:
    """Add a column per formula, or replace it in place. All formulas are evaluated against the input columns."""
    select_exprs = {column: name(column) for column in df.columns}
    select_exprs |= {
        column: f"{formula} AS {name(column)}" for column, formula in formulas.items()
    }
    return df.selectExpr(*select_exprs.values())
