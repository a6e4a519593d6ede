"""Category labels and array literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from lendlens.functions import sql
from lendlens.functions.numeric import as_column

MISSING_LABEL = "__missing__"


def to_category_label(text: Column | str) -> Column:
    """Convert text to a category label, mapping null and empty strings to `MISSING_LABEL`."""
    text = as_column(text)
    return when(text != "", text).otherwise(MISSING_LABEL)


def string_array(values: Iterable[str]) -> Column:
    """Build an array<string> literal."""
    return expr(sql.texts(values))


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array<double>, parsed from a single string literal regardless of length."""
    return expr(
        f"cast(split('{' '.join(repr(float(value)) for value in values)}', ' ') AS array<double>)"
    )
