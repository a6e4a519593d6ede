"""SQL expressions for strict parsing of individual CSV lines and fields.

Spark's CSV parser repairs stray quotes and accepts numbers such as ' 1' or 'NaN'. Ingestion must
report those, so it uses these regexes instead. They never backtrack, so lines may be of any length.
"""

import string

from lendlens.functions import sql

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED_LINE = rf"r'\A{_FIELD}(?:,{_FIELD})*+\z'"
_NEXT_FIELD = rf"r'\G({_FIELD}),'"
_INTEGER = r"r'\A-?[0-9]++\z'"
_DECIMAL = r"r'\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z'"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def split_raw_fields(line: str) -> str:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {_WELL_FORMED_LINE} THEN regexp_extract_all({line} || ',', {_NEXT_FIELD}, 1)
    END"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a field from `split_raw_fields`. Empty fields, quoted or not, become null."""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""


def parse_typed_value(text: str, type_name: str) -> str:
    """Strictly parse text as 'int', 'bigint', 'double' or 'string'. Invalid values become null."""
    if type_name == "string":
        return text
    if type_name == "double":
        return f"if({text} RLIKE {_DECIMAL}, {sql.finite(f'try_cast({text} AS double)')}, NULL)"
    return f"if({text} RLIKE {_INTEGER}, try_cast({text} AS {type_name}), NULL)"
