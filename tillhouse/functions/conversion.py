"""Convert raw strings to typed values. Invalid input returns null instead of raising an error.

Spark's built-in casts are too lenient for a warehouse: they accept ``2016-07`` as a date
and ignore tabs and carriage returns around a number. Each conversion therefore validates the
string format before casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, trim, try_to_date, when, year

from tillhouse.functions.text import trim_to_null

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
SCIENTIFIC_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)[eE][+-]?[0-9]++\z"
# Extreme exponents are handled separately because the cast would fail or hang on them.
SCIENTIFIC_ZERO_PATTERN = r"\A[+-]?[0.]++[eE]|[eE]-0*+[1-9][0-9]{5}"
SCIENTIFIC_OVERFLOW_PATTERN = r"[eE]\+?0*+[1-9][0-9]{5}"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def to_integer(column: str, sql_type: str = "bigint") -> Column:
    """Parse digits with an optional sign as an integer. Values such as ``3.0`` return null."""
    trimmed = f"trim({column})"
    return expr(
        f"CASE WHEN {trimmed} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({trimmed} AS {sql_type}) END"
    )


def to_decimal(column: str, sql_type: str) -> Column:
    """Parse decimal or scientific notation, rounding half away from zero to the type's scale."""
    trimmed = f"trim({column})"
    return expr(f"""
        try_cast(CASE
            WHEN {trimmed} RLIKE r'{DECIMAL_PATTERN}' THEN {trimmed}
            WHEN {trimmed} NOT RLIKE r'{SCIENTIFIC_PATTERN}' THEN NULL
            WHEN {trimmed} RLIKE r'{SCIENTIFIC_ZERO_PATTERN}' THEN '0'
            WHEN {trimmed} NOT RLIKE r'{SCIENTIFIC_OVERFLOW_PATTERN}' THEN {trimmed}
        END AS {sql_type})
    """)


def to_date(column: str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a valid date in ``yyyy-MM-dd``, ``M/d/yyyy`` or one of ``fallback_formats``."""
    trimmed = f"trim({column})"
    standard_date = expr(f"""
        try_cast(CASE
            WHEN {trimmed} RLIKE r'{ISO_DATE_PATTERN}' THEN {trimmed}
            WHEN {trimmed} RLIKE r'{MONTH_FIRST_DATE_PATTERN}'
                THEN regexp_replace({trimmed}, r'{MONTH_FIRST_DATE_PATTERN}', '$3-$1-$2')
        END AS date)
    """)
    parsed_dates = (try_to_date(trim(column), pattern) for pattern in fallback_formats)
    fallback_dates = [
        when(year(parsed).between(1, 9999), parsed) for parsed in parsed_dates
    ]
    return coalesce(standard_date, *fallback_dates) if fallback_dates else standard_date


def convert(column: str, sql_type: str, date_formats: Sequence[str] = ()) -> Column:
    """Convert the raw strings in ``column`` to ``sql_type``."""
    if sql_type == "string":
        return trim_to_null(column)
    if sql_type == "date":
        return to_date(column, date_formats)
    if sql_type in ("int", "bigint"):
        return to_integer(column, sql_type)
    if sql_type.startswith("decimal"):
        return to_decimal(column, sql_type)
    raise ValueError(f"No conversion from text to {sql_type}")
