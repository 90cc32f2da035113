"""Date expressions and calendar attributes, all independent of locale and time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    expr,
    month,
    quarter,
    weekday,
    year,
)


def date_literal(value: date) -> Column:
    """Build a literal for any date. ``lit`` fails on years before 1000, e.g. ``date.min``."""
    return expr(f"DATE '{value.isoformat()}'")


def date_key(date_col: str) -> Column:
    """Convert a date column to an integer key in YYYYMMDD format."""
    return expr(
        f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col})"
    )


def calendar_month(date_col: str) -> dict[str, Column]:
    """Derive ``year_number`` and ``month_number`` from a date column."""
    return {"year_number": year(date_col), "month_number": month(date_col)}


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Derive the date dimension columns, with full English month and day names."""
    return {
        "date_key": date_key(date_col),
        **calendar_month(date_col),
        "quarter_number": quarter(date_col),
        "day_number": dayofmonth(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "day_name": date_format(date_col, "EEEE"),
        "is_weekend": weekday(date_col) >= 5,
    }
