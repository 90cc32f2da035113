"""String cleaning and comparison helpers. Trimming removes only the ASCII space character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def trim_to_null(column: str) -> Column:
    """Trim the column and convert empty strings to null."""
    return expr(f"nullif(trim({column}), '')")


def is_blank(*columns: str) -> Column:
    """Check whether any of the columns is null, empty or only spaces. The result is never null."""
    return expr(" OR ".join(f"coalesce(trim({column}), '') = ''" for column in columns))


def folded(column: str) -> Column:
    """Lowercase and right-trim the column so it compares as in a case-insensitive database.

    The Unicode collation makes the case mapping independent of the machine's locale.
    """
    return expr(f"collate(lower(collate(rtrim({column}), 'UNICODE')), 'UTF8_BINARY')")
