"""Slowly changing dimension (SCD) type 2 history built from dated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from tillhouse.operators.latest import latest_per_key

VALIDITY_COLUMNS = {"valid_from": "date", "valid_to": "date", "is_current": "boolean"}


def versions(
    df: DataFrame, key_col: str, tracked_cols: Sequence[str], day: str, within_day: str
) -> DataFrame:
    """Return a numbered version per key for each day on which its ``tracked_cols`` changed.

    ``valid_from`` is inclusive and ``valid_to``, the next version's start date, is exclusive.
    Records are first deduplicated by key and day, keeping the greatest ``within_day`` value, so
    the windows process one row per day regardless of how many rows a key has.
    """
    window = Window.partitionBy(key_col).orderBy(day)
    tracked_values = struct(*tracked_cols)
    next_change_date = lead(day).over(window)
    records_df = df.select(key_col, day, within_day, *tracked_cols).dropna(
        subset=[key_col, day]
    )
    return (
        latest_per_key(records_df, [key_col, day], [within_day])
        .withColumn(
            "_is_change", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("_is_change")
        .select(
            key_col,
            row_number().over(window).alias("version_no"),
            *tracked_cols,
            col(day).alias("valid_from"),
            next_change_date.alias("valid_to"),
            next_change_date.isNull().alias("is_current"),
        )
    )
