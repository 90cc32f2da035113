"""Deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    ``aggregates`` are computed over all rows of the key and appended as columns. This uses an
    aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_cols_sql = ", ".join(
        column for column in df.columns if column not in key_cols
    )
    latest_record = expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(order_by)})) AS _latest"
    )
    aggregated_df = df.groupBy(*key_cols).agg(latest_record, *aggregates)
    return aggregated_df.selectExpr(
        *key_cols, "_latest.*", *aggregated_df.columns[len(key_cols) + 1 :]
    )
