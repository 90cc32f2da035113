"""Union, anti-join, fingerprinting and range-splitting helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def anti_join_null_safe(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose unique key is not in ``other_df``, using null-safe equality."""
    other_keys_df = other_df.selectExpr(
        *(f"{column} AS _other_{column}" for column in key_cols)
    )
    join_condition = expr(
        " AND ".join(f"{column} <=> _other_{column}" for column in key_cols)
    )
    return df.join(other_keys_df, join_condition, "left_anti")


def compute_content_id(df: DataFrame) -> str:
    """Return a content fingerprint for a batch, independent of row order and how it was read."""
    row_count, digest = (
        df.fillna("").selectExpr("count(*)", "hex(bit_xor(xxhash64(*)))").first()
    )
    return f"{row_count}-{digest}"


def split_into_ranges(
    df: DataFrame, range_col: str, max_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``max_ranges`` consecutive ranges of a non-null column.

    The column identifies loads or files, so its cardinality is low regardless of the row count.
    """
    bounds_df = (
        df.select(range_col)
        .distinct()
        .withColumn("slice", expr(f"ntile({max_ranges}) OVER (ORDER BY {range_col})"))
        .groupBy("slice")
        .agg(F.min(range_col), F.max(range_col))
    )
    sorted_bounds = sorted(bounds_df.collect())
    return [
        df.filter(col(range_col).between(low, high)) for _, low, high in sorted_bounds
    ]
