"""Checks for unique, not-null and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillhouse.operators.sets import union_all


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*key_cols).agg(count("*").alias("row_count")).filter("row_count > 1")
    )


def count_nulls(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return the ``column_name`` and null ``row_count`` of each required column that has nulls."""
    null_counts_df = df.select(
        *(count_if(isnull(name)).alias(name) for name in required_cols)
    )
    return null_counts_df.unpivot(
        [], list(required_cols), "column_name", "row_count"
    ).filter("row_count > 0")


def find_orphan_keys(
    df: DataFrame, parent_tables: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Return each ``key_column`` and ``key_value`` missing from its parent, with ``aggregates``.

    ``parent_tables`` maps each foreign key to the table it references, which must use the same
    column name. All keys are checked in one pass, and rows are pre-aggregated by key value before
    the join, so only a few rows are shuffled for a hot key.
    """
    foreign_keys_df = (
        df.selectExpr(
            "*", f"posexplode(array({', '.join(parent_tables)})) AS (key_no, key_value)"
        )
        .groupBy("key_no", "key_value")
        .agg(*aggregates)
    )
    parent_keys_df = union_all(
        parent_df.selectExpr(f"{index} AS key_no", f"{key} AS key_value")
        for index, (key, parent_df) in enumerate(parent_tables.items())
    )
    key_column = lit(list(parent_tables))[col("key_no")].alias("key_column")
    orphans_df = foreign_keys_df.join(
        parent_keys_df, ["key_no", "key_value"], "left_anti"
    )
    return orphans_df.select(key_column, "*").drop("key_no")
