"""Post-write checks of the star schema's unique, not-null and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillhouse.functions.measures import line_count, total_sales
from tillhouse.operators.constraints import (
    count_nulls,
    find_orphan_keys,
    find_duplicate_keys,
)
from tillhouse.operators.joins import push_down_key_filter, prefilter
from tillhouse.operators.sets import union_all
from tillhouse.schemas import FACT_SALES, FOREIGN_KEYS, STAR_TABLES, Table
from tillhouse.star import Star

# Order-level keys that the fact table repeats on every line.
ORDER_KEYS = ("customer_key", "location_key", "ship_mode_key", "date_key")


class IntegrityError(RuntimeError):
    """Raised when a table violates one of its declared constraints."""


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def foreign_key_orphans(star: Star) -> DataFrame:
    """Return each foreign key value missing from its dimension, with its line count and sales."""
    dimensions = {key: star[table] for key, table in FOREIGN_KEYS.items()}
    return find_orphan_keys(star.fact, dimensions, line_count(), total_sales())


def find_inconsistent_orders(star: Star) -> DataFrame:
    """Find orders with conflicting values for a key; KPIs grouped by that key overcount them.

    Returns one row per order and key, with the minimum and maximum values.
    """
    ranges = [
        struct(
            F.min(key).alias("lowest_value"), F.max(key).alias("highest_value")
        ).alias(key)
        for key in ORDER_KEYS
    ]
    return (
        star.fact.groupBy("order_id")
        .agg(line_count(), *ranges)
        .unpivot(["order_id", "line_count"], list(ORDER_KEYS), "key_column", "span")
        .select("order_id", "key_column", "span.*", "line_count")
        .filter("lowest_value < highest_value")
    )


def key_violations(table: Table, df: DataFrame) -> DataFrame:
    """Return the table's unique and not-null constraints that ``df`` violates, with row counts."""
    return _aggregate_by_constraint(_find_unique_and_null_violations(table, df))


def star_violations(star: Star) -> DataFrame:
    """Return every violated constraint in the star schema with its number of violating rows."""
    violations = [
        _find_unique_and_null_violations(table, star[table]) for table in STAR_TABLES
    ]
    return _aggregate_by_constraint(
        union_all([_find_foreign_key_violations(star), *violations])
    )


def change_violations(star: Star, table: Table, changed_df: DataFrame) -> DataFrame:
    """Return the constraints violated by newly merged rows, ignoring pre-existing violations."""
    violations = [_find_null_violations(table, changed_df)]
    for key in _get_unique_keys(table):
        duplicates_df = find_duplicate_keys(
            prefilter(star[table], changed_df, key), key
        )
        violations.append(
            _label_duplicate_keys(
                table, duplicates_df.join(changed_df, list(key), "left_semi"), key
            )
        )
    if table is FACT_SALES:
        dimensions = {
            dim: push_down_key_filter(star[dim], changed_df, key)
            for key, dim in FOREIGN_KEYS.items()
        }
        violations.append(
            _find_foreign_key_violations(
                Star.of({**dimensions, FACT_SALES: changed_df})
            )
        )
    return _aggregate_by_constraint(union_all(violations))


def raise_on_violations(violations_df: DataFrame) -> None:
    """Raise :class:`IntegrityError` if there are any violations."""
    if rows := sorted(violations_df.collect()):
        raise IntegrityError(
            "; ".join(
                f"{table}: {count} row(s) break '{rule}'" for table, rule, count in rows
            )
        )


def _get_unique_keys(table: Table) -> list[tuple[str, ...]]:
    return [table.key, *((column,) for column in table.unique)]


def _find_unique_and_null_violations(table: Table, df: DataFrame) -> DataFrame:
    duplicates = (
        _label_duplicate_keys(table, find_duplicate_keys(df, key), key)
        for key in _get_unique_keys(table)
    )
    return union_all([_find_null_violations(table, df), *duplicates])


def _find_null_violations(table: Table, df: DataFrame) -> DataFrame:
    null_counts_df = count_nulls(df, (*table.key, *table.unique, *table.required))
    return _label_violations(null_counts_df, table, "'required ' || column_name")


def _label_duplicate_keys(
    table: Table, duplicates_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    return _label_violations(duplicates_df, table, f"'unique {', '.join(key)}'")


def _find_foreign_key_violations(star: Star) -> DataFrame:
    orphans_df = foreign_key_orphans(star).withColumnRenamed("line_count", "row_count")
    return _label_violations(orphans_df, FACT_SALES, "'known ' || key_column")


def _label_violations(violations_df: DataFrame, table: Table, rule: str) -> DataFrame:
    return violations_df.selectExpr(
        f"'{table.name}' AS table_name", f"{rule} AS rule", "row_count"
    )


def _aggregate_by_constraint(violations_df: DataFrame) -> DataFrame:
    return violations_df.groupBy("table_name", "rule").agg(
        F.sum("row_count").alias("row_count")
    )
