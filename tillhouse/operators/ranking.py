"""Row numbers, running totals and top-n queries without a single-partition sort of the table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from operator import sub

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, row_number, struct

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

Order = Sequence[Column | str]


def top_n(df: DataFrame, order_by: Order, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(max(n, 0))
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For small ``n``, Spark's window group limit trims each group in every task before the shuffle.
    Above the threshold for that optimization, the rank is derived from a distributed sort instead.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= group_limit_threshold:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumn(rank_col, row_number().over(window)).filter(
            f"{rank_col} <= {n}"
        )
    numbered_df = number_rows(df, [*group_cols, *order_by], "_position")
    numbered_df = numbered_df.withColumn("_group", struct(*group_cols))
    group_starts_df = numbered_df.groupBy("_group").agg(
        F.min("_position").alias("_start")
    )
    return (
        lookup(numbered_df, group_starts_df, ["_group"], "inner")
        .filter(f"_position - _start < {n}")
        .selectExpr(*df.columns, f"int(_position - _start + 1) AS {rank_col}")
    )


def number_rows(
    df: DataFrame,
    order_by: Order,
    row_number_col: str,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, optionally with running sums.

    ``order_by`` must define a total order. ``running`` maps the name of each running sum to an
    integer or decimal input column. The rows are range-partitioned, sorted and materialized, which
    keeps the partitions stable even if an executor is lost. Each partition is then numbered
    independently and offset by the totals of the preceding partitions. Only those totals are
    collected to the driver, one row per shuffle partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _tick",
        )
    )
    sum_exprs = {
        name: F.sum(coalesce(column, lit(0)))
        for name, column in (running or {}).items()
    }
    partition_stats_df = sorted_df.groupBy("_range").agg(
        F.min("_tick").alias("first_tick"),
        count("*").alias("size"),
        *(sum_expr.alias(name) for name, sum_expr in sum_exprs.items()),
    )
    stats_by_partition = {
        row["_range"]: row.asDict() for row in partition_stats_df.collect()
    }

    def get_partition_values(stat_name: str) -> list:
        return [
            stats_by_partition.get(i, {}).get(stat_name, 0)
            for i in range(max(stats_by_partition, default=0) + 1)
        ]

    row_offsets = map(
        sub,
        accumulate(get_partition_values("size"), initial=1),
        get_partition_values("first_tick"),
    )
    output_cols = {row_number_col: col("_tick") + _get_range_value(row_offsets)}
    for name, sum_expr in sum_exprs.items():
        sum_offset = _get_range_value(accumulate(get_partition_values(name), initial=0))
        output_cols[name] = sum_offset + sum_expr.over(
            Window.partitionBy("_range").orderBy("_tick")
        )
    return sorted_df.withColumns(output_cols).drop("_range", "_tick")


def filter_above_average(
    df: DataFrame,
    value_col: str,
    population_df: DataFrame | None = None,
    mean: str | None = None,
) -> DataFrame:
    """Return rows whose ``value_col`` exceeds its mean over ``population_df`` (default: ``df``).

    The predicate is ``value * count > sum``, which avoids rounding errors in the mean. If ``mean``
    is given, the mean is added as a column with that name.
    """
    population_df = df if population_df is None else population_df
    totals_df = population_df.selectExpr(
        f"struct(sum({value_col}) AS total, count({value_col}) AS size)"
    )
    filtered_df = df.withColumn("_all", totals_df.scalar()).filter(
        f"{value_col} * _all.size > _all.total"
    )
    if mean is not None:
        filtered_df = filtered_df.withColumn(
            mean, expr("try_divide(double(_all.total), _all.size)")
        )
    return filtered_df.drop("_all")


def _get_range_value(values: Iterable[int | Decimal]) -> Column:
    literals = ", ".join(f"{Decimal(value):f}" for value in values)
    return expr(f"array({literals})[_range]")
