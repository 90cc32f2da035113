"""Sums and exact distinct counts over many overlapping date ranges, in one pass over the events.

Joining every event to every range that covers it would multiply the largest table by the number
of ranges. Instead, events are pre-aggregated into a summary whose size depends only on the
calendar. Sums reduce to one row per day. Distinct counts reduce to the number of entities per
(day, previous day on which the same entity occurred): an entity is counted exactly once per
range, on the first day it occurs in that range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_date

from tillhouse.operators.sets import union_all

# Bin size in days, used to turn the range join between periods and days into an equi-join.
BLOCK_DAYS = 16


def totals_by_period(
    events_df: DataFrame,
    date_col: str,
    periods_df: DataFrame,
    sums: Mapping[str, str],
    distinct: Mapping[str, str],
    longest_period: int | None = None,
) -> DataFrame:
    """Return each distinct row of ``periods_df`` with the totals of the events in its date range.

    A period runs from ``first_day`` to ``last_day`` inclusive, and is empty if they are reversed
    or null. ``sums`` and ``distinct`` map output names to columns of ``events_df``. Passing
    ``longest_period``, in days, further reduces the size of the summary.
    """
    events_df = events_df.withColumn("_day", unix_date(date_col))
    daily_sums_df = events_df.groupBy("_day").agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    entity_count_dfs = [
        _count_entities_by_previous_day(events_df, entity_col, name, longest_period)
        for name, entity_col in distinct.items()
    ]
    summary_df = union_all([daily_sums_df, *entity_count_dfs]).selectExpr(
        "*", f"_day DIV {BLOCK_DAYS} AS _day_block"
    )

    start_sql = "unix_date(first_day)"
    end_sql = "unix_date(last_day)"
    blocks_sql = f"sequence({start_sql} DIV {BLOCK_DAYS}, {end_sql} DIV {BLOCK_DAYS})"
    join_condition = expr(
        f"_block = _day_block AND _day BETWEEN {start_sql} AND {end_sql}"
    )
    is_first_occurrence = f"_previous_day IS NULL OR _previous_day < {start_sql}"
    return (
        periods_df.selectExpr(
            "*",
            f"explode_outer(if({start_sql} <= {end_sql}, {blocks_sql}, NULL)) AS _block",
        )
        .join(summary_df, join_condition, "left")
        .groupBy(*periods_df.columns)
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                expr(
                    f"coalesce(sum({name}) FILTER (WHERE {is_first_occurrence}), 0) AS {name}"
                )
                for name in distinct
            ),
        )
    )


def clip_periods(
    periods_df: DataFrame, calendar_df: DataFrame, date_col: str
) -> DataFrame:
    """Clip periods to the calendar's date range, so sentinel dates like year 9999 add no cost."""
    calendar_bounds = calendar_df.selectExpr(
        f"struct(min({date_col}) AS first, max({date_col}) AS last)"
    ).scalar()
    clipped_bounds = {
        "first_day": expr("if(first_day < _span.first, _span.first, first_day)"),
        "last_day": expr("if(last_day > _span.last, _span.last, last_day)"),
    }
    return (
        periods_df.withColumn("_span", calendar_bounds)
        .withColumns(clipped_bounds)
        .drop("_span")
    )


def _count_entities_by_previous_day(
    events_df: DataFrame, entity_col: str, count_col: str, longest_period: int | None
) -> DataFrame:
    """Count distinct entities by day and by the day of their previous occurrence.

    The window runs over an entity's distinct days, so even a hot key has a small window partition.
    """
    previous_day_sql = (
        f"lag(_day) OVER (PARTITION BY {entity_col} ORDER BY _day) AS _previous_day"
    )
    entity_days_df = (
        events_df.select(entity_col, "_day")
        .dropna()
        .distinct()
        .selectExpr("_day", previous_day_sql)
    )
    if longest_period is not None:
        bounded_lookback_sql = (
            f"if(_day - _previous_day < {longest_period}, _previous_day, NULL)"
        )
        entity_days_df = entity_days_df.withColumn(
            "_previous_day", expr(bounded_lookback_sql)
        )
    return entity_days_df.groupBy("_day", "_previous_day").agg(
        expr(f"count(*) AS {count_col}")
    )
