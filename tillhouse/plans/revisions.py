"""Point-in-time monthly KPIs as of each load date, computed from the bronze history alone.

Instead of replaying the history day by day, each line version gets a validity interval of load
dates. It is added to its month's KPIs when the interval starts and subtracted when it ends. Rows
are reduced to one per key and load date before any window, which bounds window partition sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, sign

from tillhouse.functions.dates import calendar_month
from tillhouse.layers.silver import cast_fields
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.monthly import MONTH_COLUMNS
from tillhouse.rules import LOADED, with_load_outcome
from tillhouse.runtime import materialize
from tillhouse.schemas import MONEY_TOTAL

# Each line's contribution to its month. Count non-null values too: a sum of none is null, not 0.
_CONTRIBUTIONS = {
    "lines": "1",
    "sales": "sales",
    "with_sales": "int(sales IS NOT NULL)",
    "profit": "profit",
    "with_profit": "int(profit IS NOT NULL)",
}


def kpi_revisions(bronze_df: DataFrame) -> DataFrame:
    """Return a row per month and ``load_date`` when its lines, orders, sales or profit changed."""
    deltas_df = (
        _get_fact_intervals(bronze_df)
        .selectExpr("*", "stack(2, since, 1, until, -1) AS (load_date, sign)")
        .filter("load_date IS NOT NULL")
        .groupBy(*MONTH_COLUMNS, "order_id", "load_date")
        .agg(
            *(
                expr(f"sum(sign * {value}) AS {name}")
                for name, value in _CONTRIBUTIONS.items()
            )
        )
    )
    order_lines = F.sum("lines").over(
        Window.partitionBy(*MONTH_COLUMNS, "order_id").orderBy("load_date")
    )
    sum_columns = (*_CONTRIBUTIONS, "orders")
    window = Window.partitionBy(*MONTH_COLUMNS).orderBy("load_date")
    kpi_struct = f"""struct(
        lines AS line_count,
        bigint(orders) AS order_count,
        CAST(if(with_sales > 0, sales, NULL) AS {MONEY_TOTAL}) AS total_sales,
        CAST(if(with_profit > 0, profit, NULL) AS {MONEY_TOTAL}) AS total_profit)"""
    return (
        deltas_df.withColumn(
            "orders", sign(order_lines) - sign(order_lines - col("lines"))
        )
        .groupBy(*MONTH_COLUMNS, "load_date")
        .agg(*(F.sum(F.sum(name)).over(window).alias(name) for name in sum_columns))
        .withColumn("figures", expr(kpi_struct))
        .withColumn("day_before", lag("figures").over(window))
        .filter("figures IS DISTINCT FROM day_before")
        .select(
            *MONTH_COLUMNS,
            "load_date",
            row_number().over(window).alias("revision_no"),
            "figures.*",
        )
    )


def _get_fact_intervals(bronze_df: DataFrame) -> DataFrame:
    """Return each fact row version with its validity interval of load dates, ``[since, until)``."""
    intervals_df = materialize(_get_validity_intervals(bronze_df))
    ids_df = intervals_df.groupBy("row_id").agg(
        expr("min(written_id) < max(written_id) AS contested")
    )
    flagged_df = lookup(
        intervals_df, materialize(ids_df.filter("contested")), ["row_id"]
    )
    return flagged_df.filter("contested IS NULL").unionByName(
        _resolve_overlapping_intervals(flagged_df.filter("contested"))
    )


def _get_validity_intervals(bronze_df: DataFrame) -> DataFrame:
    """Return each loadable version with the interval in which it was the latest for its raw ID."""
    versions_df = (
        with_load_outcome(
            cast_fields(bronze_df.selectExpr("*", "row_id AS written_id"))
        )
        .filter("row_id IS NOT NULL")
        .withColumns(calendar_month("order_date"))
        .selectExpr(
            *(
                "written_id",
                "row_id",
                "bronze_id",
                *MONTH_COLUMNS,
                "order_id",
                "sales",
                "profit",
            ),
            "date(load_timestamp) AS since",
            f"outcome = '{LOADED}' AS loadable",
        )
    )
    window = Window.partitionBy("written_id").orderBy("since")
    return (
        latest_per_key(versions_df, ["written_id", "since"], ["bronze_id"])
        .withColumn("is_newest", col("bronze_id") == F.max("bronze_id").over(window))
        .filter("is_newest")
        .withColumn("until", lead("since").over(window))
        .filter("loadable")
        .drop("is_newest", "loadable")
    )


def _resolve_overlapping_intervals(conflicts_df: DataFrame) -> DataFrame:
    """Keep the highest bronze ID wherever equivalent raw IDs, such as 7 and 07, overlap in time."""
    window = Window.partitionBy("row_id").orderBy("first_day")
    subintervals_df = (
        conflicts_df.selectExpr(
            "row_id", "explode(array_compact(array(since, until))) AS first_day"
        )
        .distinct()
        .withColumn("end_day", lead("first_day").over(window))
    )
    active_df = (
        conflicts_df.join(subintervals_df, "row_id")
        .filter("since <= first_day AND (until IS NULL OR first_day < until)")
        .withColumns({"since": col("first_day"), "until": col("end_day")})
    )
    return latest_per_key(
        active_df.select(conflicts_df.columns), ["row_id", "since"], ["bronze_id"]
    )
