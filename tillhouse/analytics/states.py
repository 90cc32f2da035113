"""Sales and profit by state. States are grouped by name only, regardless of country.

The unpartitioned windows in this module run on aggregated data with one row per state.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, row_number

from tillhouse.functions.measures import safe_divide, total_profit, total_sales
from tillhouse.schemas import DIM_LOCATION
from tillhouse.star import Star

HIGH_SALES_THRESHOLD = Decimal(50_000)
LOW_PROFIT_THRESHOLD = Decimal(5_000)


def state_totals(star: Star) -> DataFrame:
    return star.by(DIM_LOCATION).groupBy("state").agg(total_sales(), total_profit())


def high_sales_low_profit(
    star: Star,
    high_sales: Decimal = HIGH_SALES_THRESHOLD,
    low_profit: Decimal = LOW_PROFIT_THRESHOLD,
) -> DataFrame:
    """Return states with sales above ``high_sales`` and profit below ``low_profit``."""
    is_underperforming = (col("total_sales") > high_sales) & (
        col("total_profit") < low_profit
    )
    return (
        state_totals(star)
        .filter(is_underperforming)
        .orderBy(desc("total_sales"), "state")
    )


def sales_gaps(star: Star) -> DataFrame:
    """Rank states by sales and compute the gap to the next-highest state."""
    sales_window = Window.orderBy(desc("total_sales"), "state")
    return (
        state_totals(star)
        .select(
            "state",
            row_number().over(sales_window).alias("sales_rank"),
            "total_sales",
            lag("total_sales").over(sales_window).alias("next_highest_sales"),
        )
        .withColumn(
            "gap_to_next_highest", col("total_sales") - col("next_highest_sales")
        )
        .orderBy("sales_rank")
    )


def top_states_share(star: Star, n: int = 2) -> DataFrame:
    """Return the top ``n`` states with their individual and cumulative shares of total sales."""
    sales_window = Window.orderBy(desc("total_sales"), "state")
    window_columns = {
        "sales_rank": row_number().over(sales_window),
        "sales_so_far": F.sum("total_sales").over(sales_window),
        "all_sales": F.sum("total_sales").over(Window.partitionBy()),
    }
    return (
        state_totals(star)
        .withColumns(window_columns)
        .filter(col("sales_rank") <= n)
        .select(
            "sales_rank",
            "state",
            "total_sales",
            safe_divide("total_sales", "all_sales").alias("sales_share"),
            safe_divide("sales_so_far", "all_sales").alias("cumulative_share"),
        )
        .orderBy("sales_rank")
    )
