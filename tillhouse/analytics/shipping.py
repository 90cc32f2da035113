"""Shipping speed and profitability reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, when

from tillhouse.functions.measures import safe_divide, total_profit, total_sales
from tillhouse.rules import filter_valid_lines
from tillhouse.schemas import DIM_SHIP_MODE
from tillhouse.star import Star


def mode_performance(star: Star) -> DataFrame:
    """Compute line count, average discount and total profit by ship mode."""
    avg_discount = safe_divide("sum(discount_sum)", "sum(lines_with_discount)").alias(
        "avg_discount"
    )
    return (
        star.by(DIM_SHIP_MODE)
        .groupBy("ship_mode")
        .agg(F.sum("lines").alias("line_count"), avg_discount, total_profit())
        .orderBy(desc("total_profit"), "ship_mode")
    )


def delays(order_lines: DataFrame) -> DataFrame:
    """Compute days to ship and profit margin by ship mode and region for valid typed order lines.

    Percentiles are exact and are computed from a histogram with one row per delay in days.
    """
    group_window = Window.partitionBy("ship_mode", "region")
    histogram = (
        filter_valid_lines(order_lines)
        .groupBy(
            "ship_mode", "region", datediff("ship_date", "order_date").alias("days")
        )
        .agg(count("*").alias("lines"), total_sales(), total_profit())
        .filter("days IS NOT NULL")
        .withColumn("lines_so_far", F.sum("lines").over(group_window.orderBy("days")))
        .withColumn("all_lines", F.sum("lines").over(group_window))
    )

    def percentile(percent: int) -> Column:
        meets_threshold = 100 * col("lines_so_far") >= percent * col("all_lines")
        return F.min(when(meets_threshold, col("days")))

    return histogram.groupBy("ship_mode", "region").agg(
        F.sum("lines").alias("line_count"),
        safe_divide("sum(lines * days)", "sum(lines)").alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max("days").alias("max_days"),
        safe_divide("sum(total_profit)", "sum(total_sales)").alias("profit_margin"),
    )
