"""Profitability reports by product category and location."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, sign, when

from tillhouse.functions.measures import (
    profit_margin,
    safe_divide,
    total_profit,
    total_sales,
)
from tillhouse.operators.ranking import filter_above_average, top_n
from tillhouse.operators.rollups import crossed_rollup
from tillhouse.schemas import DIM_PRODUCT
from tillhouse.star import Star

PRODUCT_HIERARCHY = ("category", "sub_category")
LOCATION_HIERARCHY = ("region", "state")


def category_health(star: Star, low_margin: Decimal = Decimal("0.10")) -> DataFrame:
    """Classify each category as loss-making, below the ``low_margin`` threshold, or healthy."""
    # Multiply instead of dividing so rounding cannot misclassify a margin exactly at the threshold.
    sales = col("total_sales")
    profit = col("total_profit")
    is_low_margin = sign(sales) * (profit - sales * low_margin) < 0
    health_label = (
        when(profit < 0, "Loss-making")
        .when(is_low_margin, "Low margin")
        .otherwise("Healthy margin")
    )
    return (
        star.by(DIM_PRODUCT)
        .groupBy("category")
        .agg(total_sales(), total_profit())
        .withColumn("profit_health", health_label)
        .orderBy(desc("total_profit"), "category")
    )


def weakest_sub_categories(star: Star, n: int = 5) -> DataFrame:
    """Return the ``n`` least profitable sub-categories."""
    profit_df = star.by(DIM_PRODUCT).groupBy("sub_category").agg(total_profit())
    return top_n(profit_df, ["total_profit", "sub_category"], n, "loss_rank")


def categories_above_average(star: Star) -> DataFrame:
    """Return categories with above-average profit."""
    profit_df = star.by(DIM_PRODUCT).groupBy("category").agg(total_profit())
    return filter_above_average(profit_df, "total_profit").orderBy(
        desc("total_profit"), "category"
    )


def drilldown(star: Star) -> DataFrame:
    """Roll up totals for every combination of product and location hierarchy levels.

    A level is the number of grouped hierarchy columns, which distinguishes subtotal nulls from
    nulls in the data.
    """
    hierarchy_cols = (*PRODUCT_HIERARCHY, *LOCATION_HIERARCHY)
    totals_df = crossed_rollup(
        star.lines(*hierarchy_cols),
        {"product_level": PRODUCT_HIERARCHY, "place_level": LOCATION_HIERARCHY},
        sums={"line_count": "1", "total_sales": "sales", "total_profit": "profit"},
        entity="order_id",
        entity_count="order_count",
    )
    metric_cols = ("line_count", "order_count", "total_sales", "total_profit")
    report_df = totals_df.select(
        "product_level", "place_level", *hierarchy_cols, *metric_cols
    )
    return report_df.withColumn("profit_margin", profit_margin())


def profit_bridge(star: Star) -> DataFrame:
    """Decompose each sub-category's year-over-year profit change into volume and margin effects.

    The volume effect is the change in sales multiplied by the prior year's margin. The margin
    effect is the remainder.
    """
    product_totals_df = (
        star.lines("year_number")
        .groupBy("product_key", "year_number")
        .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    )
    yoy_window = Window.partitionBy("sub_category").orderBy("year_number")
    volume_effect = expr("total_sales - prior_sales") * safe_divide(
        "prior_profit", "prior_sales"
    )
    return (
        product_totals_df.join(star[DIM_PRODUCT], "product_key")
        .groupBy("sub_category", "year_number")
        .agg(total_sales(), total_profit())
        .select(
            "*",
            lag("year_number").over(yoy_window).alias("prior_year"),
            lag("total_sales").over(yoy_window).alias("prior_sales"),
            lag("total_profit").over(yoy_window).alias("prior_profit"),
        )
        .filter("prior_year + 1 = year_number")
        .selectExpr(
            "* EXCEPT (prior_year)", "total_profit - prior_profit AS profit_change"
        )
        .withColumn("volume_effect", volume_effect)
        .withColumn("margin_effect", expr("profit_change - volume_effect"))
    )
