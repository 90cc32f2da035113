"""Reports on the impact of discounts on profit."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from tillhouse.analytics.states import HIGH_SALES_THRESHOLD, LOW_PROFIT_THRESHOLD
from tillhouse.functions.measures import (
    STANDARD_BANDS,
    DiscountBands,
    line_count,
    profit_margin,
    safe_divide,
    total_profit,
    total_sales,
)
from tillhouse.schemas import DIM_PRODUCT
from tillhouse.star import Star


def profit_by_band(star: Star, bands: DiscountBands = STANDARD_BANDS) -> DataFrame:
    """Return line count, sales and profit per discount band, sorted by ascending profit."""
    return (
        star.subtotals("discount")
        .groupBy(bands.label().alias("discount_band"))
        .agg(F.sum("lines").alias("line_count"), total_sales(), total_profit())
        .orderBy("total_profit", "discount_band")
    )


def profit_correlation(star: Star) -> DataFrame:
    """Return one row with the discount-profit Pearson correlation, null if either is constant."""
    correlation_expr = """
        CASE WHEN min(discount) < max(discount) AND min(profit) < max(profit)
             THEN try_divide(covar_pop(discount, profit), stddev_pop(discount) * stddev_pop(profit))
        END AS correlation
    """
    pairs_df = star.fact.selectExpr(
        "double(discount) AS discount", "double(profit) AS profit"
    )
    return pairs_df.dropna().select(line_count(), expr(correlation_expr))


def heavy_discounts(star: Star, min_discount: Decimal = Decimal("0.50")) -> DataFrame:
    """Return one row of totals for lines with a discount rate of at least ``min_discount``."""
    discounted_df = star.fact.filter(col("discount") >= min_discount)
    return discounted_df.select(line_count(), total_sales(), total_profit())


def cap_recovery(star: Star, cap: Decimal = Decimal("0.20")) -> DataFrame:
    """Estimate profit per sub-category for lines discounted above ``cap``, repriced at the cap.

    The list price is derived from sales and discount. Fully discounted lines and lines with null
    sales cannot be repriced, so they are included unchanged and counted in ``unpriced_lines``.
    Assumes that demand does not change.
    """
    discount = col("discount")
    recoverable_sales = when(
        discount < 1, safe_divide("sales", "1 - discount") * (discount - cap)
    )
    product_totals_df = (
        star.fact.filter(discount > cap)
        .groupBy("product_key")
        .agg(
            *map(
                expr,
                ("count(*) AS lines", "sum(sales) AS sales", "sum(profit) AS profit"),
            ),
            count_if(recoverable_sales.isNull()).alias("unpriced"),
            coalesce(F.sum(recoverable_sales), lit(0)).alias("recoverable"),
        )
    )
    return (
        product_totals_df.join(star[DIM_PRODUCT], "product_key")
        .groupBy("sub_category")
        .agg(
            F.sum("lines").alias("line_count"),
            total_sales(),
            total_profit(),
            F.sum("recoverable").alias("recoverable_sales"),
            expr("sum(profit) + sum(recoverable) AS profit_at_cap"),
            F.sum("unpriced").alias("unpriced_lines"),
        )
    )


def audit_weak_states(
    star: Star,
    sales_threshold: Decimal = HIGH_SALES_THRESHOLD,
    profit_threshold: Decimal = LOW_PROFIT_THRESHOLD,
    bands: DiscountBands = STANDARD_BANDS,
) -> DataFrame:
    """Compare margins in high-sales, low-profit states to other states by sub-category and band.

    All metrics derive from a single aggregation by state, sub-category and discount band.
    """
    state_window = Window.partitionBy("state")
    has_high_sales = F.sum("total_sales").over(state_window) > sales_threshold
    has_low_profit = F.sum("total_profit").over(state_window) < profit_threshold

    def sum_other_states(col_name: str) -> Column:
        peer_window = Window.partitionBy("sub_category", "discount_band")
        return F.sum(when(col("is_weak"), None).otherwise(col(col_name))).over(
            peer_window
        )

    return (
        star.lines("sub_category", "state")
        .groupBy("state", "sub_category", bands.label().alias("discount_band"))
        .agg(line_count(), total_sales(), total_profit())
        .withColumn("profit_margin", profit_margin())
        .withColumn("is_weak", has_high_sales & has_low_profit)
        .withColumn("other_sales", sum_other_states("total_sales"))
        .withColumn("other_profit", sum_other_states("total_profit"))
        .withColumn("other_states_margin", safe_divide("other_profit", "other_sales"))
        .filter("is_weak")
        .drop("is_weak", "other_sales", "other_profit")
    )
