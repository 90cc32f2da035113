"""Customer and customer segment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from tillhouse.functions.measures import (
    sum_money,
    safe_divide,
    total_profit,
    total_sales,
)
from tillhouse.operators.ranking import filter_above_average, number_rows, top_n
from tillhouse.schemas import DIM_CUSTOMER
from tillhouse.star import Star


def segment_sale_size(star: Star) -> DataFrame:
    """Return average sales per order line and total profit for each segment."""
    avg_sale = safe_divide("sum(sales)", "sum(lines_with_sales)").alias(
        "avg_sale_per_line"
    )
    segments_df = star.by(DIM_CUSTOMER).groupBy("segment").agg(avg_sale, total_profit())
    return segments_df.orderBy(desc("total_profit"), "segment")


def segments_above_average(star: Star) -> DataFrame:
    """Return segments with above-average profit, along with the average across segments."""
    profit_df = star.by(DIM_CUSTOMER).groupBy("segment").agg(total_profit())
    return filter_above_average(profit_df, "total_profit", mean="avg_across_segments")


def repeat_vs_one_time(star: Star) -> DataFrame:
    """Compare repeat and one-time customers by count, share, and average sales and profit."""
    customer_type_expr = (
        "if(order_count > 1, 'Repeat customer', 'One-time customer') AS customer_type"
    )
    return (
        star.subtotals("customer_key")
        .groupBy(expr(customer_type_expr))
        .agg(
            count("*").alias("customer_count"),
            safe_divide("count(*)", "sum(count(*)) OVER ()").alias("customer_share"),
            safe_divide("sum(sales)", "count(sales)").alias("avg_sales_per_customer"),
            safe_divide("sum(profit)", "count(profit)").alias(
                "avg_profit_per_customer"
            ),
        )
    )


def top_by_profit(profitability: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by profit from the customer profitability view."""
    sort_order = [desc("total_profit"), "customer_name", "customer_key"]
    return top_n(profitability, sort_order, n, "profit_rank")


def top_by_sales(star: Star, n: int = 3) -> DataFrame:
    """Return the top ``n`` customers by sales."""
    sales_df = star.fact.groupBy("customer_key").agg(total_sales())
    customers_df = star[DIM_CUSTOMER].drop("customer_id").join(sales_df, "customer_key")
    sort_order = [desc("total_sales"), "customer_name", "customer_key"]
    return top_n(customers_df, sort_order, n, "sales_rank")


def above_average_sales(star: Star) -> DataFrame:
    """Return the distinct names and segments of customers with above-average sales."""
    # The join implies this filter. Making it explicit lets the mean reuse the scan and shuffle.
    totals_df = star.subtotals("customer_key").filter("customer_key IS NOT NULL")
    above_average_df = filter_above_average(totals_df, "sales")
    customers_df = star[DIM_CUSTOMER].join(
        above_average_df, "customer_key", "left_semi"
    )
    return customers_df.select("customer_name", "segment").distinct()


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Order lines are pre-aggregated, so the per-customer window processes only one row per month.
    """
    return (
        star.lines("full_date")
        .groupBy("customer_key", expr("trunc(full_date, 'month') AS month"))
        .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
        .withColumn("cohort_month", expr("min(month) OVER (PARTITION BY customer_key)"))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"), total_sales(), total_profit())
        .withColumn(
            "cohort_size",
            expr("max(active_customers) OVER (PARTITION BY cohort_month)"),
        )
        .selectExpr(
            "cohort_month",
            "int(months_between(month, cohort_month)) AS months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention_rate",
            "total_sales",
            "total_profit",
        )
    )


def sales_concentration(star: Star) -> DataFrame:
    """Rank all customers by sales, with a running total and cumulative share of sales."""
    totals_df = star.fact.groupBy("customer_key").agg(
        sum_money("coalesce(sales, 0)", "total_sales")
    )
    ranked_df = number_rows(
        totals_df,
        [desc("total_sales"), "customer_key"],
        "sales_rank",
        running={"cumulative_sales": "total_sales"},
    )
    return (
        ranked_df.withColumn(
            "all_sales", ranked_df.selectExpr("sum(total_sales)").scalar()
        )
        .withColumn("cumulative_share", safe_divide("cumulative_sales", "all_sales"))
        .drop("all_sales")
    )
