"""Sales KPIs by month, customer and date range."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.dates import date_literal
from tillhouse.functions.measures import (
    growth_pct,
    sum_money,
    order_count,
    profit_margin,
    safe_divide,
    total_profit,
    total_sales,
)
from tillhouse.operators.periods import clip_periods, totals_by_period
from tillhouse.schemas import DIM_CUSTOMER, DIM_DATE, MONEY_TOTAL
from tillhouse.star import Star

MONEY_SUMS = {"total_sales": "sales", "total_profit": "profit"}


def sales_kpis(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute order count, sales, profit, quantity, average discount and margin per group."""
    return (
        lines_df.groupBy(*group_cols)
        .agg(
            order_count(),
            total_sales(),
            total_profit(),
            F.sum("quantity").alias("total_quantity"),
            safe_divide("sum(discount)", "count(discount)").alias("avg_discount"),
        )
        .withColumn("profit_margin", profit_margin())
    )


def monthly_kpis(star: Star) -> DataFrame:
    """Compute :func:`sales_kpis` per month. An order that spans two months is counted in both."""
    month_cols = ("year_number", "month_number", "month_name")
    return sales_kpis(star.lines(*month_cols), *month_cols)


def customer_profitability(star: Star) -> DataFrame:
    """Return order count, sales, profit and margin for each customer with a purchase."""
    totals_df = star.by(DIM_CUSTOMER).selectExpr(
        "customer_key",
        "customer_name",
        "segment",
        "order_count",
        *(
            f"CAST({column} AS {MONEY_TOTAL}) AS {name}"
            for name, column in MONEY_SUMS.items()
        ),
    )
    return totals_df.withColumn("profit_margin", profit_margin())


def period_kpis(
    star: Star, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return one row with totals and period-over-period sales growth for an inclusive date range.

    The prior period has the same length, and both are read in one filtered scan of the fact table.
    A missing bound or a reversed range yields zero orders and null sums.
    """
    if start_date is None or end_date is None:
        start_date, end_date = date.max, date.min
    period_days = max((end_date - start_date).days + 1, 0)
    prior_start = start_date - min(timedelta(period_days), start_date - date.min)
    date_col = col("full_date")
    lines_df = star.lines_on(
        date_col.between(date_literal(prior_start), date_literal(end_date))
    )
    totals_df = lines_df.withColumn(
        "in_period", date_col >= date_literal(start_date)
    ).select(
        sum_money("if(in_period, sales, NULL)", "total_sales"),
        sum_money("if(in_period, profit, NULL)", "total_profit"),
        expr("sum(if(in_period, quantity, NULL)) AS total_quantity"),
        expr("count(DISTINCT if(in_period, order_id, NULL)) AS order_count"),
        sum_money("if(in_period, NULL, sales)", "prior_period_sales"),
    )
    return _with_growth(totals_df)


def period_kpis_for_requests(star: Star, requests_df: DataFrame) -> DataFrame:
    """Compute :func:`period_kpis` for a batch of ``(request_id, start_date, end_date)`` rows.

    The cost of processing the fact table does not grow with the request count or overlap.
    """
    prior_start_expr = "date_sub(start_date, datediff(end_date, start_date) + 1)"
    periods_df = requests_df.selectExpr(
        "request_id",
        f"""stack(2, false, start_date, end_date, true, {prior_start_expr}, date_sub(start_date, 1))
            AS (is_prior, first_day, last_day)""",
    )
    totals_df = totals_by_period(
        star.lines("full_date"),
        "full_date",
        clip_periods(periods_df, star[DIM_DATE], "full_date"),
        sums={**MONEY_SUMS, "total_quantity": "quantity"},
        distinct={"order_count": "order_id"},
    )
    metric_cols = (*MONEY_SUMS, "total_quantity", "order_count")
    pivoted_df = totals_df.groupBy("request_id").agg(
        *(
            expr(f"max({name}) FILTER (WHERE NOT is_prior) AS {name}")
            for name in metric_cols
        ),
        expr("max(total_sales) FILTER (WHERE is_prior) AS prior_period_sales"),
    )
    return _with_growth(pivoted_df)


def rolling_kpis(star: Star, days: int = 30) -> DataFrame:
    """Return trailing ``days``-day sales, profit, order and customer counts per trading day."""
    windows_df = star[DIM_DATE].selectExpr(
        f"date_sub(full_date, {days - 1}) AS first_day", "full_date AS last_day"
    )
    distinct_counts = {"order_count": "order_id", "customer_count": "customer_key"}
    totals_df = totals_by_period(
        star.lines("full_date"),
        "full_date",
        windows_df.distinct(),
        MONEY_SUMS,
        distinct_counts,
        days,
    )
    return totals_df.selectExpr("last_day AS full_date", *MONEY_SUMS, *distinct_counts)


def _with_growth(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn(
        "sales_growth_pct", growth_pct("total_sales", "prior_period_sales")
    )
