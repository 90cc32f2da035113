"""Sales and profit trends by year, quarter and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.measures import growth_pct, total_profit, total_sales
from tillhouse.schemas import DIM_DATE
from tillhouse.star import Star


def yearly_growth(star: Star) -> DataFrame:
    """Compute annual totals and sales growth over the most recent prior year with order lines."""
    return (
        star.by(DIM_DATE)
        .groupBy("year_number")
        .agg(total_sales(), total_profit())
        .withColumn(
            "prior_year_sales", expr("lag(total_sales) OVER (ORDER BY year_number)")
        )
        .withColumn("sales_growth_pct", growth_pct("total_sales", "prior_year_sales"))
        .orderBy("year_number")
    )


def quarterly_totals(star: Star) -> DataFrame:
    """Aggregate sales and profit for each quarter with order lines, in chronological order."""
    keys = ("year_number", "quarter_number")
    return (
        star.by(DIM_DATE)
        .groupBy(*keys)
        .agg(total_sales(), total_profit())
        .orderBy(*keys)
    )


def month_by_month(monthly_kpis: DataFrame) -> DataFrame:
    """Sort the monthly KPI rows in chronological order."""
    return monthly_kpis.orderBy("year_number", "month_number", "month_name")
