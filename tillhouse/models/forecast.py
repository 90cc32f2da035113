"""Year-ahead forecast of monthly sales per category, modelled as level * growth * seasonality.

Growth and seasonality are estimated from all years, the level mainly from recent ones. Sparse and
misdated months are down-weighted rather than dropped. A small category's history is mostly noise,
so its growth and seasonality are shrunk towards the pooled estimates. After the first aggregation,
the grain is one row per category and month.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    expr,
    greatest,
    lag,
    least,
    lit,
    try_divide,
    when,
)

from tillhouse.functions.dates import calendar_month
from tillhouse.functions.measures import sum_money
from tillhouse.runtime import materialize
from tillhouse.schemas import DIM_PRODUCT, MONEY_TOTAL, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star

log = logging.getLogger(__name__)

SALES_FORECAST = Table(
    "models",
    "sales_forecast",
    {
        "category": "string",
        "month_number": "int",
        "actual_sales": MONEY_TOTAL,
        "prior_year_sales": MONEY_TOTAL,
        "forecast_sales": "double",
    },
)
ERRORS_NOTE = "models.sales_forecast"

# Order line count at which category and pooled seasonality get equal weight.
CREDIBILITY_LINES = 25_000
# Weight of each year relative to the following year when estimating a category's level.
YEARLY_DECAY = 0.5
# A category counts as launched once its cumulative lines reach this fraction of a typical month's.
LAUNCH_SHARE = 0.25
# Exponent used to down-weight incomplete years and pre-launch months.
LAUNCH_STEEPNESS = 8
# If recent months deviate from the level by more than the threshold (in standard errors), the
# level is estimated from those months only.
RECENT_MONTHS = 3
LEVEL_SHIFT_THRESHOLD = 4
# Variance of one line's sales and residual variance of a quarter's, relative to the squared mean.
LINE_VARIANCE, QUARTER_VARIANCE = 10, 0.01


def monthly_sales(star: Star) -> DataFrame:
    """Aggregate ``sales`` and ``lines`` by category, year and month, omitting empty months."""
    product_sales_df = (
        star.lines("full_date")
        .withColumns(calendar_month("full_date"))
        .groupBy("product_key", "year_number", "month_number")
        .agg(F.sum("sales").alias("sales"), count("*").alias("lines"))
    )
    return (
        product_sales_df.join(star[DIM_PRODUCT], "product_key")
        .groupBy("category", "year_number", "month_number")
        .agg(sum_money("coalesce(sales, 0)", "sales"), F.sum("lines").alias("lines"))
    )


def forecast_year(monthly_df: DataFrame, year: int) -> DataFrame:
    """Return twelve months of ``forecast_sales`` per category, using only data before ``year``."""
    history_df = _with_weights(
        _with_seasonality(_with_growth(_fill_missing_months(monthly_df, year)))
    )
    forecast = greatest(_estimate_level() * col("growth") * col("season"), lit(0.0))
    forecast_df = history_df.withColumn("forecast_sales", forecast).filter("age = 0")
    return forecast_df.select("category", "month_number", "forecast_sales")


def backtest(star: Star, year: int) -> DataFrame:
    """Return the forecast for ``year`` alongside actual and prior-year sales."""
    monthly_df = materialize(monthly_sales(star))
    return (
        forecast_year(monthly_df, year)
        .unionByName(monthly_df, allowMissingColumns=True)
        .groupBy("category", "month_number")
        .agg(
            sum_money(f"if(year_number = {year}, sales, 0)", "actual_sales"),
            sum_money(f"if(year_number = {year - 1}, sales, 0)", "prior_year_sales"),
            F.max("forecast_sales").alias("forecast_sales"),
        )
        .filter("forecast_sales IS NOT NULL")
    )


def backtest_errors(backtest_df: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and the prior-year baseline."""
    return backtest_df.selectExpr(
        "sum(abs(forecast_sales - actual_sales)) AS forecast_error",
        "double(sum(abs(prior_year_sales - actual_sales))) AS prior_year_error",
    )


def publish_forecast(warehouse: Warehouse, star: Star, year: int) -> DataFrame:
    """Write and return the :func:`backtest` for ``year``, recording its errors as metadata."""
    with warehouse.update():
        backtest_df = warehouse.replace(SALES_FORECAST, backtest(star, year))
        errors = backtest_errors(backtest_df).first().asDict()
        warehouse.set_note(ERRORS_NOTE, {"year": year, **errors})
    log.info("Forecast for %d: %s", year, errors)
    return backtest_df


def _fill_missing_months(monthly_df: DataFrame, year: int) -> DataFrame:
    """Zero-fill missing months from each category's first year onwards and add ``age`` in years."""
    history_df = monthly_df.filter(f"year_number < {year}").selectExpr(
        "category",
        f"{year - 1} - year_number AS age",
        "month_number",
        "double(sales) AS sales",
        "lines",
    )
    month_spine_df = (
        history_df.groupBy("category")
        .agg(F.max("age").alias("oldest"))
        .selectExpr(
            "category",
            "explode(sequence(0, oldest)) AS age",
            "0D AS sales",
            "0L AS lines",
        )
        .selectExpr("*", "explode(sequence(1, 12)) AS month_number")
    )
    return (
        history_df.unionByName(month_spine_df)
        .groupBy("category", "age", "month_number")
        .agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"))
    )


def _with_growth(history_df: DataFrame) -> DataFrame:
    """Add each category's annual ``growth`` factor, from months with sales in consecutive years.

    The weight of each year-over-year pair is bounded by the smaller of its two line counts.
    """
    yoy_window = Window.partitionBy("category", "month_number").orderBy(desc("age"))
    sales, lines = col("sales"), col("lines")
    prev_sales = lag(sales).over(yoy_window)
    prev_lines = lag(lines).over(yoy_window)
    is_comparable = (sales > 0) & (prev_sales > 0)
    log_growth = col("step")
    weight = col("weight")

    def shrunk_mean(value: Column, *partition_cols: str) -> Column:
        """Return the weighted mean, shrunk towards zero by the fraction attributable to noise."""
        raw_mean = try_divide(
            _sum_over_partition(weight * value, *partition_cols),
            _sum_over_partition(weight, *partition_cols),
        )
        shrinkage = try_divide(
            2 * col("noise"), _sum_over_partition(weight, *partition_cols) * raw_mean**2
        )
        return coalesce(raw_mean * greatest(1 - shrinkage, lit(0)), lit(0))

    category_mean = _sum_over_partition(
        weight * log_growth, "category"
    ) / _sum_over_partition(weight, "category")
    return (
        history_df.withColumn("step", when(is_comparable, F.log(sales / prev_sales)))
        .withColumn(
            "weight", when(is_comparable, lines / (lines + prev_lines) * prev_lines)
        )
        .withColumn("noise", weight * (log_growth - category_mean) ** 2)
        .withColumn("noise", avg("noise").over(Window.partitionBy()))
        .withColumn("overall", shrunk_mean(log_growth))
        .withColumn(
            "growth",
            exp(col("overall") + shrunk_mean(log_growth - col("overall"), "category")),
        )
    )


def _with_seasonality(history_df: DataFrame) -> DataFrame:
    """Add each month's share of annual category sales, heavily down-weighting incomplete years."""
    active_months = _sum_over_partition(
        (col("lines") > 0).cast("int"), "category", "age"
    )
    weighted_sales = col("evidence")
    pooled_share = try_divide(
        _sum_over_partition(weighted_sales, "month_number"),
        _sum_over_partition(weighted_sales),
    )
    prior_share = coalesce(pooled_share, lit(1 / 12))
    category_share = try_divide(
        _sum_over_partition(weighted_sales, "category", "month_number"),
        _sum_over_partition(weighted_sales, "category"),
    )
    weighted_lines = _sum_over_partition(col("lines") * col("fullness"), "category")
    credibility = weighted_lines / (weighted_lines + CREDIBILITY_LINES)
    return (
        history_df.withColumn(
            "fullness", (greatest(active_months - 1, lit(0)) / 11) ** LAUNCH_STEEPNESS
        )
        .withColumn("evidence", col("sales") * col("fullness"))
        .withColumn(
            "season",
            credibility * coalesce(category_share, prior_share)
            + (1 - credibility) * prior_share,
        )
    )


def _with_weights(history_df: DataFrame) -> DataFrame:
    """Add each month's ``weight`` in the level estimate and its growth-adjusted ``exposure``.

    Weights decay with age and are near 0 before launch, while a category has very few order lines.
    """
    cumulative_window = Window.partitionBy("category").orderBy(
        desc("age"), "month_number"
    )
    typical_lines = _sum_over_partition(
        col("lines") ** 2, "category"
    ) / _sum_over_partition("lines", "category")
    launch_progress = least(
        F.sum("lines").over(cumulative_window) / (LAUNCH_SHARE * typical_lines), lit(1)
    )
    launch_weight = launch_progress**LAUNCH_STEEPNESS
    return history_df.withColumns(
        {
            "weight": launch_weight
            * F.pow(YEARLY_DECAY * least("growth", lit(1)), "age"),
            "exposure": launch_weight
            * F.pow(YEARLY_DECAY / greatest("growth", lit(1)), "age"),
        }
    )


def _estimate_level() -> Column:
    """Estimate a category's latest annual sales level, from recent months after a level shift."""

    def sum_by_category(value: Column) -> Column:
        return _sum_over_partition(value, "category")

    sales = col("sales")
    season = col("season")
    weight = col("weight")
    effective_years = sum_by_category(col("exposure") * season)
    level, annual_lines = (
        try_divide(sum_by_category(weight * value), effective_years)
        for value in (sales, col("lines"))
    )
    is_recent = expr(f"age = 0 AND month_number > {12 - RECENT_MONTHS}")
    recent_share = sum_by_category(when(is_recent, season))
    recent_level = try_divide(sum_by_category(when(is_recent, sales)), recent_share)
    variance = (
        try_divide(lit(LINE_VARIANCE), annual_lines * recent_share) + QUARTER_VARIANCE
    )
    is_level_shift = (
        recent_level - level
    ) ** 2 > LEVEL_SHIFT_THRESHOLD**2 * variance * greatest(level, recent_level) ** 2
    return when(is_level_shift, recent_level).otherwise(level)


def _sum_over_partition(value: Column | str, *partition_cols: str) -> Column:
    """Sum ``value`` over a window partitioned by ``partition_cols``."""
    return F.sum(value).over(Window.partitionBy(*partition_cols))
