"""Run the standard business reports and write each result to its own dataset."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    customers,
    discounts,
    products,
    profitability,
    shipping,
    states,
    trends,
)
from tillhouse.analytics.views import CUSTOMER_VIEW, MONTHLY_VIEW, publish_kpi_views
from tillhouse.operators.sets import union_all
from tillhouse.runtime import run_concurrently
from tillhouse.star import Star

Report = Callable[[Star], DataFrame]


def _make_view_report(view: str, report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda star: report(star.fact.sparkSession.table(view))


REPORTS: dict[str, Report] = {
    "category_profit_health": profitability.category_health,
    "weakest_sub_categories": profitability.weakest_sub_categories,
    "segment_sale_size": customers.segment_sale_size,
    "high_sales_low_profit_states": states.high_sales_low_profit,
    "products_above_average_sales": products.above_average_sales,
    "categories_above_average_profit": profitability.categories_above_average,
    "top_products_per_category": products.best_sellers_per_category,
    "best_margin_product_per_category": products.best_margin_per_category,
    "discount_band_profit": discounts.profit_by_band,
    "segments_above_average_profit": customers.segments_above_average,
    "repeat_vs_one_time_customers": customers.repeat_vs_one_time,
    "top_customers_by_profit": _make_view_report(
        CUSTOMER_VIEW, customers.top_by_profit
    ),
    "customers_above_average_sales": customers.above_average_sales,
    "ship_mode_performance": shipping.mode_performance,
    "monthly_sales_kpi": _make_view_report(MONTHLY_VIEW, trends.month_by_month),
    "yearly_sales_growth": trends.yearly_growth,
    "state_sales_gaps": states.sales_gaps,
    "quarterly_sales_trend": trends.quarterly_totals,
}


def run_reports(star: Star, output_folder: str) -> DataFrame:
    """Write every report as Parquet to ``<output_folder>/<name>`` and return their row counts.

    Most reports share a few pre-aggregations of the fact table, so those are computed once.
    """
    spark = star.fact.sparkSession
    low_cardinality_columns = ["location_key", "date_key", "ship_mode_key", "discount"]
    prepared_star = star.with_stored_subtotals(
        ["customer_key"], ["product_key"], low_cardinality_columns
    )
    publish_kpi_views(prepared_star)
    write_tasks = [
        partial(_write_report, prepared_star, number, name, output_folder)
        for number, name in enumerate(REPORTS, start=1)
    ]
    return union_all(run_concurrently(spark, *write_tasks))


def _write_report(star: Star, number: int, name: str, output_folder: str) -> DataFrame:
    report_df = REPORTS[name](star)
    path = f"{output_folder}/{name}"
    report_df.write.mode("overwrite").parquet(path)
    stored_df = report_df.sparkSession.read.schema(report_df.schema).parquet(path)
    return stored_df.selectExpr(
        f"{number} AS report_no", f"'{name}' AS report_name", "count(*) AS row_count"
    )
