"""KPI and report jobs that run on a directory of tables with default parameters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.analytics import (
    customers,
    discounts,
    estimates,
    kpis,
    products,
    profitability,
    shipping,
    states,
    trends,
)
from tillhouse.analytics.views import CUSTOMER_VIEW, MONTHLY_VIEW, publish_view
from tillhouse.operators.sets import union_all
from tillhouse.schemas import KPI_REQUESTS, ORDER_LINES
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star


def monthly_sales_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly KPI view and return its rows in chronological order."""
    return trends.month_by_month(
        publish_view(Star.in_folder(spark, data_dir), MONTHLY_VIEW)
    )


def customer_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer profitability view and return its rows."""
    return publish_view(Star.in_folder(spark, data_dir), CUSTOMER_VIEW)


def sales_kpis_by_period(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2016, 1, 1),
    end_date: date = date(2016, 12, 31),
) -> DataFrame:
    """Compute KPIs for a period and its sales growth over the prior period of equal length."""
    return kpis.period_kpis(Star.in_folder(spark, data_dir), start_date, end_date)


def period_kpis_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period KPIs for each row of the KPI requests table."""
    requests = read_table(spark, data_dir, KPI_REQUESTS)
    return kpis.period_kpis_for_requests(Star.in_folder(spark, data_dir), requests)


def rolling_sales_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day KPIs for each trading day."""
    return kpis.rolling_kpis(Star.in_folder(spark, data_dir))


def yearly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual sales, profit and year-over-year sales growth."""
    return trends.yearly_growth(Star.in_folder(spark, data_dir))


def quarterly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by quarter."""
    return trends.quarterly_totals(Star.in_folder(spark, data_dir))


def category_profit_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each category as loss-making, low-margin or healthy."""
    return profitability.category_health(Star.in_folder(spark, data_dir))


def weakest_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five least profitable sub-categories."""
    return profitability.weakest_sub_categories(Star.in_folder(spark, data_dir))


def categories_above_average_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with above-average total profit."""
    return profitability.categories_above_average(Star.in_folder(spark, data_dir))


def profit_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals at every level of the product and location hierarchies."""
    return profitability.drilldown(Star.in_folder(spark, data_dir))


def yearly_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-over-year profit changes into volume and margin effects."""
    return profitability.profit_bridge(Star.in_folder(spark, data_dir))


def top_products_by_profit(
    spark: SparkSession, data_dir: str, n: int = 5, category: str | None = "Technology"
) -> DataFrame:
    """Return the top ``n`` products by profit, overall and within ``category`` if given."""
    star = Star.in_folder(spark, data_dir)
    scopes = (
        [("all", None)] if category is None else [("all", None), (category, category)]
    )
    return union_all(
        products.top_by_profit(star, n, category_filter).select(
            lit(scope).alias("scope"), "*"
        )
        for scope, category_filter in scopes
    )


def top_products_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable products for each row of the KPI requests table."""
    requests = read_table(spark, data_dir, KPI_REQUESTS)
    return products.top_by_profit_for_requests(
        Star.in_folder(spark, data_dir), requests
    )


def products_above_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names whose total sales exceed the per-product average."""
    return products.above_average_sales(Star.in_folder(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by sales in each category."""
    return products.best_sellers_per_category(Star.in_folder(spark, data_dir))


def best_margin_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the highest profit margin in each category."""
    return products.best_margin_per_category(Star.in_folder(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders."""
    return products.frequent_product_pairs(Star.in_folder(spark, data_dir))


def high_sales_low_profit_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return states with high sales and low profit."""
    return states.high_sales_low_profit(Star.in_folder(spark, data_dir))


def state_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by sales and compute the gap to the next-highest state."""
    return states.sales_gaps(Star.in_folder(spark, data_dir))


def top_states_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top two states' share of total sales."""
    return states.top_states_share(Star.in_folder(spark, data_dir))


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by discount band."""
    return discounts.profit_by_band(Star.in_folder(spark, data_dir))


def discount_profit_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between discount and profit."""
    return discounts.profit_correlation(Star.in_folder(spark, data_dir))


def heavy_discount_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit for order lines discounted by 50% or more."""
    return discounts.heavy_discounts(Star.in_folder(spark, data_dir))


def discount_cap_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate recoverable sales per sub-category if discounts were capped at 20%."""
    return discounts.cap_recovery(Star.in_folder(spark, data_dir))


def loss_state_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discounting in high-sales, low-profit states with all other states."""
    return discounts.audit_weak_states(Star.in_folder(spark, data_dir))


def segment_sale_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average sales per order line and total profit by customer segment."""
    return customers.segment_sale_size(Star.in_folder(spark, data_dir))


def segments_above_average_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer segments with above-average total profit."""
    return customers.segments_above_average(Star.in_folder(spark, data_dir))


def repeat_vs_one_time_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat customers with one-time customers."""
    return customers.repeat_vs_one_time(Star.in_folder(spark, data_dir))


def top_customers_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by profit."""
    return customers.top_by_profit(
        publish_view(Star.in_folder(spark, data_dir), CUSTOMER_VIEW)
    )


def top_customers_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by sales."""
    return customers.top_by_sales(Star.in_folder(spark, data_dir))


def customers_above_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with above-average total sales."""
    return customers.above_average_sales(Star.in_folder(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort."""
    return customers.cohort_retention(Star.in_folder(spark, data_dir))


def customer_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by sales and compute their cumulative share of total sales."""
    return customers.sales_concentration(Star.in_folder(spark, data_dir))


def ship_mode_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count, average discount and total profit by ship mode."""
    return shipping.mode_performance(Star.in_folder(spark, data_dir))


def shipping_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping delay statistics and profit margin by ship mode and region."""
    return shipping.delays(read_table(spark, data_dir, ORDER_LINES))


def approx_distinct_kpis(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store monthly sketches and estimate distinct orders, customers and products from them."""
    sketches = estimates.monthly_sketches(Star.in_folder(spark, data_dir))
    stored_sketches = Warehouse(spark, root).replace(
        estimates.MONTHLY_SKETCHES, sketches
    )
    return estimates.estimate_distinct_counts(stored_sketches)


def approx_sale_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of order line sales by segment and category."""
    return estimates.sale_size_quantiles(Star.in_folder(spark, data_dir))
