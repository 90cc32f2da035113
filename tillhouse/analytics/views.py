"""Temporary KPI views over any star schema. See ``plans.metastore`` for persistent views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.analytics.kpis import customer_profitability, monthly_kpis
from tillhouse.star import Star

MONTHLY_VIEW = "monthly_sales_kpi"
CUSTOMER_VIEW = "customer_profitability"
KPI_VIEWS = {MONTHLY_VIEW: monthly_kpis, CUSTOMER_VIEW: customer_profitability}


def publish_view(star: Star, name: str) -> DataFrame:
    """Create or replace a temporary view from :data:`KPI_VIEWS` and return it as a DataFrame."""
    df = KPI_VIEWS[name](star)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_kpi_views(star: Star) -> dict[str, DataFrame]:
    """Create or replace all KPI views and return their DataFrames keyed by view name."""
    return {name: publish_view(star, name) for name in KPI_VIEWS}
