"""Tests that catalog views and table functions match their DataFrame API equivalents."""

from __future__ import annotations

from datetime import date

import pytest

from tests.builders import create_df, values
from tillhouse.analytics import kpis, products
from tillhouse.analytics.views import KPI_VIEWS
from tillhouse.layers import gold
from tillhouse.plans.metastore import create_analyst_session, register_warehouse
from tillhouse.schemas import DIM_DATE, FACT_SALES, ORDER_LINES
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star


@pytest.fixture(scope="module")
def registered(spark, odd_tables, tmp_path_factory) -> Warehouse:
    """Register an empty warehouse, then load and merge data without registering it again."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("registered")))
    register_warehouse(warehouse, "shop_")
    gold.import_star(warehouse, Star.in_folder(spark, odd_tables))
    gold.merge_into_star(warehouse, read_table(spark, odd_tables, ORDER_LINES))
    return warehouse


@pytest.fixture
def analyst(spark, registered):
    """Return a separate session that accesses the warehouse only through the catalog."""
    session = spark.newSession()
    session.sql("USE shop_gold")
    return session


def assert_rows_equal(actual, expected):
    assert actual.dtypes == expected.dtypes
    assert values(actual) == values(expected)


def test_catalog_tables_match_warehouse_tables(analyst, registered):
    for table in registered.tables():
        assert_rows_equal(
            analyst.table(f"shop_{table.layer}.{table.name}"), registered.read(table)
        )


@pytest.mark.parametrize("view", KPI_VIEWS)
def test_kpi_views_match_dataframe_api(analyst, registered, view):
    assert_rows_equal(
        analyst.table(view), KPI_VIEWS[view](Star.in_warehouse(registered))
    )


@pytest.mark.parametrize("end_date", [date(2016, 12, 31), date(2015, 12, 31), None])
def test_period_function_matches_dataframe_api(analyst, registered, end_date):
    arguments = (
        f"end_date => try_cast('{end_date}' AS DATE), start_date => DATE '2016-01-01'"
    )
    assert_rows_equal(
        analyst.sql(f"SELECT * FROM sales_kpis_by_period({arguments})"),
        kpis.period_kpis(Star.in_warehouse(registered), date(2016, 1, 1), end_date),
    )


@pytest.mark.parametrize(
    ("arguments", "n", "category"),
    [
        ("top_n => 5", 5, None),
        ("1001", 1001, None),
        ("2, in_category => 'Technology'", 2, "Technology"),
    ],
)
def test_top_products_function_matches_dataframe_api(
    analyst, registered, arguments, n, category
):
    assert_rows_equal(
        analyst.sql(f"SELECT * FROM top_products_by_profit({arguments})"),
        products.top_by_profit(Star.in_warehouse(registered), n, category),
    )


def test_period_function_filters_on_date_not_date_key(spark, warehouse):
    warehouse.replace(DIM_DATE, create_df(spark, DIM_DATE, [(7, "2016-03-07")]))
    warehouse.replace(
        FACT_SALES, create_df(spark, FACT_SALES, [{"date_key": 7, "sales": 5}])
    )
    register_warehouse(warehouse, "keyed_")
    query = "SELECT total_sales FROM sales_kpis_by_period(DATE '2016-03-01', DATE '2016-03-31')"
    assert values(create_analyst_session(spark, "keyed_").sql(query)) == [(5,)]
