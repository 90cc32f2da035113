"""Expose the warehouse to SQL users: one schema per layer, KPI views and parameterized reports.

The objects are registered in the session's catalog, so sessions sharing a metastore see them too.
A catalog stores SQL text, so the KPI views and the two reports are defined again here in SQL;
the tests verify that they match their DataFrame implementations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.silver import HAS_ROW_ID, SILVER
from tillhouse.schemas import DIM_DATE, MONEY_TOTAL, STAR_TABLES
from tillhouse.sources.warehouse import Warehouse

_SALES = f"CAST(sum(sales) AS {MONEY_TOTAL}) AS total_sales"
_PROFIT = f"CAST(sum(profit) AS {MONEY_TOTAL}) AS total_profit"
_MARGIN = "try_divide(double(sum(profit)), double(sum(sales))) AS profit_margin"
_PRIOR_START = "date_sub(start_date, datediff(end_date, start_date) + 1)"
_DATE_KEY = "year({0}) * 10000L + month({0}) * 100 + day({0})"
# When all date keys are YYYYMMDD, this lets the fact scan skip files without changing results.
_KEY_RANGE = f"date_key BETWEEN {_DATE_KEY.format(_PRIOR_START)} AND {_DATE_KEY.format('end_date')}"
# Rank products within hash buckets first, so the global sort only sees each bucket's top N.
_NUM_BUCKETS = 256
_ORDER_BY_PROFIT = "ORDER BY total_profit DESC, product_name, category, sub_category"

MONTHLY_VIEW = f"""
    CREATE OR REPLACE VIEW {{gold}}.monthly_sales_kpi AS
    SELECT year_number, month_number, month_name, count(DISTINCT order_id) AS order_count,
        {_SALES}, {_PROFIT}, sum(quantity) AS total_quantity,
        try_divide(double(sum(discount)), count(discount)) AS avg_discount, {_MARGIN}
    FROM {{gold}}.fact_sales JOIN {{gold}}.dim_date USING (date_key)
    GROUP BY year_number, month_number, month_name
"""

CUSTOMER_VIEW = f"""
    CREATE OR REPLACE VIEW {{gold}}.customer_profitability AS
    SELECT * EXCEPT (customer_id)
    FROM {{gold}}.dim_customer JOIN (
        SELECT customer_key, count(DISTINCT order_id) AS order_count, {_SALES}, {_PROFIT}, {_MARGIN}
        FROM {{gold}}.fact_sales GROUP BY customer_key
    ) USING (customer_key)
"""

PERIOD_FUNCTION = f"""
    CREATE OR REPLACE FUNCTION {{gold}}.sales_kpis_by_period(start_date DATE, end_date DATE)
    RETURNS TABLE RETURN
    SELECT *, try_divide(double((total_sales - prior_period_sales) * 100), prior_period_sales)
        AS sales_growth_pct
    FROM (
        SELECT CAST(sum(if(in_period, sales, NULL)) AS {MONEY_TOTAL}) AS total_sales,
            CAST(sum(if(in_period, profit, NULL)) AS {MONEY_TOTAL}) AS total_profit,
            sum(if(in_period, quantity, NULL)) AS total_quantity,
            count(DISTINCT if(in_period, order_id, NULL)) AS order_count,
            CAST(sum(if(in_period, NULL, sales)) AS {MONEY_TOTAL}) AS prior_period_sales
        FROM {{gold}}.fact_sales JOIN (
            SELECT date_key, full_date >= start_date AS in_period
            FROM {{gold}}.dim_date WHERE full_date BETWEEN {_PRIOR_START} AND end_date
        ) USING (date_key)
        WHERE {{key_range}}
    )
"""

TOP_PRODUCTS_FUNCTION = f"""
    CREATE OR REPLACE FUNCTION {{gold}}.top_products_by_profit(
        top_n INT, in_category STRING DEFAULT NULL
    )
    RETURNS TABLE RETURN
    SELECT * FROM (
        SELECT row_number() OVER ({_ORDER_BY_PROFIT}) AS profit_rank, * EXCEPT (rank_in_lot)
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY pmod(hash(product_name, category, sub_category), {_NUM_BUCKETS}) {_ORDER_BY_PROFIT}
            ) AS rank_in_lot
            FROM (
                SELECT product_name, category, sub_category, {_PROFIT}, {_SALES}
                FROM {{gold}}.dim_product JOIN (
                    SELECT product_key, sum(sales) AS sales, sum(profit) AS profit
                    FROM {{gold}}.fact_sales GROUP BY product_key
                ) USING (product_key)
                WHERE in_category IS NULL OR category = in_category
                GROUP BY product_name, category, sub_category
            )
        )
        WHERE rank_in_lot <= top_n
    )
    WHERE profit_rank <= top_n
"""


def register_warehouse(warehouse: Warehouse, schema_prefix: str = "") -> None:
    """Register every table as ``<schema_prefix><layer>.<table>``, along with the SQL reports.

    This only needs to run once: every later build, merge or micro-batch refreshes the views.
    """
    with warehouse.update():
        warehouse.create(*STAR_TABLES)
        silver_query = (
            f"SELECT * EXCEPT (source_row_id) FROM ({{rows}}) WHERE {HAS_ROW_ID}"
        )
        warehouse.show_in_catalog(schema_prefix, {SILVER.path: silver_query})
    # Generated date keys are YYYYMMDD. Other keys only come from importing into an empty star schema.
    key_check = f"bool_and(date_key = {_DATE_KEY.format('full_date')})"
    key_range = (
        _KEY_RANGE
        if warehouse.read(DIM_DATE).selectExpr(key_check).first()[0]
        else "true"
    )
    for statement in (
        MONTHLY_VIEW,
        CUSTOMER_VIEW,
        PERIOD_FUNCTION,
        TOP_PRODUCTS_FUNCTION,
    ):
        warehouse.spark.sql(
            statement.format(gold=f"{schema_prefix}gold", key_range=key_range)
        )


def create_analyst_session(
    spark: SparkSession, schema_prefix: str = ""
) -> SparkSession:
    """Create a session with gold as its current schema, so Spark can resolve the table functions."""
    session = spark.newSession()
    session.catalog.setCurrentDatabase(f"{schema_prefix}gold")
    return session


def query_standard_reports(session: SparkSession) -> DataFrame:
    """Union both views and four typical report calls into one schema, labeled by ``call_name``."""
    period_sql = (
        "NULL, NULL, order_count, {money}, prior_period_sales FROM sales_kpis_by_period"
    )
    top_products_sql = (
        "profit_rank, product_name, NULL, {money}, NULL FROM top_products_by_profit"
    )
    queries = {
        "monthly": """year_number * 100L + month_number, month_name, order_count, {money}, NULL
            FROM monthly_sales_kpi""",
        "customers": "NULL, customer_name, order_count, {money}, NULL FROM customer_profitability",
        "period": f"{period_sql}(DATE '2016-01-01', DATE '2016-12-31')",
        "null_period": f"{period_sql}(NULL, DATE '2016-12-31')",
        "top_all": f"{top_products_sql}(5)",
        "top_technology": f"{top_products_sql}(5, 'Technology')",
    }
    money_columns = ("total_sales", "total_profit")
    statement = " UNION ALL ".join(
        f"SELECT '{name}', {query}" for name, query in queries.items()
    )
    result_df = session.sql(statement.format(money=", ".join(money_columns)))
    item_columns = ("call_name", "item_no", "item_name")
    return result_df.toDF(
        *item_columns, "order_count", *money_columns, "prior_period_sales"
    )
