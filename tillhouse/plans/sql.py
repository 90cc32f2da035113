"""DuckDB reference queries for the end-to-end jobs. The tests compare each job with its query."""

from __future__ import annotations

from tillhouse.analytics import sql as reports
from tillhouse.functions.sql import ALL_FIELDS, COMPLETE, LOADABLE, TYPED_FIELDS
from tillhouse.layers import sql as layers
from tillhouse.layers.sql import LOCATION_COLUMNS, STAGED_RECORDS, silver_sql
from tillhouse.plans.reports import REPORTS


def row_counts_after_append_sql(staged_sql: str) -> str:
    """Build SQL for the bronze, silver and gold row counts after appending staged records."""
    return f"""
        WITH history AS (
            SELECT row_number() OVER (ORDER BY file_name NULLS FIRST, position) AS bronze_id,
                {ALL_FIELDS}
            FROM (
                SELECT NULL AS file_name, bronze_id AS position, {ALL_FIELDS} FROM bronze_sales
                UNION ALL SELECT file_name, line_no, {ALL_FIELDS} FROM {staged_sql})),
        silver AS {silver_sql("history")},
        valid AS (FROM silver WHERE NOT has_invalid_value)
        SELECT 'bronze' AS table_name, count(*) AS row_count FROM history
        UNION ALL SELECT 'silver', count(*) FROM silver
        UNION ALL FROM (UNPIVOT (
            SELECT count(DISTINCT customer_id) AS dim_customer,
                count(DISTINCT product_id) AS dim_product,
                count(DISTINCT [{LOCATION_COLUMNS}]) FILTER (country IS NOT NULL) AS dim_location,
                count(DISTINCT ship_mode) AS dim_ship_mode,
                count(DISTINCT order_date) AS dim_date,
                count(DISTINCT row_id) FILTER ({COMPLETE}) AS fact_sales
            FROM valid) ON COLUMNS(*))"""


NEW_STAGED_RECORDS = f"(FROM {STAGED_RECORDS} ANTI JOIN bronze_sales USING (row_id))"

WAREHOUSE_FULL_BUILD = f"""
    SELECT 'staging' AS table_name, count(*) AS row_count FROM {STAGED_RECORDS}
    UNION ALL ({row_counts_after_append_sql(NEW_STAGED_RECORDS)})"""

ANALYTICS_REPORT_RUN = "\nUNION ALL ".join(
    f"""SELECT {number} AS report_no, '{name}' AS report_name, count(*) AS row_count
    FROM ({getattr(reports, name.upper())})"""
    for number, name in enumerate(REPORTS, start=1)
)

STAR_FLAT_EXPORT = f"""
    SELECT row_id, order_id, full_date, year_number, month_number, ship_mode, customer_id,
        customer_name, segment, {LOCATION_COLUMNS}, product_id, category, sub_category, product_name,
        sales, quantity, discount, profit
    FROM fact_sales NATURAL LEFT JOIN dim_date NATURAL LEFT JOIN dim_ship_mode
    NATURAL LEFT JOIN dim_customer NATURAL LEFT JOIN dim_location NATURAL LEFT JOIN dim_product"""

RAW_TO_MONTHLY_KPI = f"""
    SELECT year(order_date)::INT AS year_number, month(order_date)::INT AS month_number,
        {reports.KPIS}
    FROM (
        FROM {silver_sql("bronze_sales")} WHERE {LOADABLE}
        QUALIFY bronze_id = max(bronze_id) OVER (PARTITION BY row_id))
    GROUP BY ALL"""

MONTHLY_KPI_RESTATEMENT = f"""
    WITH versions AS (
        SELECT full_date, order_id, sales, profit, true AS is_old,
            row_id NOT IN (SELECT row_id FROM order_lines) AS is_new
        FROM {reports.DATED}
        UNION ALL
        SELECT order_date, order_id, sales, profit, false, true FROM order_lines WHERE {LOADABLE})
    SELECT year(full_date)::INT AS year_number, month(full_date)::INT AS month_number,
        count(DISTINCT order_id) FILTER (is_old) AS old_order_count,
        count(DISTINCT order_id) FILTER (is_new) AS new_order_count,
        sum(sales) FILTER (is_old) AS old_total_sales,
        sum(sales) FILTER (is_new) AS new_total_sales,
        sum(profit) FILTER (is_old) AS old_total_profit,
        sum(profit) FILTER (is_new) AS new_total_profit
    FROM versions GROUP BY year_number, month_number HAVING bool_or(is_old <> is_new)"""

MONTHLY_KPI_REVISIONS = f"""
    WITH typed AS (
        SELECT bronze_id, load_timestamp::DATE AS loaded, row_id AS written_id, {TYPED_FIELDS}
        FROM bronze_sales),
    days AS (SELECT DISTINCT loaded AS load_date FROM typed),
    latest AS (
        SELECT load_date, max(bronze_id) AS bronze_id
        FROM typed JOIN days ON loaded <= load_date GROUP BY load_date, written_id),
    standing AS (
        SELECT year(order_date)::INT AS year_number, month(order_date)::INT AS month_number,
            load_date, count(*) AS lines, {reports.ORDERS}, {reports.MONEY}
        FROM (
            FROM latest JOIN typed USING (bronze_id) WHERE row_id IS NOT NULL AND {LOADABLE}
            QUALIFY bronze_id = max(bronze_id) OVER (PARTITION BY load_date, row_id))
        GROUP BY ALL),
    changed AS (
        SELECT *, [coalesce(lines, 0), order_count, total_sales, total_profit] AS figures
        FROM (SELECT DISTINCT year_number, month_number, days.load_date FROM standing, days)
        NATURAL LEFT JOIN standing
        QUALIFY figures IS DISTINCT FROM lag(figures, 1, [0, NULL, NULL, NULL]) OVER (
            PARTITION BY year_number, month_number ORDER BY load_date))
    SELECT year_number, month_number, load_date,
        (row_number() OVER (PARTITION BY year_number, month_number ORDER BY load_date))::INT
            AS revision_no,
        coalesce(lines, 0) AS line_count, coalesce(order_count, 0) AS order_count, total_sales,
        total_profit
    FROM changed"""

# Expected output of the compaction job, excluding the file counts.
CONSOLIDATED_MONTHS = """
    SELECT 'bronze' AS table_name, date_trunc('month', load_timestamp)::DATE AS month_start,
        count(*) AS row_count, min(bronze_id) AS min_id, max(bronze_id) AS max_id,
        NULL::DECIMAL(38, 4) AS total_sales
    FROM bronze_sales GROUP BY month_start
    UNION ALL
    SELECT 'fact_sales', date_trunc('month', full_date)::DATE AS month_start, count(*), min(row_id),
        max(row_id), sum(sales)
    FROM fact_sales LEFT JOIN dim_date USING (date_key) GROUP BY month_start"""


def _append_new_rows_sql(table: str, key: str, source_sql: str) -> str:
    return (
        f"(FROM {table} UNION ALL FROM ({source_sql}) ANTI JOIN {table} USING ({key}))"
    )


def _top_products_sql(name: str, condition: str) -> str:
    return f"""
        SELECT stage, '{name}', row_number() OVER (
            PARTITION BY stage ORDER BY sum(profit) DESC NULLS LAST, product_name NULLS FIRST,
                category NULLS FIRST, sub_category NULLS FIRST) AS place,
            product_name, NULL, sum(sales), sum(profit), NULL
        FROM lines JOIN products USING (product_id) WHERE {condition}
        GROUP BY stage, product_name, category, sub_category QUALIFY place <= 5"""


LASTING_SQL_REPORTS = f"""
    WITH stages AS (SELECT unnest(['before', 'after']) AS stage),
    lines AS (
        SELECT 'before' AS stage, order_id, customer_id, product_id, date_key, sales, profit
        FROM fact_sales NATURAL LEFT JOIN dim_customer NATURAL LEFT JOIN dim_product
        UNION ALL
        SELECT 'after', order_id, customer_id, product_id, date_key, sales, profit
        FROM ({layers.FACT_INCREMENTAL_MERGE})),
    customers AS {_append_new_rows_sql("dim_customer", "customer_id", layers.DIM_CUSTOMER_BUILD)},
    products AS {_append_new_rows_sql("dim_product", "product_id", layers.DIM_PRODUCT_BUILD)},
    dated AS (
        SELECT *, year(full_date) = 2016 AS in_period
        FROM lines JOIN {_append_new_rows_sql("dim_date", "date_key", layers.DIM_DATE_BUILD)} USING (date_key)
        WHERE stage = 'after' OR date_key IN (SELECT date_key FROM dim_date))
    SELECT stage, 'monthly' AS call_name, year_number::BIGINT * 100 + month_number AS item_no,
        month_name AS item_name, {reports.ORDERS}, {reports.MONEY},
        NULL::DECIMAL(38, 4) AS prior_period_sales
    FROM dated GROUP BY stage, item_no, item_name
    UNION ALL
    SELECT stage, 'customers', NULL, customer_name, {reports.ORDERS}, {reports.MONEY}, NULL
    FROM lines JOIN customers USING (customer_id) GROUP BY stage, customer_id, customer_name
    UNION ALL
    SELECT stage, 'period', NULL, NULL, count(DISTINCT order_id) FILTER (in_period),
        sum(sales) FILTER (in_period), sum(profit) FILTER (in_period),
        sum(sales) FILTER (full_date BETWEEN '2014-12-31' AND '2015-12-31')
    FROM stages LEFT JOIN dated USING (stage) GROUP BY stage
    UNION ALL SELECT stage, 'null_period', NULL, NULL, 0, NULL, NULL, NULL FROM stages
    UNION ALL {_top_products_sql("top_all", "true")}
    UNION ALL {_top_products_sql("top_technology", "category = 'Technology'")}"""
