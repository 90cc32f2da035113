"""DuckDB reference queries for the layer jobs. Tests compare each job's output with its query."""

from __future__ import annotations

from tillhouse.functions.sql import (
    ALL_FIELDS,
    INVALID,
    LOADABLE,
    NEWEST_FIRST,
    PARSED_LINES,
    TYPED_FIELDS,
    VALID_LINES,
)

LOCATION_COLUMNS = "country, city, state, postal_code, region"
_DATE_KEY = "strftime(order_date, '%Y%m%d')::BIGINT"
_MEASURES = "sales, quantity, discount, profit"

STAGED_RECORDS = f"""(
    SELECT * FROM {PARSED_LINES} QUALIFY bool_and(well_formed) OVER (PARTITION BY file_name))"""


def latest_rows_sql(bronze_table: str) -> str:
    return f"""(
        SELECT * FROM {bronze_table} WHERE trim(row_id, ' ') <> ''
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY bronze_id DESC) = 1)"""


def silver_sql(bronze_table: str) -> str:
    return f"""(
        SELECT *, {INVALID} AS has_invalid_value,
            coalesce(product_name <> canonical_product_name, false) AS has_name_mismatch
        FROM (
            SELECT *, CASE WHEN product_id IS NOT NULL THEN first_value(product_name) OVER (
                PARTITION BY product_id ORDER BY {NEWEST_FIRST}, bronze_id DESC
            ) END AS canonical_product_name
            FROM (SELECT bronze_id, row_id AS written_id, {TYPED_FIELDS} FROM {latest_rows_sql(bronze_table)}))
        WHERE row_id IS NOT NULL)"""


def _latest_per_key_sql(key_col: str, relation: str) -> str:
    return f"""(
        SELECT * FROM {relation} WHERE {key_col} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key_col} ORDER BY {NEWEST_FIRST}) = 1)"""


STAGING_CSV_LOAD = f"SELECT file_name, {ALL_FIELDS} FROM {STAGED_RECORDS}"

STAGING_CLEAN_TYPED = f"SELECT staged_id, {TYPED_FIELDS} FROM staging_sales"

# Staged rows, flagged by whether they are appended to bronze when the loads are replayed in order.
FLAGGED_LOADS = """(
    SELECT *, row_id IS NULL OR (
        NOT EXISTS (FROM bronze_sales AS known WHERE known.row_id = staged.row_id)
        AND load_no = min(load_no) OVER (PARTITION BY row_id)) AS admitted
    FROM staging_sales AS staged)"""

BRONZE_LOAD_REPLAY = f"""
    SELECT load_no, count(*) AS staged_rows,
        count(*) FILTER (admitted) AS appended_rows,
        count(*) FILTER (NOT admitted) AS skipped_rows,
        count(DISTINCT row_id) FILTER (admitted) AS new_row_ids,
        ((SELECT count(*) FROM bronze_sales)
            + sum(count(*) FILTER (admitted)) OVER (ORDER BY load_no))::BIGINT AS bronze_rows
    FROM {FLAGGED_LOADS} GROUP BY load_no"""

BRONZE_LATEST_ROWS = f"""
    SELECT * FROM {latest_rows_sql("bronze_sales")}
    JOIN (SELECT row_id, count(*) AS version_count FROM bronze_sales GROUP BY ALL) USING (row_id)"""

LATEST_LOAD_UPSERT = f"""
    WITH stored AS (SELECT {ALL_FIELDS} FROM {latest_rows_sql("bronze_sales")}),
    sent AS (
        SELECT {ALL_FIELDS} FROM staging_sales WHERE trim(row_id, ' ') <> ''
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY load_no DESC, staged_id DESC) = 1)
    SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN sent USING (row_id)
    UNION ALL SELECT *, 'inserted' FROM sent ANTI JOIN stored USING (row_id)
    UNION ALL SELECT *, 'unchanged' FROM (FROM sent INTERSECT FROM stored)
    UNION ALL SELECT *, 'updated' FROM (FROM sent EXCEPT FROM stored)
        SEMI JOIN stored USING (row_id)"""

SILVER_FULL_REFRESH = f"""
    SELECT bronze_id, row_id, order_id, order_date, ship_date, ship_mode, customer_id,
        customer_name, segment, {LOCATION_COLUMNS}, product_id, category, sub_category, product_name,
        canonical_product_name, {_MEASURES}, has_invalid_value, has_name_mismatch
    FROM {silver_sql("bronze_sales")}"""

SILVER_INCREMENTAL_MERGE = f"""
    WITH earlier_loads AS (FROM bronze_sales WHERE load_timestamp < TIMESTAMP '2016-10-01')
    SELECT fresh.bronze_id, fresh.row_id, fresh.product_id, fresh.product_name,
        fresh.canonical_product_name, fresh.has_name_mismatch,
        CASE WHEN stale.bronze_id IS NULL THEN 'inserted'
             WHEN stale.bronze_id <> fresh.bronze_id THEN 'replaced'
             ELSE 'renamed' END AS merge_action
    FROM {silver_sql("bronze_sales")} AS fresh
    LEFT JOIN {silver_sql("earlier_loads")} AS stale USING (written_id)
    WHERE stale.bronze_id IS DISTINCT FROM fresh.bronze_id
        OR stale.canonical_product_name IS DISTINCT FROM fresh.canonical_product_name"""

_CANONICAL_NAMES = f"""(
    SELECT product_id, product_name AS canonical_product_name, order_date AS named_on,
        row_id AS source_row_id
    FROM {_latest_per_key_sql("product_id", "order_lines")})"""

LINE_QUALITY_FLAGS = f"""
    SELECT row_id, product_id, product_name, canonical_product_name,
        coalesce(product_name <> canonical_product_name, false) AS has_name_mismatch,
        {INVALID} AS has_invalid_value
    FROM order_lines LEFT JOIN {_CANONICAL_NAMES} USING (product_id)"""

CANONICAL_PRODUCT_NAMES = f"""
    SELECT product_id, canonical_product_name, named_on, source_row_id, count(*) AS line_count,
        count(*) FILTER (product_name <> canonical_product_name) AS mismatch_count
    FROM order_lines JOIN {_CANONICAL_NAMES} USING (product_id) GROUP BY ALL"""

PRODUCT_NAME_HISTORY = """
    WITH daily AS (
        SELECT product_id, order_date, arg_max(product_name, row_id) AS product_name
        FROM order_lines
        WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND order_date IS NOT NULL
        GROUP BY product_id, order_date),
    renamings AS (
        FROM daily QUALIFY product_name IS DISTINCT FROM
            lag(product_name) OVER (PARTITION BY product_id ORDER BY order_date))
    SELECT product_id, (row_number() OVER by_day)::INT AS version_no, product_name,
        order_date AS valid_from, lead(order_date) OVER by_day AS valid_to,
        valid_to IS NULL AS is_current
    FROM renamings WINDOW by_day AS (PARTITION BY product_id ORDER BY order_date)"""

CUSTOMER_ATTRIBUTE_HISTORY = f"""
    WITH daily AS (
        FROM {VALID_LINES} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, order_date)),
    changes AS (
        FROM daily QUALIFY [customer_name, segment] IS DISTINCT FROM
            lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY order_date))
    SELECT customer_id, (row_number() OVER by_day)::INT AS version_no, customer_name, segment,
        order_date AS valid_from, lead(order_date) OVER by_day AS valid_to,
        valid_to IS NULL AS is_current
    FROM changes WINDOW by_day AS (PARTITION BY customer_id ORDER BY order_date)"""

PRODUCT_IDENTITY_GROUPS = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT product_id, product_name FROM order_lines WHERE product_id IS NOT NULL),
    reached (product_id, relative) AS (
        SELECT product_id, product_id FROM uses
        UNION
        SELECT reached.product_id, namesake.product_id
        FROM reached
        JOIN uses AS own ON own.product_id = reached.relative
        JOIN uses AS namesake ON namesake.product_name = own.product_name),
    members AS (SELECT product_id, min(relative) AS group_id FROM reached GROUP BY ALL)
    SELECT * FROM members JOIN (
        SELECT group_id, count(DISTINCT product_id) AS id_count,
            count(DISTINCT product_name) AS name_count
        FROM members JOIN uses USING (product_id) GROUP BY ALL) USING (group_id)"""

DIM_CUSTOMER_BUILD = f"""
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_name,
        segment
    FROM {_latest_per_key_sql("customer_id", VALID_LINES)}"""

DIM_PRODUCT_BUILD = f"""
    SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, category,
        sub_category, canonical_product_name AS product_name
    FROM {_latest_per_key_sql("product_id", VALID_LINES)} JOIN {_CANONICAL_NAMES} USING (product_id)"""

DIM_LOCATION_BUILD = f"""
    SELECT row_number() OVER (
        ORDER BY country, city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST,
            region NULLS FIRST) AS location_key, *
    FROM (SELECT DISTINCT {LOCATION_COLUMNS} FROM {VALID_LINES} WHERE country IS NOT NULL)"""

DIM_SHIP_MODE_BUILD = f"""
    SELECT row_number() OVER (ORDER BY ship_mode) AS ship_mode_key, ship_mode
    FROM {VALID_LINES} WHERE ship_mode IS NOT NULL GROUP BY ship_mode"""

DIM_DATE_BUILD = f"""
    SELECT {_DATE_KEY} AS date_key, order_date AS full_date,
        day(order_date)::INT AS day_number, month(order_date)::INT AS month_number,
        monthname(order_date) AS month_name, quarter(order_date)::INT AS quarter_number,
        year(order_date)::INT AS year_number, dayname(order_date) AS day_name,
        isodow(order_date) >= 6 AS is_weekend
    FROM {VALID_LINES} WHERE order_date IS NOT NULL GROUP BY order_date"""

DIM_CUSTOMER_UPSERT = f"""
    WITH sent AS (
        SELECT customer_id, customer_name, segment FROM {_latest_per_key_sql("customer_id", VALID_LINES)})
    SELECT *, 'unchanged' AS merge_action FROM dim_customer ANTI JOIN sent USING (customer_id)
    UNION ALL
    SELECT customer_key, sent.*,
        CASE WHEN sent.customer_name IS DISTINCT FROM stored.customer_name
            OR sent.segment IS DISTINCT FROM stored.segment THEN 'updated' ELSE 'unchanged' END
    FROM sent JOIN dim_customer AS stored USING (customer_id)
    UNION ALL
    SELECT (SELECT greatest(max(customer_key), 0) FROM dim_customer)
        + row_number() OVER (ORDER BY customer_id), *, 'inserted'
    FROM sent ANTI JOIN dim_customer USING (customer_id)"""

FACT_KEY_LOOKUP = f"""
    SELECT row_id, order_id, customer_key, product_key, min(location_key) AS location_key,
        ship_mode_key, {_DATE_KEY} AS date_key, {_MEASURES}
    FROM (FROM order_lines WHERE {LOADABLE})
    JOIN dim_customer USING (customer_id)
    JOIN dim_product USING (product_id)
    JOIN dim_location USING ({LOCATION_COLUMNS})
    JOIN dim_ship_mode USING (ship_mode)
    GROUP BY ALL"""

GOLD_STAR_REBUILD = f"""
    SELECT row_id, order_id, customer_key, product_key, location_key, ship_mode_key,
        {_DATE_KEY} AS date_key, customer_id, buyer.customer_name, buyer.segment, product_id,
        article.category, article.sub_category, article.product_name, {LOCATION_COLUMNS}, ship_mode,
        {_MEASURES}
    FROM (FROM order_lines WHERE {LOADABLE})
    JOIN ({DIM_CUSTOMER_BUILD}) AS buyer USING (customer_id)
    JOIN ({DIM_PRODUCT_BUILD}) AS article USING (product_id)
    JOIN ({DIM_LOCATION_BUILD}) USING ({LOCATION_COLUMNS})
    JOIN ({DIM_SHIP_MODE_BUILD}) USING (ship_mode)"""

FACT_INCREMENTAL_MERGE = f"""
    SELECT row_id, order_id, customer_id, product_id, date_key, {_MEASURES},
        'kept' AS merge_action
    FROM (FROM fact_sales ANTI JOIN order_lines USING (row_id))
    LEFT JOIN dim_customer USING (customer_key)
    LEFT JOIN dim_product USING (product_key)
    UNION ALL
    SELECT row_id, order_id, customer_id, product_id, {_DATE_KEY}, {_MEASURES},
        CASE WHEN row_id IN (SELECT row_id FROM fact_sales) THEN 'replaced' ELSE 'inserted' END
    FROM order_lines WHERE {LOADABLE}"""
