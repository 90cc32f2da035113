"""DuckDB batch queries that compute the expected final result of each stream, for tests."""

from __future__ import annotations

from tillhouse.analytics.sql import DATED, MARGIN, MONEY, ORDERS, WITH_PRODUCT
from tillhouse.functions.sql import (
    ALL_FIELDS,
    INVALID,
    LOADABLE,
    PARSED_LINES,
    TYPED_FIELDS,
)
from tillhouse.layers.sql import (
    CANONICAL_PRODUCT_NAMES,
    FLAGGED_LOADS,
    LOCATION_COLUMNS,
    STAGED_RECORDS,
    silver_sql,
)
from tillhouse.plans.sql import NEW_STAGED_RECORDS, row_counts_after_append_sql
from tillhouse.schemas import FIELD_TYPES

STREAM_CSV_LANDING = f"""
    SELECT file_name, line_no, if(well_formed, 'landed', 'quarantined') AS line_status, {ALL_FIELDS}
    FROM {PARSED_LINES}"""

STREAM_BRONZE_NEW_ROWS = (
    f"SELECT * EXCLUDE (admitted) FROM {FLAGGED_LOADS} WHERE admitted"
)

STREAM_SILVER_UPSERT = f"""
    SELECT *, {INVALID} AS has_invalid_value
    FROM (SELECT bronze_id, {TYPED_FIELDS} FROM bronze_sales) WHERE row_id IS NOT NULL
    QUALIFY bronze_id = max(bronze_id) OVER (PARTITION BY row_id)"""

STREAM_WAREHOUSE_REFRESH = row_counts_after_append_sql(f"""(
    FROM {NEW_STAGED_RECORDS}
    QUALIFY row_id IS NULL OR file_name = min(file_name) OVER (PARTITION BY row_id))""")

STREAM_CANONICAL_NAMES = f"""
    SELECT product_id, canonical_product_name, named_on, line_count,
        count(DISTINCT product_name) AS name_count
    FROM ({CANONICAL_PRODUCT_NAMES}) JOIN order_lines USING (product_id) GROUP BY ALL"""

STREAM_MONTHLY_KPI = f"""
    SELECT year_number, month_number, category, count(*) AS line_count, {ORDERS}, {MONEY}, {MARGIN}
    FROM {DATED} {WITH_PRODUCT} GROUP BY ALL"""

STREAM_LOAD_MONITOR = f"""
    SELECT load_timestamp::DATE AS load_date, count(*) AS row_count,
        max(load_timestamp) AS last_load, count(*) FILTER (bare[1] = '') AS missing_id_rows,
        count(*) FILTER (list_contains(bare, '')) AS incomplete_rows,
        incomplete_rows / row_count AS incomplete_share
    FROM (
        SELECT load_timestamp, [coalesce(trim(cell, ' '), '') FOR cell IN [{ALL_FIELDS}]] AS bare
        FROM bronze_sales)
    GROUP BY load_date"""

_NORMALIZED_FIELDS = ", ".join(
    (
        rf"regexp_replace(trim({field}, ' '), '^(\d{{4}})(\d\d)(\d\d)$', '\1-\2-\3') AS {field}"
        if sql_type == "date"
        else f"lower(rtrim({field}, ' ')) AS {field}"
    )
    for field, sql_type in FIELD_TYPES.items()
)
# Fact rows, without surrogate keys, of a warehouse that ignores case and accepts yyyyMMdd dates.
MERGED_FACT_LINES = f"""
    WITH built AS (
        SELECT NULL AS file_name, bronze_id AS place, {_NORMALIZED_FIELDS} FROM bronze_sales),
    followed AS (
        FROM (SELECT file_name, line_no, {_NORMALIZED_FIELDS} FROM {STAGED_RECORDS})
        ANTI JOIN built USING (row_id)
        QUALIFY row_id IS NULL OR file_name = min(file_name) OVER (PARTITION BY row_id)),
    history AS (
        SELECT row_number() OVER (ORDER BY file_name NULLS FIRST, place) AS bronze_id, {ALL_FIELDS}
        FROM (FROM built UNION ALL FROM followed))
    SELECT row_id, order_id, strftime(order_date, '%Y%m%d')::BIGINT AS date_key, customer_id,
        product_id, canonical_product_name AS product_name, {LOCATION_COLUMNS}, ship_mode, sales, profit,
        has_name_mismatch
    FROM {silver_sql("history")} WHERE {LOADABLE}
    QUALIFY bronze_id = max(bronze_id) OVER (PARTITION BY row_id)"""
