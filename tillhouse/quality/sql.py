"""DuckDB reference queries for the quality checks. Tests compare each check with its query."""

from __future__ import annotations

from collections.abc import Iterable

from tillhouse.functions.sql import (
    ALL_FIELDS,
    INVALID,
    PARSED_LINES,
    TYPED_FIELDS,
    VALID_LINES,
    convert_field,
)
from tillhouse.layers.sql import LINE_QUALITY_FLAGS, latest_rows_sql
from tillhouse.schemas import (
    FIELD_TYPES,
    FIELDS,
    FOREIGN_KEYS,
    STAR_TABLES,
    TEXT_FIELDS,
)

_CONTENT_FIELDS = [field for field in FIELDS if field != "row_id"]


def _union(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({statement})" for statement in statements)


EXTRACT_FILE_AUDIT = f"""
    SELECT file_name, count(line_no) AS record_count,
        count(*) FILTER (NOT well_formed) AS malformed_count,
        min(line_no) FILTER (NOT well_formed) AS first_bad_line,
        malformed_count = 0 AS accepted
    FROM (SELECT DISTINCT file_name FROM extract_lines) LEFT JOIN {PARSED_LINES} USING (file_name)
    GROUP BY file_name"""

RAW_COLUMN_PROFILE = _union(
    f"""
    SELECT '{field}' AS column_name, count(*) FILTER (bare IS NULL) AS null_count,
        count(*) FILTER (bare = '') AS blank_count,
        count(*) FILTER (bare NOT IN ('', {field})) AS padded_count,
        count(DISTINCT nullif(bare, '')) AS distinct_count, max(length(bare))::INT AS max_length,
        count(*) FILTER (length(bare) > CASE '{field}'
            WHEN 'product_name' THEN 500 WHEN 'postal_code' THEN 50 ELSE 255 END) AS too_long_count
    FROM (SELECT {field}, trim({field}, ' ') AS bare FROM bronze_sales)"""
    for field in FIELDS
)

CONVERSION_FAILURE_REPORT = _union(
    f"""
    SELECT '{field}' AS column_name, trim({field}, ' ') AS raw_value, count(*) AS row_count,
        min(bronze_id) AS first_bronze_id
    FROM bronze_sales WHERE raw_value <> '' AND ({convert_field(field)}) IS NULL GROUP BY raw_value"""
    for field, sql_type in FIELD_TYPES.items()
    if sql_type != "string"
)

ROW_ID_UNIQUENESS_CHECK = f"""
    SELECT number AS row_id, count(DISTINCT spelling) AS spelling_count, count(*) AS bronze_rows,
        max(bronze_id) AS latest_bronze_id
    FROM (SELECT bronze_id, row_id AS spelling, {convert_field("row_id")} AS number FROM bronze_sales)
    WHERE number IS NOT NULL GROUP BY number HAVING spelling_count > 1"""

IGNORED_CORRECTIONS_AUDIT = f"WITH stored AS {latest_rows_sql('bronze_sales')} " + _union(
    f"""
    SELECT staged_id, row_id, '{field}' AS column_name, bronze_id,
        stored.{field} AS bronze_value, sent.{field} AS staged_value
    FROM staging_sales AS sent JOIN stored USING (row_id)
    WHERE bronze_value IS DISTINCT FROM staged_value""" for field in _CONTENT_FIELDS
)

QUALITY_REPORT = f"""
    SELECT count(*) AS total_rows,
        count(*) FILTER (has_invalid_value) AS invalid_value_rows,
        count(*) FILTER (has_name_mismatch) AS name_mismatch_rows,
        count(*) FILTER (quantity <= 0) AS bad_quantity_rows,
        count(*) FILTER (discount < 0 OR discount > 1) AS bad_discount_rows,
        count(*) FILTER (sales < 0) AS negative_sales_rows,
        count(*) FILTER (ship_date < order_date) AS early_ship_rows
    FROM order_lines JOIN ({LINE_QUALITY_FLAGS}) USING (row_id)"""

_NULL_COUNTS = _union(f"""
    SELECT '{field}' AS column_name, count(*) AS null_count,
        count(*) FILTER (NOT {INVALID}) AS valid_null_count
    FROM order_lines WHERE {field} IS NULL""" for field in FIELDS)
NOT_NULL_CHECK = f"""
    SELECT *, column_name IN (
            'row_id', 'order_id', 'order_date', 'ship_mode', 'customer_id', 'product_id',
            'country', 'city', 'state', 'postal_code', 'region') AS is_required,
        NOT (is_required AND valid_null_count > 0) AS passed
    FROM ({_NULL_COUNTS})"""

_OUTCOME = f"""
    CASE WHEN {INVALID} THEN 'invalid_value'
         WHEN order_id IS NULL THEN 'missing_order_id'
         WHEN order_date IS NULL THEN 'missing_order_date'
         WHEN customer_id IS NULL THEN 'missing_customer'
         WHEN product_id IS NULL THEN 'missing_product'
         WHEN (country || city || state || postal_code || region) IS NULL THEN 'missing_location'
         WHEN ship_mode IS NULL THEN 'missing_ship_mode'
         ELSE 'loaded' END"""

LOAD_RECONCILIATION = f"""
    SELECT {_OUTCOME} AS outcome, count(*) AS line_count, sum(sales) AS total_sales,
        sum(profit) AS total_profit
    FROM order_lines GROUP BY outcome"""

HISTORY_RECONCILIATION = f"""
    WITH judged AS (
        SELECT bronze_id, row_id,
            CASE WHEN coalesce(trim(written_id, ' '), '') = '' THEN 'missing_row_id'
                 WHEN bronze_id < max(bronze_id) OVER (PARTITION BY written_id) THEN 'older_version'
                 WHEN row_id IS NULL THEN 'unusable_row_id'
                 ELSE {_OUTCOME} END AS fate
        FROM (SELECT bronze_id, row_id AS written_id, {TYPED_FIELDS} FROM bronze_sales))
    SELECT if(fate = 'loaded' AND has_rival, 'superseded_row_id', fate) AS outcome,
        count(*) AS row_count
    FROM (
        SELECT fate, bronze_id < max(bronze_id) OVER (PARTITION BY row_id, fate) AS has_rival
        FROM judged)
    GROUP BY outcome"""

PRODUCT_NAME_CONFLICTS = """
    SELECT product_id, product_name, count(*) OVER (PARTITION BY product_id) AS name_count,
        count(*) AS line_count, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date
    FROM order_lines WHERE product_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY product_id, product_name QUALIFY name_count > 1"""

DIMENSION_KEY_CONFLICTS = _union(
    f"""
    SELECT '{table}' AS dimension_name, {key} AS natural_key,
        count(DISTINCT [{attributes}]) AS variant_count, count(*) AS line_count
    FROM {VALID_LINES} WHERE {key} IS NOT NULL GROUP BY {key} HAVING variant_count > 1"""
    for table, key, attributes in (
        ("dim_customer", "customer_id", "customer_name, segment"),
        ("dim_product", "product_id", "category, sub_category"),
    )
)

DUPLICATE_LINE_CHECK = f"""
    SELECT row_id, min(row_id) OVER copies AS original_row_id, order_id, sales,
        count(*) OVER copies AS copy_count
    FROM (SELECT {ALL_FIELDS} FROM order_lines)
    WINDOW copies AS (PARTITION BY {", ".join(_CONTENT_FIELDS)})
    QUALIFY row_id <> original_row_id"""

CASE_VARIANT_VALUES = """
    WITH spellings AS (
        SELECT column_name, spelling, count(*) AS uses
        FROM (
            UNPIVOT order_lines ON customer_id, product_id, product_name, ship_mode, city, state
            INTO NAME column_name VALUE spelling)
        GROUP BY ALL)
    SELECT column_name, lower(rtrim(spelling, ' ')) AS folded_value, count(*) AS spelling_count,
        sum(uses)::BIGINT AS line_count,
        first(spelling ORDER BY uses DESC, spelling) AS usual_spelling
    FROM spellings GROUP BY column_name, folded_value HAVING spelling_count > 1"""

_CANONICAL_SPELLING_EXPRS = ", ".join(
    (
        f"""first({field}) OVER (PARTITION BY lower(rtrim({field}, ' '))
        ORDER BY {field}_uses DESC, {field}) AS {field}"""
        if field in TEXT_FIELDS
        else field
    )
    for field in FIELDS
)
_SPELLING_COUNT_EXPRS = ", ".join(
    f"count(*) OVER (PARTITION BY {field}) AS {field}_uses" for field in TEXT_FIELDS
)
CANONICAL_SPELLING_LINES = f"SELECT {_CANONICAL_SPELLING_EXPRS} FROM (SELECT *, {_SPELLING_COUNT_EXPRS} FROM order_lines)"

FOREIGN_KEY_ORPHANS = _union(
    f"""
    SELECT '{key}' AS key_column, {key} AS key_value, count(*) AS line_count,
        sum(sales) AS total_sales
    FROM fact_sales ANTI JOIN {dimension.name} USING ({key}) GROUP BY {key}"""
    for key, dimension in FOREIGN_KEYS.items()
)

ORDER_CONSISTENCY_CHECK = _union(
    f"""
    SELECT order_id, '{key}' AS key_column, min({key}) AS lowest_value,
        max({key}) AS highest_value, count(*) AS line_count
    FROM fact_sales GROUP BY order_id HAVING count(DISTINCT {key}) > 1"""
    for key in ("customer_key", "location_key", "ship_mode_key", "date_key")
)

_CONSTRAINT_COUNTS = _union(
    [
        f"""SELECT 'fact_sales' AS table_name, 'known ' || key_column AS rule,
            sum(line_count)::BIGINT AS row_count FROM ({FOREIGN_KEY_ORPHANS}) GROUP BY rule""",
        *(
            f"""SELECT '{table.name}', 'unique {column}', count(*)
            FROM (FROM {table.name} QUALIFY count(*) OVER (PARTITION BY {column}) > 1)"""
            for table in STAR_TABLES
            for column in (*table.key, *table.unique)
        ),
        *(
            f"""SELECT '{table.name}', 'required {column}', count(*) - count({column})
            FROM {table.name}"""
            for table in STAR_TABLES
            for column in (*table.key, *table.unique, *table.required)
        ),
    ]
)
STAR_CONSTRAINT_CHECK = f"SELECT * FROM ({_CONSTRAINT_COUNTS}) WHERE row_count > 0"

STAR_ROW_COUNTS = _union(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in STAR_TABLES
)
