"""Entry points for running the layer jobs on a directory of tables.

The input directory is never modified. Jobs that persist data write to the warehouse at ``root``
(by default a new temporary one) and return what they wrote. To resume an interrupted job, rerun it
with the same ``root``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import (
    bronze,
    current_state,
    dimensions,
    facts,
    gold,
    product_names,
    silver,
)
from tillhouse.layers.checked_loads import insert_loads
from tillhouse.layers.staging import load_staging
from tillhouse.operators.sets import compute_content_id
from tillhouse.runtime import create_temp_dir
from tillhouse.schemas import (
    BRONZE_SALES,
    DIM_CUSTOMER,
    EXTRACT_LINES,
    FACT_SALES,
    FIELDS,
    FOREIGN_KEYS,
    MEASURE_FIELDS,
    ORDER_LINES,
    STAGING_SALES,
)
from tillhouse.sources.extracts import write_extracts
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star


def staging_csv_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Restore the archived extracts as CSV files and stage the files with no malformed records."""
    landing_dir = create_temp_dir(spark, "extracts")
    write_extracts(read_table(spark, data_dir, EXTRACT_LINES), landing_dir)
    return load_staging(Warehouse(spark, root), landing_dir).drop("line_no")


def staging_clean_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows with their fields trimmed and cast to the target types."""
    return silver.cast_fields(
        read_table(spark, data_dir, STAGING_SALES).drop("load_no")
    )


def bronze_incremental_append(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append all staged rows to bronze as one load and return the appended rows.

    The append is idempotent per ``load_id``, which defaults to an id derived from the content.
    """
    warehouse = Warehouse(spark, root)
    staged_df = read_table(spark, data_dir, STAGING_SALES)
    bronze.import_history(warehouse, read_table(spark, data_dir, BRONZE_SALES))
    appended_df = bronze.append_load(
        warehouse, staged_df, load_id or f"staging-{compute_content_id(staged_df)}"
    )
    return appended_df.selectExpr("staged_id", *BRONZE_SALES.columns)


def bronze_load_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay the staged loads into bronze in order and return the load log."""
    warehouse = Warehouse(spark, root)
    bronze.import_history(warehouse, read_table(spark, data_dir, BRONZE_SALES))
    load_log_df = bronze.replay_loads(
        warehouse, read_table(spark, data_dir, STAGING_SALES)
    )
    return load_log_df.selectExpr("int(load_id) AS load_no", "* EXCEPT (load_id)")


def bronze_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded version of each row id in bronze."""
    latest_df = bronze.get_latest_rows_with_counts(
        read_table(spark, data_dir, BRONZE_SALES)
    )
    return latest_df.selectExpr(*BRONZE_SALES.columns, "version_count")


def latest_load_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the staged corrections and return the current raw row for each id."""
    warehouse = Warehouse(spark, root)
    current_state.initialize_current_raw(
        warehouse, read_table(spark, data_dir, BRONZE_SALES)
    )
    upserted_df = current_state.upsert_raw(
        warehouse, read_table(spark, data_dir, STAGING_SALES)
    )
    current_df = warehouse.read(current_state.CURRENT_RAW)
    with_action_df = current_df.join(
        upserted_df.select("row_id", "merge_action"), "row_id", "left"
    )
    return with_action_df.selectExpr(
        *FIELDS, "coalesce(merge_action, 'kept') AS merge_action"
    )


def silver_full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild silver from the full bronze history."""
    warehouse = Warehouse(spark, root)
    silver.refresh_silver(warehouse, read_table(spark, data_dir, BRONZE_SALES))
    return silver.read_silver_lines(warehouse)


def silver_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: date = date(2016, 10, 1),
) -> DataFrame:
    """Merge loads from ``since`` on into silver built from earlier loads; return changed rows."""
    warehouse = Warehouse(spark, root)
    bronze_df = read_table(spark, data_dir, BRONZE_SALES)
    if not warehouse.has(silver.SILVER):
        silver.refresh_silver(
            warehouse, bronze_df.filter(f"load_timestamp < TIMESTAMP_NTZ '{since}'")
        )
    return silver.merge_silver(warehouse, bronze_df).select(
        "bronze_id",
        "row_id",
        "product_id",
        "product_name",
        "canonical_product_name",
        "has_name_mismatch",
        "merge_action",
    )


def line_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its canonical product name and data quality flags."""
    return silver.with_quality_flags(read_table(spark, data_dir, ORDER_LINES)).select(
        "row_id",
        "product_id",
        "product_name",
        "canonical_product_name",
        "has_name_mismatch",
        "has_invalid_value",
    )


def canonical_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's canonical name with its source line and mismatch count."""
    return product_names.canonical_name_evidence(
        read_table(spark, data_dir, ORDER_LINES)
    )


def product_name_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each product's name."""
    history_df = product_names.build_name_history(
        read_table(spark, data_dir, ORDER_LINES)
    )
    return Warehouse(spark, root).replace(product_names.NAME_HISTORY, history_df)


def customer_attribute_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name and segment."""
    history_df = dimensions.customer_history(read_table(spark, data_dir, ORDER_LINES))
    return Warehouse(spark, root).replace(dimensions.CUSTOMER_HISTORY, history_df)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of product ids connected by shared names."""
    return product_names.find_identity_groups(read_table(spark, data_dir, ORDER_LINES))


def dim_customer_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the customer dimension from the order lines."""
    return _build_dimension(spark, data_dir, root, dimensions.CUSTOMER)


def dim_product_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the product dimension from the order lines."""
    return _build_dimension(spark, data_dir, root, dimensions.PRODUCT)


def dim_location_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the location dimension from the order lines."""
    return _build_dimension(spark, data_dir, root, dimensions.LOCATION)


def dim_ship_mode_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the ship mode dimension from the order lines."""
    return _build_dimension(spark, data_dir, root, dimensions.SHIP_MODE)


def dim_date_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the date dimension from the order lines."""
    return _build_dimension(spark, data_dir, root, dimensions.DATE)


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the published customer dimension after upserting customers from the order lines."""
    warehouse = Warehouse(spark, root)
    if not warehouse.has(DIM_CUSTOMER):
        warehouse.replace(DIM_CUSTOMER, read_table(spark, data_dir, DIM_CUSTOMER))
    gold.upsert_dimension(
        warehouse, dimensions.CUSTOMER, read_table(spark, data_dir, ORDER_LINES)
    )
    return warehouse.read_merged(DIM_CUSTOMER, untouched="unchanged")


def fact_key_lookup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the order lines as fact rows, looking up surrogate keys in the published dimensions."""
    lines_df = read_table(spark, data_dir, ORDER_LINES)
    return facts.load_fact(
        Warehouse(spark, root), lines_df, Star.in_folder(spark, data_dir)
    )


def gold_star_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the star schema from the order lines and return the denormalized fact rows."""
    star = gold.rebuild_star(
        Warehouse(spark, root), read_table(spark, data_dir, ORDER_LINES)
    )
    attribute_cols = [
        column
        for dimension in facts.DIMENSION_LOOKUPS.values()
        for column in (*dimension.natural_key, *dimension.attributes)
    ]
    denormalized_df = star.lines(*attribute_cols)
    return denormalized_df.selectExpr(
        "row_id", "order_id", *FOREIGN_KEYS, *attribute_cols, *MEASURE_FIELDS
    )


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge order lines into the published fact table; return all rows with their merge action."""
    warehouse = Warehouse(spark, root)
    gold.import_star(warehouse, Star.in_folder(spark, data_dir))
    gold.merge_into_star(warehouse, read_table(spark, data_dir, ORDER_LINES))
    id_cols = ("customer_id", "product_id")
    merged_df = Star(warehouse.read).describe(
        warehouse.read_merged(FACT_SALES), *id_cols, how="left"
    )
    return merged_df.select(
        "row_id", "order_id", *id_cols, "date_key", *MEASURE_FIELDS, "merge_action"
    )


def checked_star_loads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert staged loads into the published star with constraint checks; return all attempts."""
    warehouse = Warehouse(spark, root)
    gold.import_star(warehouse, Star.in_folder(spark, data_dir))
    return insert_loads(warehouse, read_table(spark, data_dir, STAGING_SALES))


def _build_dimension(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    dimension: dimensions.Dimension,
) -> DataFrame:
    lines_df = read_table(spark, data_dir, ORDER_LINES)
    return dimensions.rebuild_dimension(Warehouse(spark, root), dimension, lines_df)
