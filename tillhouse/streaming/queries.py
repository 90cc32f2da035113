"""Streaming jobs that replay a folder of tables in micro-batches and run to completion.

Each job populates the warehouse at ``root``, which defaults to a new temporary one. To resume an
interrupted job, rerun it with the same ``root``. For long-running streams, see ``ingest`` and
``summaries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.text import folded
from tillhouse.layers.bronze import BRONZE, IMPORTED_LOAD_ID, import_history
from tillhouse.layers.current_state import CURRENT_LINES
from tillhouse.layers.settings import resolve_cleaning_settings
from tillhouse.layers.silver import read_silver_lines
from tillhouse.operators.sets import split_into_ranges, union_all
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.plans.build import loaded_tables, rebuild_from_bronze
from tillhouse.quality.integrity import row_counts
from tillhouse.rules import Cleaning, filter_loadable_lines
from tillhouse.runtime import materialize
from tillhouse.schemas import (
    BRONZE_SALES,
    EXTRACT_LINES,
    FACT_SALES,
    FIELDS,
    FOREIGN_KEYS,
    LOCATION_FIELDS,
    ORDER_LINES,
    STAGING_SALES,
    Table,
)
from tillhouse.sources.extracts import write_extracts
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star
from tillhouse.streaming import ingest, summaries
from tillhouse.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    write_batch_if_absent,
    read_parquet_stream,
    replay_table,
)


def stream_csv_landing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return every extract record, either landed with its parsed fields or quarantined."""
    warehouse = Warehouse(spark, root)
    ingest.start_landing_stream(
        _replay(warehouse, data_dir, EXTRACT_LINES), warehouse
    ).awaitTermination()
    tables_by_status = {
        "landed": ingest.LANDED_LINES,
        "quarantined": ingest.QUARANTINED_LINES,
    }
    lines = union_all(
        warehouse.read(table).selectExpr("*", f"'{status}' AS line_status")
        for status, table in tables_by_status.items()
    )
    return lines.selectExpr("file_name", "line_no", "line_status", *FIELDS)


def stream_bronze_new_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the staged rows appended to bronze when the loads arrive sequentially."""
    warehouse = Warehouse(spark, root)
    import_history(warehouse, read_table(spark, data_dir, BRONZE_SALES))
    inbox = _inbox_path(warehouse, STAGING_SALES)
    for batch in split_into_ranges(
        read_table(spark, data_dir, STAGING_SALES), "load_no", DEFAULT_NUM_BATCHES
    ):
        write_batch_if_absent(inbox, batch, lambda df, path: df.write.parquet(path))
        ingest.start_bronze_stream(
            read_parquet_stream(spark, inbox, STAGING_SALES), warehouse
        ).awaitTermination()
    new_rows = warehouse.read(BRONZE).filter(f"load_id <> '{IMPORTED_LOAD_ID}'")
    return new_rows.selectExpr(
        "staged_id", "try_cast(load_id AS int) AS load_no", *FIELDS
    )


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest typed line for each row id after streaming the bronze history."""
    warehouse = Warehouse(spark, root)
    history = _replay(warehouse, data_dir, BRONZE_SALES)
    ingest.start_silver_upsert_stream(history, warehouse).awaitTermination()
    return warehouse.read(CURRENT_LINES)


def stream_warehouse_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build a warehouse from the bronze history, stream in the extracts and return row counts."""
    warehouse = Warehouse(spark, root)
    _build_from_history(warehouse, data_dir)
    _replay_extracts(warehouse, data_dir)
    return row_counts(loaded_tables(warehouse))


def warehouse_stored_settings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return case-folded fact rows from a warehouse that ignores case and accepts yyyyMMdd dates.

    Only the initial build is given these settings. The streaming run reads them from the warehouse.
    """
    initial = Warehouse(spark, root)
    _build_from_history(
        initial, data_dir, Cleaning(date_formats=("yyyyMMdd",), ignore_case=True)
    )
    warehouse = Warehouse(spark, initial.root)
    _replay_extracts(warehouse, data_dir)

    attributes = (
        "customer_id",
        "product_id",
        "product_name",
        *LOCATION_FIELDS,
        "ship_mode",
    )
    source_star = Star.in_warehouse(warehouse)

    def read_case_folded(table: Table) -> DataFrame:
        text_columns = [
            name for name in table.columns if name in ("order_id", *attributes)
        ]
        return source_star[table].withColumns(
            {name: folded(name) for name in text_columns}
        )

    # Case-fold text once per dimension member, and join it only after joining the mismatch flags.
    star = Star(read_case_folded)
    latest_flag = expr("max_by(has_name_mismatch, bronze_id) AS has_name_mismatch")
    flags = (
        filter_loadable_lines(read_silver_lines(warehouse))
        .groupBy("row_id")
        .agg(latest_flag)
    )
    mismatches = materialize(flags.filter("has_name_mismatch"))
    flagged = star.fact.join(mismatches, "row_id", "left").fillna(
        False, "has_name_mismatch"
    )
    if not fits_broadcast(mismatches):
        flagged = materialize(flagged)
    fact_columns = ("sales", "profit", "has_name_mismatch")
    enriched = star.describe(flagged, *attributes)
    return enriched.select(
        "row_id", "order_id", *FOREIGN_KEYS, *attributes, *fact_columns
    )


def stream_canonical_names(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each product's canonical name after streaming the typed lines."""
    warehouse = Warehouse(spark, root)
    lines = _replay(warehouse, data_dir, ORDER_LINES)
    summaries.start_canonical_names_stream(lines, warehouse).awaitTermination()
    return warehouse.read(summaries.CANONICAL_NAMES).drop("source_row_id")


def stream_monthly_kpi(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return KPIs per month and category after streaming the fact table."""
    warehouse = Warehouse(spark, root)
    fact = _replay(warehouse, data_dir, FACT_SALES)
    summaries.start_monthly_kpi_stream(
        fact, Star.in_folder(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(summaries.CATEGORY_KPIS)


def stream_load_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return volume and completeness metrics per load date after streaming the bronze history."""
    warehouse = Warehouse(spark, root)
    history = _replay(warehouse, data_dir, BRONZE_SALES)
    summaries.start_load_monitor_stream(history, warehouse).awaitTermination()
    return warehouse.read(summaries.DAILY_LOADS)


def _inbox_path(warehouse: Warehouse, table: Table) -> str:
    return f"{warehouse.root}/inbox/{table.name}"


def _replay(warehouse: Warehouse, data_dir: str, table: Table) -> DataFrame:
    return replay_table(
        warehouse.spark, data_dir, table, inbox=_inbox_path(warehouse, table)
    )


def _build_from_history(
    warehouse: Warehouse, data_dir: str, cleaning: Cleaning | None = None
) -> None:
    resolve_cleaning_settings(warehouse, cleaning)
    import_history(warehouse, read_table(warehouse.spark, data_dir, BRONZE_SALES))
    if not warehouse.layout(FACT_SALES).folders:
        rebuild_from_bronze(warehouse)


def _replay_extracts(warehouse: Warehouse, data_dir: str) -> None:
    extracts = read_table(warehouse.spark, data_dir, EXTRACT_LINES)
    inbox = _inbox_path(warehouse, EXTRACT_LINES)
    for batch in split_into_ranges(extracts, "file_name", DEFAULT_NUM_BATCHES):
        write_batch_if_absent(inbox, batch, write_extracts)
        ingest.start_warehouse_refresh_stream(warehouse, inbox).awaitTermination()
