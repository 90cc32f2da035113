"""Streaming ingestion into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.csv_records import is_record
from tillhouse.layers import staging
from tillhouse.layers.bronze import (
    BRONZE,
    append_loads,
    append_rows,
    get_bronze_watermark,
)
from tillhouse.layers.current_state import upsert_typed
from tillhouse.layers.gold import propagate_silver_changes
from tillhouse.layers.settings import resolve_cleaning_settings
from tillhouse.layers.silver import merge_silver, merged_up_to, read_silver_lines
from tillhouse.rules import Cleaning
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import EXTRACT_LINES, Table
from tillhouse.sources.extracts import number_lines, scan_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.replay import create_file_stream_reader
from tillhouse.streaming.sink import start_stream

LANDED_LINES = Table("staging", "landed_lines", staging.STAGING.columns)
QUARANTINED_LINES = Table("audit", "quarantined_lines", EXTRACT_LINES.columns)


def start_landing_stream(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest CSV lines individually, quarantining malformed lines without blocking the rest."""
    return start_stream(lines, warehouse, "landing", _land_batch, interval)


def start_bronze_stream(
    staged: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of loads to bronze. Loads must arrive in ascending ``load_no`` order.

    The bronze table records which load first ingested each id, so deduplication needs no streaming
    state, ids never expire, and a load can span multiple micro-batches.
    """
    return start_stream(staged, warehouse, "bronze", _append_batch, interval)


def start_silver_upsert_stream(
    bronze: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw rows, in any order, into the typed table of current lines."""
    return start_stream(bronze, warehouse, "current_lines", upsert_typed, interval)


def start_warehouse_refresh_stream(
    warehouse: Warehouse,
    extract_folder: str,
    interval: str | None = None,
    cleaning: Cleaning | None = None,
) -> StreamingQuery:
    """Ingest each new CSV file in a folder as one load and propagate it to the star schema.

    Extracts must appear atomically: write them elsewhere and move them in. Each file name is loaded
    once. The warehouse's stored settings apply; a conflicting ``cleaning`` config is rejected.
    """
    resolve_cleaning_settings(warehouse, cleaning)

    def load_batch(target: Warehouse, batch: DataFrame) -> None:
        load_files(target, number_lines(batch, extract_folder))

    line_stream = scan_lines(create_file_stream_reader(warehouse.spark), extract_folder)
    return start_stream(line_stream, warehouse, "warehouse", load_batch, interval)


def load_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load the lines of complete files through all layers atomically, in file name order."""
    with warehouse.update():
        rejected = warehouse.append(
            staging.REJECTED_FILES, staging.rejected_files(lines)
        )
        staging.log_rejections(rejected)
        staged = warehouse.replace(
            staging.STAGING, staging.parse_accepted_records(lines, rejected)
        )
        silver_is_current = (
            merged_up_to(warehouse) == get_bronze_watermark(warehouse).last_id
        )
        appended = append_loads(warehouse, staged, "file_name", "line_no")
        merge_source = appended if silver_is_current else warehouse.read(BRONZE)
        if merge_source.inputFiles():
            changes = merge_silver(warehouse, merge_source)
            propagate_silver_changes(warehouse, read_silver_lines(warehouse), changes)


def _land_batch(warehouse: Warehouse, lines: DataFrame) -> None:
    records = lines.filter(f"NOT {staging.IS_HEADER}")
    well_formed = is_record("line_text")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            LANDED_LINES, staging.parse_records(records.filter(well_formed))
        ),
        lambda: warehouse.append(QUARANTINED_LINES, records.filter(~well_formed)),
    )


def _append_batch(warehouse: Warehouse, staged: DataFrame) -> None:
    append_rows(warehouse, staged, "load_no", "staged_id")
