"""Full build pipeline, from a directory of CSV extracts to a published star schema and KPI views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.views import publish_kpi_views
from tillhouse.layers.bronze import (
    BRONZE,
    append_load,
    get_bronze_watermark,
    import_history,
)
from tillhouse.layers.gold import rebuild_star, apply_canonical_names
from tillhouse.layers.settings import resolve_cleaning_settings, load_cleaning_settings
from tillhouse.layers.silver import SILVER, refresh_silver, read_silver_lines
from tillhouse.layers.staging import STAGING, load_staging, get_staging_fingerprint
from tillhouse.plans.metastore import register_warehouse
from tillhouse.quality.integrity import row_counts
from tillhouse.rules import Cleaning
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import STAR_TABLES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star

_RESUME_NOTE = "build.silver_awaiting_gold"


def build_warehouse(
    spark: SparkSession,
    extract_folder: str,
    warehouse_root: str,
    history_df: DataFrame | None = None,
    cleaning: Cleaning | None = None,
    schema_prefix: str | None = "",
) -> DataFrame:
    """Ingest the extracts as one load, rebuild silver and gold, and return the row counts.

    ``history_df`` backfills a new warehouse with historical raw rows. Each stage is published on
    completion, and the load is identified by a content fingerprint, so reruns never append it
    twice. Rejected files, key conflicts and order lines excluded from the fact table are logged
    and stored in the ``audit`` layer.

    The first load's ``cleaning`` config is persisted and applies to all later loads. Tables, views
    and reports are registered in the catalog under ``schema_prefix``. If it is ``None``, the KPI
    views exist only in the current session.
    """
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.update():
        resolve_cleaning_settings(warehouse, cleaning)
        warehouse.create(STAGING, BRONZE, SILVER, *STAR_TABLES)
        ingestion_jobs = [lambda: load_staging(warehouse, extract_folder)]
        if history_df is not None:
            ingestion_jobs.append(lambda: import_history(warehouse, history_df))
        staged_df, *_ = run_concurrently(spark, *ingestion_jobs)
    append_load(
        warehouse,
        staged_df,
        f"extracts-{get_staging_fingerprint(warehouse)}",
        position="line_no",
    )
    publish_kpi_views(rebuild_from_bronze(warehouse))
    if schema_prefix is not None:
        register_warehouse(warehouse, schema_prefix)
    return row_counts({"staging": staged_df, **loaded_tables(warehouse)})


def rebuild_from_bronze(warehouse: Warehouse, cleaning: Cleaning | None = None) -> Star:
    """Rebuild silver, then gold. If interrupted between the two, a rerun resumes at gold.

    Pass ``cleaning`` to change the cleaning settings of an existing warehouse.
    """
    cleaning = cleaning or load_cleaning_settings(warehouse)
    resume_marker = (
        f"bronze up to {get_bronze_watermark(warehouse).last_id}, {cleaning}"
    )
    if warehouse.note(_RESUME_NOTE) != resume_marker:
        with warehouse.update():
            refresh_silver(warehouse, warehouse.read(BRONZE), cleaning)
            warehouse.set_note(_RESUME_NOTE, resume_marker)
    order_lines_df = apply_canonical_names(read_silver_lines(warehouse))
    with warehouse.update():
        warehouse.set_note(_RESUME_NOTE, None)
        return rebuild_star(warehouse, order_lines_df)


def loaded_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return bronze, silver and the six star schema tables, keyed by name."""
    return {
        "bronze": warehouse.read(BRONZE),
        "silver": read_silver_lines(warehouse),
        **{table.name: warehouse.read(table) for table in STAR_TABLES},
    }
