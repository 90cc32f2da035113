"""End-to-end jobs that run on a directory of input tables.

Jobs write to a temporary location unless a warehouse ``root`` is given.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillhouse.layers import bronze, gold
from tillhouse.plans import (
    build,
    compaction,
    export,
    metastore,
    monthly,
    reports,
    revisions,
)
from tillhouse.runtime import create_temp_dir, new_scratch_path
from tillhouse.schemas import (
    BRONZE_SALES,
    DIM_DATE,
    EXTRACT_LINES,
    FACT_SALES,
    ORDER_LINES,
)
from tillhouse.sources.extracts import write_extracts
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star


def warehouse_full_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build a warehouse from the history and archived extracts; return each table's row count."""
    landing_dir = create_temp_dir(spark, "extracts")
    write_extracts(read_table(spark, data_dir, EXTRACT_LINES), landing_dir)
    history_df = read_table(spark, data_dir, BRONZE_SALES)
    # Don't register a temporary warehouse: its catalog objects would outlive the data.
    location = Warehouse(spark, root).root
    prefix = None if root is None else ""
    return build.build_warehouse(
        spark, landing_dir, location, history_df, schema_prefix=prefix
    )


def analytics_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every standard report and return their numbers, names and row counts."""
    return reports.run_reports(
        Star.in_folder(spark, data_dir), new_scratch_path(spark, "reports")
    )


def star_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized star schema, partitioned by year and month, and read it back."""
    star = Star.in_folder(spark, data_dir)
    return export.export_flat_sales(star, new_scratch_path(spark, "export"))


def raw_to_monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly KPIs directly from the bronze history."""
    return monthly.kpis_from_history(read_table(spark, data_dir, BRONZE_SALES))


def monthly_kpi_restatement(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Restate the months affected by the typed order lines and return their old and new KPIs."""
    warehouse = Warehouse(spark, root)
    star = Star.in_folder(spark, data_dir)
    if not warehouse.has(monthly.MONTHLY_FIGURES):
        monthly.store_monthly_figures(warehouse, star)
    return monthly.restate_months(
        warehouse, star, read_table(spark, data_dir, ORDER_LINES)
    )


def monthly_kpi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's KPIs as of every load date on which they changed."""
    return revisions.kpi_revisions(read_table(spark, data_dir, BRONZE_SALES))


def lasting_sql_reports(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    schema_prefix: str | None = None,
) -> DataFrame:
    """Query the SQL reports from another session before and after merging the typed order lines.

    The star schema is registered once, by default in catalog schemas named after its warehouse.
    """
    warehouse = Warehouse(spark, root)
    if schema_prefix is None:
        schema_prefix = f"warehouse_{zlib.crc32(warehouse.root.encode()):08x}_"
    gold.import_star(warehouse, Star.in_folder(spark, data_dir))
    metastore.register_warehouse(warehouse, schema_prefix)
    session = metastore.create_analyst_session(spark, schema_prefix)
    path = create_temp_dir(spark, "read")

    def snapshot_reports(stage: str) -> None:
        reports_df = metastore.query_standard_reports(session)
        reports_df.select(lit(stage).alias("stage"), "*").write.mode("append").parquet(
            path
        )

    snapshot_reports("before")
    gold.merge_into_star(warehouse, read_table(spark, data_dir, ORDER_LINES))
    snapshot_reports("after")
    return spark.read.parquet(path)


def warehouse_compaction(
    spark: SparkSession, data_dir: str, root: str | None = None, loads: int = 24
) -> DataFrame:
    """Compact the bronze and fact tables; return monthly stats with file counts before and after.

    Missing tables are imported first, split into small files to simulate ``loads`` separate loads.
    """
    warehouse = Warehouse(spark, root)

    def simulate_loads(df: DataFrame) -> DataFrame:
        return df.repartition(loads * max(len(df.inputFiles()), 1), df.columns[0])

    with warehouse.update():
        bronze.import_history(
            warehouse, simulate_loads(read_table(spark, data_dir, BRONZE_SALES))
        )
        if not warehouse.has(FACT_SALES):
            warehouse.replace(DIM_DATE, read_table(spark, data_dir, DIM_DATE))
            warehouse.replace(
                FACT_SALES, simulate_loads(read_table(spark, data_dir, FACT_SALES))
            )
    before_df = compaction.summarize_files_by_month(warehouse).alias("old")
    compaction.compact_tables(warehouse)
    same_month = expr(
        "old.table_name = new.table_name AND old.month_start <=> new.month_start"
    )
    return (
        compaction.summarize_files_by_month(warehouse)
        .alias("new")
        .join(before_df, same_month)
        .selectExpr(
            "new.* EXCEPT (files)",
            "old.files AS files_before",
            "new.files AS files_after",
        )
    )
