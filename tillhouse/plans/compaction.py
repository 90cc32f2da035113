"""Compact the small files left by loads into larger ones, partitioned by month and sorted by date.

Monthly partitions let a report on a date range read only the relevant files. The compacted data is
verified against the original by checksum and then committed atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    expr,
    format_string,
    isnull,
    lit,
    trunc,
    when,
    year,
)

from tillhouse.layers.bronze import BRONZE
from tillhouse.operators.joins import lookup
from tillhouse.operators.sets import union_all
from tillhouse.quality.integrity import IntegrityError
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import FACT_SALES, MONEY_TOTAL, Table
from tillhouse.sources.warehouse import MONTH, UNDATED, Warehouse
from tillhouse.star import Star

ROWS_PER_FILE = 4_000_000
# Tables that grow with every load, as display name -> (table, ID column).
GROWING_TABLES = {"bronze": (BRONZE, "bronze_id"), "fact_sales": (FACT_SALES, "row_id")}


def compact_tables(warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact bronze by load date and the fact table by order date, without changing any rows.

    Tables with no new loads since their last compaction are skipped.
    """
    for table, row_id in GROWING_TABLES.values():
        with warehouse.update():
            layout, original_df = warehouse.layout(table), warehouse.read(table)
            if len(layout.folders) == len(layout.by_month):
                continue
            dated_df = _with_day(warehouse, table, original_df)
            warehouse.replace_by_month(
                table, _in_files(dated_df, row_id, rows_per_file)
            )
            tasks = (
                _compute_checksum(df).first
                for df in (original_df, warehouse.read(table))
            )
            old_checksum, new_checksum = run_concurrently(warehouse.spark, *tasks)
            if old_checksum != new_checksum:
                raise IntegrityError(
                    f"Consolidating {table.path} would have changed its rows"
                )


def summarize_files_by_month(warehouse: Warehouse) -> DataFrame:
    """Return the row count, ID range, total sales and data file count per table and month."""

    def summarize_table(name: str, table: Table, row_id: str) -> DataFrame:
        stored_df = warehouse.read_files(table)
        sales_expr = "sales" if table is FACT_SALES else "NULL"
        return (
            _with_day(warehouse, table, stored_df)
            .groupBy(
                lit(name).alias("table_name"),
                trunc("day", "month").alias("month_start"),
            )
            .agg(
                count("*").alias("row_count"),
                F.min(row_id).alias("min_id"),
                F.max(row_id).alias("max_id"),
                expr(f"CAST(sum({sales_expr}) AS {MONEY_TOTAL}) AS total_sales"),
                count_distinct("file_path").alias("files"),
            )
        )

    return union_all(
        summarize_table(name, *entry) for name, entry in GROWING_TABLES.items()
    )


def _with_day(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    if table is BRONZE:
        return rows.withColumn("day", col("load_timestamp").cast("date"))
    dated_df = Star.in_warehouse(warehouse).describe(rows, "full_date", how="left")
    return dated_df.withColumnRenamed("full_date", "day")


def _in_files(rows: DataFrame, row_id: str, rows_per_file: int) -> DataFrame:
    """Repartition each month into date-ordered files. A high-volume day may span several files."""
    month = format_string("%04d-%02d", year("day"), F.month("day"))
    keys = {
        MONTH: when(isnull("day"), UNDATED).otherwise(month),
        "day": coalesce(dayofmonth("day"), lit(0)),
    }
    rows = rows.withColumns(keys)
    running_count = F.sum(count("*")).over(Window.partitionBy(MONTH).orderBy("day"))
    days_df = rows.groupBy(*keys).agg(
        count("*").alias("day_rows"), running_count.alias("so_far")
    )
    bucket = expr(
        f"(so_far - day_rows + pmod(xxhash64({row_id}), day_rows)) DIV {rows_per_file}"
    )
    joined_df = lookup(rows, days_df, list(keys), "inner")
    return joined_df.repartition(MONTH, bucket).sortWithinPartitions(
        MONTH, "day", row_id
    )


def _compute_checksum(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(38, 0)))")
