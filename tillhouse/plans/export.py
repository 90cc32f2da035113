"""Export the star schema as one denormalized table, for reporting tools that cannot join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.sizes import fits_broadcast, has_small_input
from tillhouse.schemas import DIMENSION_TABLES, LOCATION_FIELDS, MEASURE_FIELDS
from tillhouse.star import Star

EXPORT_NAME = "sales_flat"
MONTH_COLUMNS = ("year_number", "month_number")
ATTRIBUTES = (
    "full_date",
    *MONTH_COLUMNS,
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    *LOCATION_FIELDS,
    "product_id",
    "category",
    "sub_category",
    "product_name",
)


def denormalize_sales(star: Star) -> DataFrame:
    """Return every fact row with its dimension attributes, which are null for unmatched keys."""
    joined_df = star.lines(*ATTRIBUTES, how="left")
    return joined_df.selectExpr("row_id", "order_id", *ATTRIBUTES, *MEASURE_FIELDS)


def export_flat_sales(star: Star, output_folder: str) -> DataFrame:
    """Overwrite ``<output_folder>/sales_flat``, partitioned by year and month, and read it back.

    Rebalancing writes a small month to one file and splits a skewed month across tasks. If a
    dimension is too large to broadcast, its shuffle join already distributes the rows evenly. Each
    join task then writes one file per month, which avoids another shuffle of the full-width rows.
    """
    df = denormalize_sales(star)
    if has_small_input(star.fact) or all(
        fits_broadcast(star[dim]) for dim in DIMENSION_TABLES
    ):
        df = df.hint("rebalance", *MONTH_COLUMNS)
    path = f"{output_folder}/{EXPORT_NAME}"
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "STATIC")
        .partitionBy(*MONTH_COLUMNS)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)
