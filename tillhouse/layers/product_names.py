"""Canonical product names, name history, and groups of product ids linked by shared names.

After a product is renamed, orders contain both the old and new names for a while. The canonical
name of a product is the one on its most recent order line, whether or not that line is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.versions import VALIDITY_COLUMNS, versions
from tillhouse.runtime import materialize
from tillhouse.schemas import Table

NAME_HISTORY = Table(
    "silver",
    "product_name_history",
    {
        "product_id": "string",
        "version_no": "int",
        "product_name": "string",
        **VALIDITY_COLUMNS,
    },
)


def get_recency_columns(lines_df: DataFrame) -> list[str]:
    """Return the columns that sort lines by recency. ``bronze_id``, if present, breaks ties."""
    return [
        column
        for column in ("order_date", "row_id", "bronze_id")
        if column in lines_df.columns
    ]


def canonical_names(lines_df: DataFrame) -> DataFrame:
    """Return each ``product_id`` with its ``canonical_product_name``, which may be null."""
    order_cols = get_recency_columns(lines_df)
    product_lines_df = lines_df.filter("product_id IS NOT NULL").select(
        "product_id", "product_name", *order_cols
    )
    latest_df = latest_per_key(product_lines_df, ["product_id"], order_cols)
    return latest_df.selectExpr("product_id", "product_name AS canonical_product_name")


def canonical_name_evidence(lines_df: DataFrame) -> DataFrame:
    """Return each product's canonical name, its source line, and the number of mismatched lines.

    Lines are pre-aggregated by name to avoid joining the canonical name back to them.
    """
    order_cols = get_recency_columns(lines_df)
    product_lines_df = lines_df.filter("product_id IS NOT NULL").select(
        "product_id", "product_name", *order_cols
    )
    per_name_df = latest_per_key(
        product_lines_df,
        ["product_id", "product_name"],
        order_cols,
        count("*").alias("name_lines"),
    )
    per_product_df = latest_per_key(
        per_name_df,
        ["product_id"],
        order_cols,
        F.sum("name_lines").alias("line_count"),
        expr("sum(name_lines) FILTER (WHERE product_name IS NOT NULL) AS named_lines"),
    )
    return per_product_df.selectExpr(
        "product_id",
        "product_name AS canonical_product_name",
        "order_date AS named_on",
        "row_id AS source_row_id",
        "line_count",
        "if(product_name IS NULL, 0, named_lines - name_lines) AS mismatch_count",
    )


def build_name_history(lines_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of product names, ignoring lines with a null name."""
    named_df = lines_df.filter("product_name IS NOT NULL")
    return versions(
        named_df, "product_id", ["product_name"], day="order_date", within_day="row_id"
    )


def find_identity_groups(lines_df: DataFrame) -> DataFrame:
    """Find the connected components of product ids linked by shared names.

    Each id is linked only to the smallest id for each of its names, so the edge count stays linear
    rather than quadratic when many ids share a placeholder name.
    """
    id_name_pairs_df = materialize(
        lines_df.filter("product_id IS NOT NULL")
        .select("product_id", "product_name")
        .distinct()
    )
    min_ids_df = id_name_pairs_df.groupBy("product_name").agg(
        F.min("product_id").alias("first_id")
    )
    edges_df = lookup(id_name_pairs_df, min_ids_df, ["product_name"])
    components_df = connected_components(edges_df, "product_id", "first_id").toDF(
        "product_id", "root"
    )

    # Each name belongs to exactly one group, so count it once, on its smallest id.
    members_df = (
        edges_df.groupBy("product_id")
        .agg(expr("count_if(product_id = first_id) AS own_names"))
        .join(components_df, "product_id", "left")
        .selectExpr("product_id", "coalesce(root, product_id) AS group_id", "own_names")
    )
    group_sizes_df = members_df.groupBy("group_id").agg(
        count("*").alias("id_count"), F.sum("own_names").alias("name_count")
    )
    joined_df = lookup(members_df, group_sizes_df, ["group_id"], "inner")
    return joined_df.select("product_id", "group_id", "id_count", "name_count")
