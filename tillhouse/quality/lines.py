"""Data quality checks on typed order lines before they are published."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from tillhouse.functions.measures import line_count, total_profit, total_sales
from tillhouse.layers.product_names import canonical_name_evidence
from tillhouse.operators.joins import lookup
from tillhouse.rules import (
    BUSINESS_RULES,
    REQUIRED_FIELDS,
    has_invalid_value,
    with_load_outcome,
    with_invalid_flag,
)
from tillhouse.runtime import materialize
from tillhouse.schemas import FIELDS


def summarize_flags(
    lines: DataFrame, rules: Mapping[str, str] = BUSINESS_RULES
) -> DataFrame:
    """Return one row with counts of all lines, flagged lines and violations of each rule."""
    mismatches_df = canonical_name_evidence(lines).selectExpr(
        "coalesce(sum(mismatch_count), 0)"
    )
    counts_df = lines.select(
        count("*").alias("total_rows"),
        count_if(has_invalid_value(rules)).alias("invalid_value_rows"),
        *(
            expr(f"count_if({condition}) AS {rule}_rows")
            for rule, condition in rules.items()
        ),
    )
    return counts_df.select(
        "total_rows",
        "invalid_value_rows",
        mismatches_df.scalar().alias("name_mismatch_rows"),
        *(f"{rule}_rows" for rule in rules),
    )


def count_missing_values(lines: DataFrame) -> DataFrame:
    """Count nulls per field on all lines and on valid ones, and flag those that drop fact rows."""
    required = {
        "row_id",
        *(field for fields in REQUIRED_FIELDS.values() for field in fields),
    }
    stack_args = ", ".join(
        f"'{field}', count(*) - count({field}), count_if(valid AND {field} IS NULL), "
        f"{field in required}"
        for field in FIELDS
    )
    columns = "column_name, null_count, valid_null_count, is_required"
    return (
        with_invalid_flag(lines)
        .selectExpr("*", "NOT has_invalid_value AS valid")
        .selectExpr(f"stack({len(FIELDS)}, {stack_args}) AS ({columns})")
        .withColumn("passed", expr("NOT is_required OR valid_null_count = 0"))
    )


def reconcile_load(lines: DataFrame) -> DataFrame:
    """Return line count, sales and profit per load outcome, to account for rejected lines."""
    return (
        with_load_outcome(lines)
        .groupBy("outcome")
        .agg(line_count(), total_sales(), total_profit())
    )


def find_name_conflicts(lines: DataFrame) -> DataFrame:
    """For products with multiple names, return each name's line count and order date range."""
    name_stats_df = materialize(
        lines.dropna(subset=["product_id", "product_name"])
        .groupBy("product_id", "product_name")
        .agg(
            line_count(),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    counts_df = name_stats_df.groupBy("product_id").agg(count("*").alias("name_count"))
    return lookup(
        name_stats_df, counts_df.filter("name_count > 1"), ["product_id"], "inner"
    ).select(
        "product_id",
        "product_name",
        "name_count",
        "line_count",
        "first_order_date",
        "last_order_date",
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find lines that duplicate an earlier line in every field except the row ID.

    Lines are compared by a SHA-256 digest of their content, so long strings are never shuffled.
    """
    content_columns = ", ".join(field for field in FIELDS if field != "row_id")
    digest_expr = f"unhex(sha2(to_json(struct({content_columns})), 256)) AS digest"
    digests_df = materialize(
        lines.selectExpr("row_id", "order_id", "sales", digest_expr)
    )
    duplicates_df = (
        digests_df.groupBy("digest")
        .agg(F.min("row_id").alias("original_row_id"), count("*").alias("copy_count"))
        .filter("copy_count > 1")
    )
    return (
        lookup(digests_df, duplicates_df, ["digest"], "inner")
        .filter("row_id > original_row_id")
        .select("row_id", "original_row_id", "order_id", "sales", "copy_count")
    )
