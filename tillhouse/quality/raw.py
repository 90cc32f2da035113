"""Checks on raw string data for problems that type conversion and loading would hide."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from tillhouse.functions.conversion import convert, to_integer
from tillhouse.functions.text import is_blank
from tillhouse.layers.bronze import get_latest_rows_with_counts
from tillhouse.layers.silver import cast_fields
from tillhouse.operators.joins import lookup, prefilter
from tillhouse.operators.latest import latest_per_key
from tillhouse.rules import LOADED, SUPERSEDED, with_load_outcome
from tillhouse.schemas import FIELD_TYPES, FIELDS

# The maximum length, in characters, that downstream systems accept per field.
DEFAULT_WIDTH = 255
FIELD_WIDTHS = {"postal_code": 50, "product_name": 500}


def profile_columns(
    raw_df: DataFrame, widths: Mapping[str, int] = FIELD_WIDTHS
) -> DataFrame:
    """Count null, blank, padded, distinct and over-length values per field in one pass.

    Rows are pre-aggregated by trimmed value, which distributes the exact distinct count across
    the cluster and reduces a frequent value to one row per task.
    """
    value_counts_df = (
        raw_df.unpivot([], list(FIELDS), "column_name", "text")
        .groupBy("column_name", expr("trim(text) AS value"))
        .agg(
            count("*").alias("uses"),
            expr("count_if(text <> trim(text)) AS padded_uses"),
        )
    )
    width_cases = " ".join(
        f"WHEN '{field}' THEN {widths.get(field, DEFAULT_WIDTH)}" for field in FIELDS
    )
    is_too_long = f"length(value) > CASE column_name {width_cases} END"
    # A zero-count row per field keeps every field in the profile even if the table is empty.
    placeholder_df = raw_df.sparkSession.sql(
        "SELECT explode(split(:fields, ',')) AS column_name, 0L AS uses",
        args={"fields": ",".join(FIELDS)},
    )
    return (
        value_counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr("sum(if(value IS NULL, uses, 0)) AS null_count"),
            expr("sum(if(value = '', uses, 0)) AS blank_count"),
            expr("sum(if(value <> '', padded_uses, 0)) AS padded_count"),
            expr("count_if(value <> '') AS distinct_count"),
            expr("max(length(value)) AS max_length"),
            expr(f"sum(if({is_too_long}, uses, 0)) AS too_long_count"),
        )
    )


def find_conversion_failures(
    bronze_df: DataFrame, types: Mapping[str, str] = FIELD_TYPES
) -> DataFrame:
    """Count non-blank values that would convert to null, grouped by field and raw value."""
    fields = [field for field, sql_type in types.items() if sql_type != "string"]
    converted_df = bronze_df.withColumns(
        {f"typed_{f}": convert(f, types[f]) for f in fields}
    )
    stack_args = ", ".join(
        f"'{f}', if(typed_{f} IS NULL, trim({f}), NULL)" for f in fields
    )
    return (
        converted_df.selectExpr(
            "bronze_id",
            f"stack({len(fields)}, {stack_args}) AS (column_name, raw_value)",
        )
        .filter("raw_value <> ''")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"), F.min("bronze_id").alias("first_bronze_id"))
    )


def find_colliding_row_ids(bronze_df: DataFrame) -> DataFrame:
    """Find row IDs that multiple raw strings, such as ``7`` and ``07``, convert to."""
    return (
        bronze_df.groupBy(expr("row_id AS spelling"))
        .agg(count("*").alias("uses"), F.max("bronze_id").alias("last_use"))
        .withColumn("row_id", to_integer("spelling"))
        .filter("row_id IS NOT NULL")
        .groupBy("row_id")
        .agg(
            count("*").alias("spelling_count"),
            F.sum("uses").alias("bronze_rows"),
            F.max("last_use").alias("latest_bronze_id"),
        )
        .filter("spelling_count > 1")
    )


def find_ignored_corrections(staged_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Find the fields where a redelivered row differs from the existing row that bronze keeps."""
    compared_fields = [field for field in FIELDS if field != "row_id"]
    content_struct = f"struct({', '.join(compared_fields)})"
    stored_df = get_latest_rows_with_counts(
        prefilter(bronze_df, staged_df, ["row_id"])
    ).selectExpr("row_id", "bronze_id", f"{content_struct} AS stored")
    stack_args = ", ".join(
        f"'{field}', stored.{field}, {field}" for field in compared_fields
    )
    return (
        lookup(staged_df, stored_df, ["row_id"], "inner")
        .filter(f"stored <> {content_struct}")
        .selectExpr(
            "staged_id",
            "row_id",
            "bronze_id",
            f"stack({len(compared_fields)}, {stack_args}) AS (column_name, bronze_value, staged_value)",
        )
        .filter("bronze_value IS DISTINCT FROM staged_value")
        .select(
            "staged_id",
            "row_id",
            "column_name",
            "bronze_id",
            "bronze_value",
            "staged_value",
        )
    )


def reconcile_history(bronze_df: DataFrame) -> DataFrame:
    """Count the bronze rows that a build would load, and those it would drop at each step.

    The counts sum to the bronze row count, and ``loaded`` equals the fact table's row count.
    """
    typed_df = with_load_outcome(
        cast_fields(bronze_df.selectExpr("*", "row_id AS spelling"))
    )
    outcome = (
        when(is_blank("spelling"), "missing_row_id")
        .when(isnull("row_id"), "unusable_row_id")
        .otherwise(col("outcome"))
    )
    classified_df = typed_df.select(
        "spelling", "bronze_id", "row_id", outcome.alias("outcome")
    )
    counts_by_id_df = (
        latest_per_key(
            classified_df, ["spelling"], ["bronze_id"], count("*").alias("versions")
        )
        .groupBy("row_id", "outcome")
        .agg(
            F.sum("versions").alias("versions"),
            expr("if(outcome = 'missing_row_id', sum(versions), count(*)) AS kept"),
        )
        .withColumn("outranked", expr(f"if(outcome = '{LOADED}', kept - 1, 0)"))
    )
    outcome_counts_expr = f"""
        stack(
            3,
            outcome, kept - outranked,
            'older_version', versions - kept,
            '{SUPERSEDED}', outranked
        ) AS (outcome, row_count)
    """
    return (
        counts_by_id_df.selectExpr(outcome_counts_expr)
        .groupBy("outcome")
        .agg(F.sum("row_count").alias("row_count"))
        .filter("row_count > 0")
    )
