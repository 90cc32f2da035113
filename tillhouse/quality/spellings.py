"""Detect values that differ only in case and normalize them to a canonical spelling.

Spark string comparisons are case-sensitive. A team migrating from a case-insensitive database
would otherwise see one customer or city split into several.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_first,
    expr,
    first,
    row_number,
)

from tillhouse.functions.text import folded
from tillhouse.operators.joins import lookup, lookup_all, prefilter
from tillhouse.operators.sets import union_all
from tillhouse.runtime import materialize, run_concurrently
from tillhouse.schemas import TEXT_FIELDS, Table
from tillhouse.sources.warehouse import Warehouse

KEY_AND_NAME_COLUMNS = (
    "customer_id",
    "product_id",
    "product_name",
    "ship_mode",
    "city",
    "state",
)

_VALUE_KEY = ["column_name", "folded_value"]
AGREED_SPELLINGS = Table(
    "silver",
    "agreed_spellings",
    dict.fromkeys([*_VALUE_KEY, "usual_spelling"], "string"),
    sought=("folded_value",),
)


def find_case_variants(
    lines_df: DataFrame, columns: Sequence[str] = KEY_AND_NAME_COLUMNS
) -> DataFrame:
    """Find values with multiple case variants, along with the most frequent spelling of each."""
    return _summarize_spellings(_count_spellings(lines_df, columns)).filter(
        "spelling_count > 1"
    )


def normalize_spellings(
    lines_df: DataFrame, columns: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Normalize values in ``columns`` (default: all text fields) to the most frequent spelling."""
    spellings_df = materialize(_count_spellings(lines_df, columns))
    canonical_df = (
        _summarize_spellings(spellings_df)
        .filter("spelling_count > 1")
        .select(*_VALUE_KEY, "usual_spelling")
    )
    return _apply_canonical_spellings(
        lines_df, lookup(spellings_df, canonical_df, _VALUE_KEY, "inner")
    )


def register_and_apply_spellings(
    warehouse: Warehouse, lines_df: DataFrame
) -> DataFrame:
    """Apply the warehouse's canonical spellings so that text values stay consistent across loads.

    A new value is registered with its most frequent spelling in ``lines_df``. A single ranking
    of each value's distinct spellings finds both the new values and the spellings to replace.
    """
    spellings_df = _count_spellings(lines_df, TEXT_FIELDS)
    with warehouse.update():
        if warehouse.layout(AGREED_SPELLINGS).folders:
            spellings_df = materialize(spellings_df)
            existing_df = prefilter(
                warehouse.read(AGREED_SPELLINGS), spellings_df, ["folded_value"]
            )
            registered_df = existing_df.withColumnRenamed("usual_spelling", "spelling")
            spellings_df = union_all([spellings_df, registered_df])
        # Registered spellings have a null ``uses`` count, so they rank first.
        rank_window = Window.partitionBy("folded_value", "column_name").orderBy(
            desc_nulls_first("uses"), "spelling"
        )
        running_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ranked_df = spellings_df.select(
            "*",
            first("spelling").over(running_window).alias("usual_spelling"),
            (row_number().over(running_window) == 1).alias("is_new"),
        )
        changes_df = materialize(
            ranked_df.filter(
                "uses IS NOT NULL AND (is_new OR spelling <> usual_spelling)"
            ).selectExpr(
                *AGREED_SPELLINGS.columns, "if(is_new, NULL, spelling) AS spelling"
            )
        )
        normalized_df, _ = run_concurrently(
            warehouse.spark,
            lambda: _apply_canonical_spellings(lines_df, changes_df),
            lambda: warehouse.append(
                AGREED_SPELLINGS, changes_df.filter("spelling IS NULL")
            ),
        )
    return normalized_df


def _apply_canonical_spellings(
    lines_df: DataFrame, spellings_df: DataFrame
) -> DataFrame:
    """Replace case variants with their canonical spelling.

    Only non-canonical spellings are joined back. They are normally few enough to broadcast.
    """
    replacements_df = materialize(
        spellings_df.filter("spelling <> usual_spelling").select(
            "column_name", "spelling", "usual_spelling"
        )
    )
    columns = sorted(
        name for (name,) in replacements_df.select("column_name").distinct().collect()
    )

    def get_replacements(column: str) -> DataFrame:
        mapping_df = replacements_df.filter(col("column_name") == column)
        return mapping_df.selectExpr(
            f"spelling AS {column}", f"usual_spelling AS _usual_{column}"
        )

    return (
        lookup_all(
            lines_df, [(get_replacements(column), [column]) for column in columns]
        )
        .withColumns(
            {column: coalesce(f"_usual_{column}", column) for column in columns}
        )
        .selectExpr(*lines_df.columns)
    )


def _count_spellings(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        lines_df.unpivot([], list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("uses"))
        .withColumn("folded_value", folded("spelling"))
    )


def _summarize_spellings(spellings_df: DataFrame) -> DataFrame:
    return spellings_df.groupBy(*_VALUE_KEY).agg(
        count("*").alias("spelling_count"),
        F.sum("uses").alias("line_count"),
        expr("min_by(spelling, struct(-uses, spelling)) AS usual_spelling"),
    )
