"""Current-state tables that hold the most recently loaded version of each row id.

Bronze skips row ids it has already seen. For sources that send corrections under the same id,
these tables upsert the latest version instead. One holds raw text and the other typed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.text import is_blank
from tillhouse.layers.bronze import get_latest_rows_with_counts
from tillhouse.layers.silver import cast_fields
from tillhouse.operators.joins import prefilter
from tillhouse.operators.latest import latest_per_key
from tillhouse.rules import has_invalid_value
from tillhouse.runtime import materialize
from tillhouse.schemas import FIELD_TYPES, FIELDS, RAW_FIELDS, Table
from tillhouse.sources.warehouse import Warehouse

CURRENT_RAW = Table("bronze", "current_sales", RAW_FIELDS, key=("row_id",))
CURRENT_LINES = Table(
    "silver",
    "current_lines",
    {"bronze_id": "bigint", **FIELD_TYPES, "has_invalid_value": "boolean"},
    key=("row_id",),
)


def initialize_current_raw(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Initialize the raw current-state table from bronze history if it does not exist."""
    if not warehouse.has(CURRENT_RAW):
        warehouse.replace(CURRENT_RAW, get_latest_rows_with_counts(bronze))


def upsert_raw(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert the latest staged version of each row id and return it with its merge action.

    A staged row overwrites every field, even with nulls. ``unchanged`` rows are not rewritten.
    """
    rows_with_id = staged.filter(~is_blank("row_id"))
    row_struct = f"struct({', '.join(FIELDS)})"
    action = f"""
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN stored = {row_struct} THEN 'unchanged'
             ELSE 'updated' END
    """
    with warehouse.update():
        existing = prefilter(warehouse.read(CURRENT_RAW), rows_with_id, ["row_id"])
        changes = materialize(
            latest_per_key(rows_with_id, ["row_id"], ["load_no", "staged_id"])
            .join(
                existing.selectExpr("row_id", f"{row_struct} AS stored"),
                "row_id",
                "left",
            )
            .withColumn("merge_action", expr(action))
        )
        warehouse.merge(CURRENT_RAW, changes.filter("merge_action <> 'unchanged'"))
    return changes.drop("stored")


def upsert_typed(warehouse: Warehouse, bronze_rows: DataFrame) -> DataFrame:
    """Cast raw rows, flag invalid values, upsert by typed row id, and return the changes.

    A line is replaced only by one with a higher bronze id, so late or duplicate rows are safe.
    """
    lines = cast_fields(bronze_rows).filter("row_id IS NOT NULL")
    with warehouse.update():
        existing = prefilter(warehouse.read(CURRENT_LINES), lines, ["row_id"])
        changes = (
            latest_per_key(lines, ["row_id"], ["bronze_id"])
            .join(
                existing.selectExpr("row_id", "bronze_id AS stored_id"),
                "row_id",
                "left",
            )
            .filter("stored_id IS NULL OR bronze_id > stored_id")
            .withColumn("has_invalid_value", has_invalid_value())
            .withColumn(
                "merge_action", expr("if(stored_id IS NULL, 'inserted', 'replaced')")
            )
        )
        return warehouse.merge(CURRENT_LINES, changes)
