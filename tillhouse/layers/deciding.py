"""Survivorship: the order lines that supply each customer's and product's attributes.

The latest line is the survivor. Storing it lets a load be compared with one row per member instead
of the member's full history, which is rescanned only if the survivor itself is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.sets import union_all
from tillhouse.runtime import materialize
from tillhouse.schemas import Table, get_field_types
from tillhouse.sources.warehouse import DELETED, INSERTED, Warehouse

NAME = "name"
PRODUCT = "product"
CUSTOMER = "customer"
_IS_STAR_ELIGIBLE = "row_id IS NOT NULL AND NOT has_invalid_value"
# Per role: the member id column, the eligibility filter, and the attributes the survivor supplies.
ROLES = {
    NAME: ("product_id", "true", ("product_name",)),
    PRODUCT: ("product_id", _IS_STAR_ELIGIBLE, ("category", "sub_category")),
    CUSTOMER: ("customer_id", _IS_STAR_ELIGIBLE, ("customer_name", "segment")),
}
_KEY = ["member_id", "role"]
_RECENCY_COLUMNS = {**get_field_types("order_date", "row_id"), "bronze_id": "bigint"}
SURVIVOR_LINES = Table(
    "state",
    "deciding_lines",
    {
        **dict.fromkeys(_KEY, "string"),
        **_RECENCY_COLUMNS,
        "attributes": "array<string>",
    },
    key=tuple(_KEY),
)


def deciding_lines(lines: DataFrame) -> DataFrame:
    """Return the survivor for each member and role, given all typed and flagged ``lines``."""
    return latest_per_key(_build_candidates(lines), _KEY, _RECENCY_COLUMNS)


def get_survivor_attributes(survivors: DataFrame, role: str) -> DataFrame:
    """Return each member's id and attributes for ``role``, using the order-line column names."""
    id_col, _, attributes = ROLES[role]
    attribute_exprs = (
        f"attributes[{index}] AS {name}" for index, name in enumerate(attributes)
    )
    return survivors.filter(col("role") == role).selectExpr(
        f"member_id AS {id_col}", *attribute_exprs
    )


def update_survivors(
    warehouse: Warehouse, existing: DataFrame, incoming: DataFrame, replaced: DataFrame
) -> DataFrame:
    """Update survivors for ``incoming`` lines that supersede the ``replaced`` lines in ``existing``.

    Returns the rows of all affected members, with their ``old_attributes``.
    """
    added = _build_candidates(incoming)
    removed = _build_candidates(replaced)
    affected_keys = union_all([added, removed]).select(*_KEY)
    old_survivors = materialize(
        filter_by_keys(warehouse.read(SURVIVOR_LINES), affected_keys, _KEY)
    )
    replaced_ids = replaced.select("bronze_id")
    candidates = [added, old_survivors.join(replaced_ids, "bronze_id", "left_anti")]
    if not (
        stale_survivors := old_survivors.join(replaced_ids, "bronze_id", "left_semi")
    ).isEmpty():
        history = _build_candidates(
            existing.join(replaced_ids, "bronze_id", "left_anti")
        )
        candidates.append(filter_by_keys(history, stale_survivors, _KEY))
    old_values = old_survivors.selectExpr(
        *_KEY, "bronze_id AS old_id", "attributes AS old_attributes"
    )
    comparison = materialize(
        latest_per_key(union_all(candidates), _KEY, _RECENCY_COLUMNS).join(
            old_values, _KEY, "full"
        )
    )
    action = f"""
        CASE WHEN old_id IS NULL THEN '{INSERTED}' WHEN bronze_id IS NULL THEN '{DELETED}'
        ELSE 'replaced' END AS merge_action"""
    changed = comparison.filter("bronze_id IS DISTINCT FROM old_id")
    warehouse.merge(SURVIVOR_LINES, changed.selectExpr("*", action))
    return comparison.filter("bronze_id IS NOT NULL")


def _build_candidates(lines: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"if({is_eligible}, {id_col}, NULL), '{role}', array({', '.join(attributes)})"
        for role, (id_col, is_eligible, attributes) in ROLES.items()
    )
    stack_expr = f"stack({len(ROLES)}, {stack_args}) AS (member_id, role, attributes)"
    return lines.selectExpr(stack_expr, *_RECENCY_COLUMNS).filter(
        "member_id IS NOT NULL"
    )
