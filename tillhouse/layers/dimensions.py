"""Build and maintain the star schema's five dimensions and their surrogate keys.

Members are derived from valid lines only. When a customer's or product's lines have conflicting
attribute values, the most recent line is used and the conflict is reported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, expr, lit

from tillhouse.functions.dates import calendar_attributes
from tillhouse.layers.product_names import get_recency_columns
from tillhouse.operators.joins import push_down_key_filter
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.ranking import number_rows
from tillhouse.operators.sets import union_all, anti_join_null_safe
from tillhouse.operators.versions import VALIDITY_COLUMNS, versions
from tillhouse.rules import filter_valid_lines, with_invalid_flag
from tillhouse.runtime import materialize, run_concurrently
from tillhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_SHIP_MODE,
    LOCATION_FIELDS,
    Table,
    get_field_types,
)
from tillhouse.sources.warehouse import INSERTED, Warehouse

log = logging.getLogger(__name__)

CUSTOMER_HISTORY = Table(
    "silver",
    "customer_history",
    {
        "customer_id": "string",
        "version_no": "int",
        **get_field_types("customer_name", "segment"),
        **VALIDITY_COLUMNS,
    },
)


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is derived from order lines.

    ``stable_attributes`` are expected to be the same on all lines of a member.
    """

    table: Table
    natural_key: tuple[str, ...]
    members: Callable[[DataFrame], DataFrame]
    stable_attributes: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.table.key[0]

    @property
    def attributes(self) -> list[str]:
        return [
            name
            for name in self.table.columns
            if name not in (self.key, *self.natural_key)
        ]

    @property
    def conflict_table(self) -> Table:
        columns = {
            "natural_key": "string",
            "variant_count": "bigint",
            "line_count": "bigint",
        }
        return Table("audit", f"{self.table.name}_conflicts", columns)


def customer_members(lines: DataFrame) -> DataFrame:
    order_by = get_recency_columns(lines)
    lines_with_id = filter_valid_lines(lines).filter("customer_id IS NOT NULL")
    candidates = lines_with_id.select(
        "customer_id", "customer_name", "segment", *order_by
    )
    return latest_per_key(candidates, ["customer_id"], order_by).drop(*order_by)


def product_members(lines: DataFrame) -> DataFrame:
    """Return each product's latest categories from valid lines and latest name from any line."""
    order_by = get_recency_columns(lines)
    columns = ("product_id", "category", "sub_category", "product_name", *order_by)
    candidates = (
        with_invalid_flag(lines)
        .filter("product_id IS NOT NULL")
        .selectExpr(*columns, "NOT has_invalid_value AS valid")
    )
    latest_name = expr(
        f"max_by(product_name, struct({', '.join(order_by)})) AS latest_name"
    )
    return (
        latest_per_key(candidates, ["product_id"], ["valid", *order_by], latest_name)
        .filter("valid")
        .selectExpr(
            "product_id", "category", "sub_category", "latest_name AS product_name"
        )
    )


def location_members(lines: DataFrame) -> DataFrame:
    return (
        filter_valid_lines(lines)
        .filter("country IS NOT NULL")
        .select(*LOCATION_FIELDS)
        .distinct()
    )


def ship_mode_members(lines: DataFrame) -> DataFrame:
    return filter_valid_lines(lines).select("ship_mode").dropna().distinct()


def date_members(lines: DataFrame) -> DataFrame:
    """Return the distinct order dates with their calendar attributes, keyed as YYYYMMDD."""
    dates = (
        filter_valid_lines(lines)
        .selectExpr("order_date AS full_date")
        .dropna()
        .distinct()
    )
    return dates.withColumns(calendar_attributes("full_date"))


CUSTOMER = Dimension(
    DIM_CUSTOMER, ("customer_id",), customer_members, ("customer_name", "segment")
)
PRODUCT = Dimension(
    DIM_PRODUCT, ("product_id",), product_members, ("category", "sub_category")
)
LOCATION = Dimension(DIM_LOCATION, LOCATION_FIELDS, location_members)
SHIP_MODE = Dimension(DIM_SHIP_MODE, ("ship_mode",), ship_mode_members)
DATE = Dimension(DIM_DATE, ("date_key",), date_members)
DIMENSIONS = (CUSTOMER, PRODUCT, LOCATION, SHIP_MODE, DATE)


def with_keys(members: DataFrame, dimension: Dimension, offset: int = 0) -> DataFrame:
    """Assign consecutive surrogate keys, starting at ``offset + 1``, to members without one.

    Keys are assigned in natural key order, so the result is deterministic.
    """
    key = dimension.key
    if key in dimension.natural_key:
        return members
    if key not in members.columns:
        members = members.selectExpr("*", f"bigint(NULL) AS {key}")
    numbered = number_rows(
        members, [asc_nulls_first(key), *dimension.natural_key], "position"
    )
    return numbered.withColumn(key, coalesce(key, col("position") + offset)).drop(
        "position"
    )


def find_attribute_conflicts(
    lines: DataFrame, dimensions: Sequence[Dimension] = (CUSTOMER, PRODUCT)
) -> DataFrame:
    """Return the ids whose valid lines have more than one combination of stable attributes."""

    def count_lines_per_variant(dimension: Dimension) -> DataFrame:
        lines_with_id = filter_valid_lines(lines).dropna(
            subset=list(dimension.natural_key)
        )
        by_variant = lines_with_id.groupBy(
            *dimension.natural_key, *dimension.stable_attributes
        )
        return by_variant.agg(F.count("*").alias("lines"))

    return union_all(
        _conflicts(count_lines_per_variant(dimension), dimension)
        for dimension in dimensions
    )


def customer_history(lines: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of the names and segments the customer dimension overwrites."""
    attributes = CUSTOMER.stable_attributes
    return versions(
        filter_valid_lines(lines), "customer_id", attributes, "order_date", "row_id"
    )


def rebuild_dimension(
    warehouse: Warehouse, dimension: Dimension, lines: DataFrame
) -> DataFrame:
    """Rebuild a dimension from ``lines``, with surrogate keys starting at 1, and return it.

    Ids with conflicting attributes are written to ``audit/<dimension>_conflicts``. Both outputs
    share a single scan of the lines.
    """
    if dimension.stable_attributes:
        lines = materialize(_get_latest_variants(lines, dimension))
    with warehouse.update():
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                dimension.table, with_keys(dimension.members(lines), dimension)
            ),
            lambda: _report_conflicts(warehouse, dimension, lines),
        )
    return warehouse.read(dimension.table)


def reserve_keys(warehouse: Warehouse, dimension: Dimension, max_key: int) -> None:
    """Prevent new members from using keys up to ``max_key``, such as those referenced by facts."""
    warehouse.set_note(_reserved_keys_property(dimension), max_key)


def add_members(
    warehouse: Warehouse, dimension: Dimension, lines: DataFrame
) -> DataFrame:
    """Insert the members in ``lines`` that are missing from the dimension, and return them."""
    with warehouse.update():
        existing = warehouse.read(dimension.table)
        if dimension.stable_attributes:
            existing = push_down_key_filter(existing, lines, *dimension.natural_key)
        new_members = anti_join_null_safe(
            dimension.members(lines), existing, dimension.natural_key
        )
        return _merge_members(
            warehouse, dimension, new_members.withColumn("merge_action", lit(INSERTED))
        )


def upsert_members(
    warehouse: Warehouse, dimension: Dimension, lines: DataFrame
) -> DataFrame:
    """Insert new customers or products and overwrite the attributes of existing ones (SCD Type 1).

    Existing members keep their surrogate keys, so the fact table's foreign keys stay valid.
    Returns the changes.
    """
    return overwrite_members(warehouse, dimension, dimension.members(lines))


def overwrite_members(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Like :func:`upsert_members`, but takes precomputed members instead of order lines."""
    attributes = f"struct({', '.join(dimension.attributes)})"
    is_new = f"{dimension.key} IS NULL"
    with warehouse.update():
        existing = push_down_key_filter(
            warehouse.read(dimension.table), members, *dimension.natural_key
        )
        existing = existing.selectExpr(
            dimension.key, *dimension.natural_key, f"{attributes} AS stored_attributes"
        )
        changes = (
            members.join(existing, list(dimension.natural_key), "left")
            .filter(f"{is_new} OR {attributes} <> stored_attributes")
            .withColumn("merge_action", expr(f"if({is_new}, '{INSERTED}', 'updated')"))
            .drop("stored_attributes")
        )
        return _merge_members(warehouse, dimension, changes)


def _merge_members(
    warehouse: Warehouse, dimension: Dimension, changes: DataFrame
) -> DataFrame:
    changes, key = materialize(changes), dimension.key
    if key in dimension.natural_key:
        return warehouse.merge(dimension.table, changes)
    if changes.filter(f"merge_action = '{INSERTED}'").isEmpty():
        existing_keys = col(key) if key in changes.columns else lit(None)
        return warehouse.merge(dimension.table, changes.withColumn(key, existing_keys))
    # File statistics prune files that hold only reserved keys, so finding the max key stays cheap.
    max_reserved_key = warehouse.note(_reserved_keys_property(dimension), 0)
    recent_members = warehouse.read(dimension.table).filter(
        f"{key} > {max_reserved_key}"
    )
    max_key = max(recent_members.agg(F.max(key)).first()[0] or max_reserved_key, 0)
    reserve_keys(warehouse, dimension, max_key)
    return warehouse.merge(dimension.table, with_keys(changes, dimension, max_key))


def _reserved_keys_property(dimension: Dimension) -> str:
    return f"{dimension.table.name}.keys_reserved_up_to"


def _get_latest_variants(lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest line and a ``lines`` count per id, stable attributes and validity flag.

    The result includes every survivor line, so it yields the same members as the full input.
    """
    order_by = get_recency_columns(lines)
    key_cols = list(dimension.natural_key)
    lines_with_id = with_invalid_flag(lines).dropna(subset=key_cols)
    candidates = lines_with_id.select(
        *key_cols, *dimension.attributes, "has_invalid_value", *order_by
    )
    variant_cols = [*key_cols, *dimension.stable_attributes, "has_invalid_value"]
    return latest_per_key(
        candidates, variant_cols, order_by, F.count("*").alias("lines")
    )


def _conflicts(variants: DataFrame, dimension: Dimension) -> DataFrame:
    by_id = variants.groupBy(
        expr(f"'{dimension.table.name}' AS dimension_name"),
        expr(f"concat_ws('|', {', '.join(dimension.natural_key)}) AS natural_key"),
    )
    counts = by_id.agg(
        F.count("*").alias("variant_count"), F.sum("lines").alias("line_count")
    )
    return counts.filter("variant_count > 1")


def _report_conflicts(
    warehouse: Warehouse, dimension: Dimension, variants: DataFrame
) -> None:
    if not dimension.stable_attributes:
        return
    table = dimension.conflict_table
    if count := warehouse.replace(
        table, _conflicts(filter_valid_lines(variants), dimension)
    ).count():
        log.warning("%d id(s) have conflicting attributes; see %s", count, table.path)
