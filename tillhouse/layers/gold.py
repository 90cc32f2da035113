"""Gold layer: star schema rebuilds and incremental merges. Both commit all tables atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.layers import deciding
from tillhouse.layers.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    Dimension,
    add_members,
    overwrite_members,
    rebuild_dimension,
    reserve_keys,
    upsert_members,
)
from tillhouse.layers.facts import QUARANTINED_LINES, load_fact, merge_fact
from tillhouse.operators.joins import filter_by_keys
from tillhouse.quality.integrity import (
    change_violations,
    raise_on_violations,
    row_counts,
    star_violations,
)
from tillhouse.runtime import materialize, run_concurrently
from tillhouse.schemas import FACT_SALES, STAR_TABLES, Table
from tillhouse.sources.warehouse import NOT_DELETED, Warehouse
from tillhouse.star import Star

log = logging.getLogger(__name__)

REPORT_PROPERTY = "gold.last_rebuild"


def apply_canonical_names(silver: DataFrame) -> DataFrame:
    """Replace the product names in silver lines with the canonical names used in the star schema."""
    return silver.drop("product_name").withColumnRenamed(
        "canonical_product_name", "product_name"
    )


def rebuild_star(warehouse: Warehouse, lines: DataFrame) -> Star:
    """Rebuild the five dimensions and the fact table from the typed ``lines``.

    The new tables are validated before the commit. If a unique, not-null or foreign key constraint
    is violated, the job fails and readers continue to see the previous version.
    """
    spark = warehouse.spark
    with warehouse.update():
        run_concurrently(
            spark,
            *(partial(rebuild_dimension, warehouse, dim, lines) for dim in DIMENSIONS),
        )
        load_fact(warehouse, lines, Star(warehouse.read))
        star = Star.in_warehouse(warehouse)
        written = {
            table.name: warehouse.read(table)
            for table in (*STAR_TABLES, QUARANTINED_LINES)
        }
        _, counts = run_concurrently(
            spark,
            lambda: raise_on_violations(star_violations(star)),
            row_counts(written).collect,
        )
        warehouse.set_note(REPORT_PROPERTY, dict(counts))
        for dimension in DIMENSIONS:
            reserve_keys(warehouse, dimension, dict(counts)[dimension.table.name])
    log.info("Rebuilt the star: %s", dict(counts))
    return star


def import_star(warehouse: Warehouse, star: Star) -> None:
    """Import an externally built star schema. Does nothing if the warehouse already has one."""
    with warehouse.update():
        if any(warehouse.layout(table).folders for table in STAR_TABLES):
            return
        max_keys_df = star.fact.selectExpr(
            *(f"coalesce(max({dim.key}), 0)" for dim in DIMENSIONS)
        )
        max_keys, *_ = run_concurrently(
            warehouse.spark,
            max_keys_df.first,
            *(partial(warehouse.replace, table, star[table]) for table in STAR_TABLES),
        )
        for dimension, max_key in zip(DIMENSIONS, max_keys, strict=True):
            reserve_keys(warehouse, dimension, max_key)


def upsert_dimension(
    warehouse: Warehouse, dimension: Dimension, lines: DataFrame
) -> DataFrame:
    """Upsert dimension members, committing only if surrogate and natural keys remain unique."""
    with warehouse.update():
        changes = upsert_members(warehouse, dimension, lines)
        _validate_changes(warehouse, dimension.table, changes)
    return changes


def merge_into_star(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Merge new, corrected and cancelled lines into the star schema and return the fact changes.

    New dimension members are inserted; existing ones keep their keys and attributes. If a changed
    row violates a unique, not-null or foreign key constraint, nothing is committed.
    """
    return _merge(
        warehouse, lambda: lines, lambda dim: add_members(warehouse, dim, lines)
    )


def propagate_silver_changes(
    warehouse: Warehouse, silver: DataFrame, changes: DataFrame
) -> None:
    """Apply the ``changes`` from a silver merge to the star schema, preserving surrogate keys.

    Affected customers and products take their attributes from their survivor lines, so a
    late-arriving line with an older date does not overwrite a newer one. Constraints are enforced
    as in :func:`merge_into_star`.
    """
    incoming = changes.filter("merge_action <> 'renamed'")

    def get_affected_members(role: str, changed_lines: DataFrame) -> DataFrame:
        members = deciding.get_survivor_attributes(
            warehouse.read(deciding.SURVIVOR_LINES), role
        )
        return filter_by_keys(members, changed_lines, members.columns[:1])

    def update_dimension(dimension: Dimension) -> DataFrame:
        if dimension is CUSTOMER:
            members = get_affected_members(deciding.CUSTOMER, incoming)
        elif dimension is PRODUCT:
            members = get_affected_members(deciding.PRODUCT, changes)
            members = members.join(
                get_affected_members(deciding.NAME, changes), "product_id"
            )
        else:
            return add_members(warehouse, dimension, incoming)
        return overwrite_members(warehouse, dimension, materialize(members))

    def get_candidate_lines() -> DataFrame:
        """Return all lines with an incoming row id, since an older one may supply the fact row."""
        return materialize(filter_by_keys(silver, incoming, ["row_id"]))

    _merge(warehouse, get_candidate_lines, update_dimension)


def _merge(
    warehouse: Warehouse,
    get_lines: Callable[[], DataFrame],
    update_dimension: Callable[[Dimension], DataFrame],
) -> DataFrame:
    def update_and_validate(dimension: Dimension) -> None:
        _validate_changes(warehouse, dimension.table, update_dimension(dimension))

    with warehouse.update():
        updates = (partial(update_and_validate, dimension) for dimension in DIMENSIONS)
        lines, *_ = run_concurrently(warehouse.spark, get_lines, *updates)
        changes = merge_fact(warehouse, lines)
        _validate_changes(warehouse, FACT_SALES, changes)
    return changes


def _validate_changes(warehouse: Warehouse, table: Table, changes: DataFrame) -> None:
    if changes.inputFiles():
        raise_on_violations(
            change_violations(Star(warehouse.read), table, changes.filter(NOT_DELETED))
        )
