"""Order-line fact table: resolve surrogate keys and assign a load outcome to every line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.functions.dates import date_key
from tillhouse.layers.dimensions import (
    CUSTOMER,
    LOCATION,
    PRODUCT,
    SHIP_MODE,
    Dimension,
)
from tillhouse.operators.joins import lookup_all, push_down_key_filter, prefilter
from tillhouse.rules import (
    INVALID,
    LOADED,
    SUPERSEDED,
    filter_loadable_lines,
    with_load_outcome,
)
from tillhouse.runtime import materialize, run_concurrently
from tillhouse.schemas import FACT_SALES, MEASURE_FIELDS, Table, get_field_types
from tillhouse.sources.warehouse import DELETED, Warehouse
from tillhouse.star import Star

QUARANTINED_LINES = Table(
    "audit",
    "lines_set_aside",
    {**get_field_types("row_id", "order_id", *MEASURE_FIELDS), "outcome": "string"},
    sought=("row_id",),
)

# Dimensions to look up, keyed by the outcome assigned to a line with no matching member.
DIMENSION_LOOKUPS = {
    "unknown_customer": CUSTOMER,
    "unknown_product": PRODUCT,
    "unknown_location": LOCATION,
    "unknown_ship_mode": SHIP_MODE,
}


def resolve_keys(lines: DataFrame, star: Star) -> DataFrame:
    """Map each line to the fact schema, with an ``outcome`` of ``'loaded'`` or a rejection reason.

    If several silver lines share a row id, the loadable one with the highest bronze id is used.
    """
    lookups = [
        (_build_key_lookup(star, dim), dim.natural_key)
        for dim in DIMENSION_LOOKUPS.values()
    ]
    reasons = {
        f"{dimension.key} IS NULL": reason
        for reason, dimension in DIMENSION_LOOKUPS.items()
    }
    if "bronze_id" in lines.columns:
        lookups.append((_find_duplicate_row_ids(lines), ("row_id",)))
        reasons["bronze_id < winning_bronze_id"] = SUPERSEDED
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in reasons.items()
    )
    classified = with_load_outcome(lines).withColumn("date_key", date_key("order_date"))
    # Join small tables first so their string columns are pruned before the large joins shuffle.
    return lookup_all(classified, reversed(lookups)).selectExpr(
        *FACT_SALES.columns,
        f"CASE WHEN outcome <> '{LOADED}' THEN outcome {cases} ELSE outcome END AS outcome",
    )


def load_fact(warehouse: Warehouse, lines: DataFrame, dimensions: Star) -> DataFrame:
    """Overwrite the fact table with the lines that match the given dimensions, and return it.

    Valid lines that are not loaded are quarantined in ``audit/lines_set_aside`` with the reason.
    The table is sorted by date so that date-range queries can skip files. Row id is included in
    the sort key to spread a high-volume day across multiple tasks.
    """
    resolved = materialize(resolve_keys(lines, dimensions))
    loaded = resolved.filter(f"outcome = '{LOADED}'").orderBy("date_key", "row_id")
    rejected = resolved.filter(f"outcome NOT IN ('{LOADED}', '{INVALID}')")
    with warehouse.update():
        fact, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(FACT_SALES, loaded),
            lambda: warehouse.replace(QUARANTINED_LINES, rejected),
        )
    return fact


def merge_fact(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Merge lines into the fact table by row id and return the changes.

    Loadable lines are upserted. Any other line deletes its fact row and is quarantined in
    ``audit/lines_set_aside``. The lines' members must already exist in the warehouse's dimensions.
    """
    with warehouse.update():
        star = Star.in_warehouse(warehouse)
        members = {dim.table: star[dim.table] for dim in DIMENSION_LOOKUPS.values()}
        for large_dim in (CUSTOMER, PRODUCT):
            members[large_dim.table] = push_down_key_filter(
                members[large_dim.table], lines, *large_dim.natural_key
            )
        resolved = materialize(resolve_keys(lines, Star.of(members)))
        changes, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.merge(
                FACT_SALES, _compute_fact_changes(star.fact, resolved)
            ),
            lambda: _quarantine_lines(
                warehouse, resolved.filter(f"outcome <> '{LOADED}'")
            ),
        )
    return changes


def _quarantine_lines(warehouse: Warehouse, rejected: DataFrame) -> None:
    if not rejected.isEmpty():
        existing = push_down_key_filter(
            warehouse.read(QUARANTINED_LINES), rejected, "row_id"
        )
        warehouse.append(
            QUARANTINED_LINES,
            rejected.select(*QUARANTINED_LINES.columns).subtract(existing),
        )


def _compute_fact_changes(fact: DataFrame, resolved: DataFrame) -> DataFrame:
    loaded = resolved.filter(f"outcome = '{LOADED}'")
    rejected = resolved.filter(f"outcome <> '{LOADED}'")
    ids_to_delete = (
        rejected.select("row_id").distinct().join(loaded, "row_id", "left_anti")
    )
    existing = prefilter(fact, resolved, ["row_id"]).selectExpr(
        "row_id", "true AS is_stored"
    )
    action = (
        f"CASE WHEN outcome IS NULL THEN '{DELETED}' WHEN is_stored THEN 'replaced' END"
    )
    return (
        loaded.unionByName(ids_to_delete, allowMissingColumns=True)
        .join(existing, "row_id", "left")
        .filter("outcome IS NOT NULL OR is_stored")
        .withColumn("merge_action", expr(f"coalesce({action}, 'inserted')"))
    )


def _build_key_lookup(star: Star, dimension: Dimension) -> DataFrame:
    """Map natural keys to surrogate keys. Only locations can repeat; their lowest key is used."""
    members = star[dimension.table].select(*dimension.natural_key, dimension.key)
    if dimension is not LOCATION:
        return members
    return members.groupBy(*dimension.natural_key).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def _find_duplicate_row_ids(lines: DataFrame) -> DataFrame:
    return (
        filter_loadable_lines(lines)
        .groupBy("row_id")
        .agg(F.max("bronze_id").alias("winning_bronze_id"), count("*").alias("claims"))
        .filter("claims > 1")
        .drop("claims")
    )
