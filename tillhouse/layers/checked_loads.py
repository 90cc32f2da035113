"""Atomic inserts into the star schema with database-style constraint checks.

Each load first attempts to insert all its valid lines. If any would violate a constraint, the
attempt is rejected, the violating lines are quarantined with their reasons, and the insert is
retried with the remaining lines. Existing rows are never updated.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.layers.dimensions import CUSTOMER, PRODUCT, Dimension
from tillhouse.layers.gold import merge_into_star
from tillhouse.layers.silver import cast_fields
from tillhouse.operators.joins import lookup_all, prefilter
from tillhouse.quality.integrity import row_counts
from tillhouse.rules import INVALID, LOADED, with_load_outcome
from tillhouse.runtime import materialize, run_concurrently, short_lived_steps
from tillhouse.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    FIELD_TYPES,
    FIELDS,
    Table,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star

log = logging.getLogger(__name__)

VIOLATION_TYPES = ("missing_value", "duplicate_key", "member_conflict")
_ROW_COUNT_TABLES = {
    "fact_rows": FACT_SALES,
    "customer_rows": DIM_CUSTOMER,
    "product_rows": DIM_PRODUCT,
}
LOAD_ATTEMPTS = Table(
    "audit",
    "load_attempts",
    {
        "load_no": "int",
        "attempt_no": "int",
        "offered_rows": "bigint",
        **{f"{violation}_rows": "bigint" for violation in VIOLATION_TYPES},
        "published": "boolean",
        **dict.fromkeys(_ROW_COUNT_TABLES, "bigint"),
    },
)
REJECTED_LINES = Table(
    "audit",
    "refused_lines",
    {
        "staged_id": "bigint",
        "load_no": "int",
        **FIELD_TYPES,
        "reasons": "array<string>",
    },
)


def insert_loads(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Insert the staged loads in ascending ``load_no`` order and return the log of all attempts.

    Each load is committed together with its log entries, so a rerun skips it.
    """
    completed_loads = warehouse.read(LOAD_ATTEMPTS)
    pending = (
        staged.select("load_no")
        .distinct()
        .join(completed_loads, "load_no", "left_anti")
    )
    for (load_no,) in pending.orderBy("load_no").toLocalIterator():
        with short_lived_steps(), warehouse.update():
            _insert_load(
                warehouse,
                cast_fields(staged.filter(col("load_no") == load_no)),
                load_no,
            )
    return warehouse.read(LOAD_ATTEMPTS)


def with_rejection_reasons(lines: DataFrame, star: Star) -> DataFrame:
    """Add a ``reasons`` array that marks a line as invalid or lists its :data:`VIOLATION_TYPES`."""
    classified = materialize(with_load_outcome(lines))
    valid = classified.filter("NOT has_invalid_value")
    existing_ids = prefilter(star.fact, valid, ["row_id"]).select("row_id")
    id_counts = valid.select("row_id").union(existing_ids).groupBy("row_id").count()
    violation_lookups = [
        (
            id_counts.filter("count > 1").selectExpr("row_id", "true AS is_repeated"),
            ["row_id"],
        ),
        *(
            (_find_conflicting_members(valid, star, dim), dim.natural_key)
            for dim in (CUSTOMER, PRODUCT)
        ),
    ]
    conditions = (
        f"row_id IS NULL OR outcome <> '{LOADED}'",
        "is_repeated",
        f"torn_{CUSTOMER.key} OR torn_{PRODUCT.key}",
    )
    checks = ", ".join(
        f"if({condition}, '{violation}', NULL)"
        for violation, condition in zip(VIOLATION_TYPES, conditions)
    )
    reasons = (
        f"if(has_invalid_value, array('{INVALID}'), array_compact(array({checks})))"
    )
    return lookup_all(classified, violation_lookups).selectExpr(
        *lines.columns, f"{reasons} AS reasons"
    )


def _find_conflicting_members(
    lines: DataFrame, star: Star, dimension: Dimension
) -> DataFrame:
    """Return the natural keys that are new to the dimension and have conflicting attributes."""
    key_cols = list(dimension.natural_key)
    variant_counts = (
        lines.select(*key_cols, *dimension.stable_attributes)
        .distinct()
        .groupBy(*key_cols)
        .count()
    )
    existing = prefilter(star[dimension.table], lines, key_cols)
    conflicts = variant_counts.filter("count > 1").join(existing, key_cols, "left_anti")
    return conflicts.selectExpr(*key_cols, f"true AS torn_{dimension.key}")


def _insert_load(warehouse: Warehouse, lines: DataFrame, load_no: int) -> None:
    classified = materialize(
        with_rejection_reasons(lines, Star.in_warehouse(warehouse))
    )
    metrics = classified.selectExpr(
        "count_if(size(reasons) = 0)",
        f"count_if(NOT array_contains(reasons, '{INVALID}'))",
        *(
            f"count_if(array_contains(reasons, '{violation}'))"
            for violation in VIOLATION_TYPES
        ),
    )
    (accepted_count, attempted_count, *violation_counts), counts_before, _ = (
        run_concurrently(
            warehouse.spark,
            metrics.first,
            lambda: _count_table_rows(warehouse),
            lambda: warehouse.append(
                REJECTED_LINES, classified.filter("size(reasons) > 0")
            ),
        )
    )
    attempts = []
    if any(violation_counts):
        log.warning(
            "Load %d was refused as offered: %s",
            load_no,
            dict(zip(VIOLATION_TYPES, violation_counts)),
        )
        attempts.append((attempted_count, *violation_counts, False, *counts_before))
    merge_into_star(warehouse, classified.filter("size(reasons) = 0").select(*FIELDS))
    attempts.append(
        (
            accepted_count,
            *(0 for _ in VIOLATION_TYPES),
            True,
            *_count_table_rows(warehouse),
        )
    )
    entries = (
        str((load_no, attempt_no, *stats))
        for attempt_no, stats in enumerate(attempts, start=1)
    )
    rows = warehouse.spark.sql(f"VALUES {', '.join(entries)}")
    warehouse.append(LOAD_ATTEMPTS, rows.toDF(*LOAD_ATTEMPTS.columns))


def _count_table_rows(warehouse: Warehouse) -> list[int]:
    tables = {name: warehouse.read(table) for name, table in _ROW_COUNT_TABLES.items()}
    counts = dict(row_counts(tables).collect())
    return [counts[name] for name in _ROW_COUNT_TABLES]
