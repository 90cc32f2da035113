"""Silver layer: the latest version of each row, typed. Invalid rows are flagged, not dropped."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.functions.conversion import convert
from tillhouse.functions.text import folded
from tillhouse.layers import deciding
from tillhouse.layers.bronze import LINEAGE_COLUMNS, get_latest_rows
from tillhouse.layers.deciding import SURVIVOR_LINES
from tillhouse.layers.product_names import canonical_names
from tillhouse.layers.settings import (
    resolve_cleaning_settings,
    save_cleaning_settings,
    load_cleaning_settings,
)
from tillhouse.operators.constraints import find_duplicate_keys
from tillhouse.operators.joins import lookup, prefilter, filter_by_keys
from tillhouse.operators.sets import union_all
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.quality.spellings import register_and_apply_spellings
from tillhouse.rules import BUSINESS_RULES, Cleaning, has_invalid_value
from tillhouse.runtime import materialize, run_concurrently
from tillhouse.schemas import (
    FIELD_TYPES,
    FIELDS,
    MEASURE_FIELDS,
    Table,
    get_field_types,
)
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Rows are keyed by the raw row id string, so '7' and '07' are distinct. Rows with a non-numeric id
# are stored too, as they can determine a canonical product name; `read_silver_lines` excludes them.
SILVER = Table(
    "silver",
    "sales",
    {
        "source_row_id": "string",
        "bronze_id": "bigint",
        **get_field_types(*(field for field in FIELDS if field not in MEASURE_FIELDS)),
        "canonical_product_name": "string",
        **get_field_types(*MEASURE_FIELDS),
        "has_invalid_value": "boolean",
        "has_name_mismatch": "boolean",
    },
    key=("source_row_id",),
    sought=("row_id", "product_id"),
)
HAS_ROW_ID = "row_id IS NOT NULL"
DUPLICATE_ROW_IDS = Table(
    "audit", "repeated_row_ids", {"row_id": "bigint", "row_count": "bigint"}
)

WATERMARK_PROPERTY = "silver.merged_up_to"
REPORT_PROPERTY = "silver.last_refresh"


@dataclass(frozen=True)
class SilverReport:
    """Data quality metrics from a full refresh."""

    total_rows: int
    invalid_rows: int
    name_mismatch_rows: int
    repeated_row_ids: int


def cast_fields(
    raw_df: DataFrame,
    field_types: Mapping[str, str] = FIELD_TYPES,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Trim and cast the fields present in ``raw_df``. Blank or unparseable values become null."""
    present_fields = [field for field in raw_df.columns if field in field_types]
    return raw_df.withColumns(
        {
            field: convert(field, field_types[field], date_formats)
            for field in present_fields
        }
    )


def with_quality_flags(
    lines_df: DataFrame,
    names_df: DataFrame | None = None,
    rules: Mapping[str, str] = BUSINESS_RULES,
) -> DataFrame:
    """Add the canonical product name and the two quality flags, leaving other columns unchanged.

    ``names_df`` defaults to the canonical names derived from ``lines_df``.
    """
    names_df = canonical_names(lines_df) if names_df is None else names_df
    return lookup(lines_df, names_df, ["product_id"]).withColumns(
        {
            "has_name_mismatch": expr(
                "(product_name <> canonical_product_name) IS TRUE"
            ),
            "has_invalid_value": has_invalid_value(rules),
        }
    )


def get_latest_lines(warehouse: Warehouse, bronze_df: DataFrame) -> DataFrame:
    """Return the latest version of each row id, cast and validated using the warehouse's settings.

    ``source_row_id`` is the raw id, case-folded if ``ignore_case`` is set. The result is
    materialized so that reusing it does not deduplicate bronze again.
    """
    config = load_cleaning_settings(warehouse)
    raw_df = bronze_df.drop("load_timestamp", *LINEAGE_COLUMNS)
    if config.ignore_case:
        raw_df = raw_df.withColumn("row_id", folded("row_id"))
    latest_df = get_latest_rows(raw_df, reused=config.ignore_case)
    keyed_df = latest_df.selectExpr("*", "row_id AS source_row_id")
    lines_df = cast_fields(keyed_df, date_formats=config.date_formats)
    if config.ignore_case:
        lines_df = register_and_apply_spellings(warehouse, lines_df)
    return materialize(
        lines_df.withColumn("has_invalid_value", has_invalid_value(config.rules))
    )


def read_silver_lines(warehouse: Warehouse) -> DataFrame:
    """Read the silver rows that have a non-null row id."""
    return warehouse.read(SILVER).filter(HAS_ROW_ID).drop("source_row_id")


def refresh_silver(
    warehouse: Warehouse, bronze_df: DataFrame, config: Cleaning | None = None
) -> SilverReport:
    """Rebuild silver from the full bronze history and record data quality metrics.

    If given, ``config`` replaces the warehouse's cleaning settings. Row ids that are duplicates
    after casting are written to ``audit/repeated_row_ids``.
    """
    with warehouse.update():
        config = config or load_cleaning_settings(warehouse)
        save_cleaning_settings(warehouse, config)
        latest_df, _ = run_concurrently(
            warehouse.spark,
            lambda: get_latest_lines(warehouse, bronze_df),
            lambda: warehouse.set_note(
                WATERMARK_PROPERTY, _compute_watermark(bronze_df)
            ),
        )
        survivors_df = warehouse.replace(
            SURVIVOR_LINES, deciding.deciding_lines(latest_df)
        )
        warehouse.replace(
            SILVER,
            with_quality_flags(
                latest_df, _get_canonical_names(survivors_df), config.rules
            ),
        )
        lines_df = read_silver_lines(warehouse)
        metrics_df = lines_df.selectExpr(
            "count(*)", "count_if(has_invalid_value)", "count_if(has_name_mismatch)"
        )
        counts, duplicate_count = run_concurrently(
            warehouse.spark,
            metrics_df.first,
            lambda: warehouse.replace(
                DUPLICATE_ROW_IDS, find_duplicate_keys(lines_df, ["row_id"])
            ).count(),
        )
        report = SilverReport(*counts, duplicate_count)
        warehouse.set_note(REPORT_PROPERTY, asdict(report))
    log.info("Refreshed silver: %s", report)
    return report


def merge_silver(
    warehouse: Warehouse, bronze_df: DataFrame, config: Cleaning | None = None
) -> DataFrame:
    """Merge the bronze rows after the watermark into silver and return the changed rows.

    The resulting table matches a full refresh. ``merge_action`` is ``inserted``, ``replaced``, or
    ``renamed`` for an existing line whose product has a new canonical name.
    """
    with warehouse.update():
        watermark = warehouse.note(WATERMARK_PROPERTY)
        new_bronze_df = (
            bronze_df.filter(_after_watermark_predicate(watermark))
            if watermark
            else bronze_df
        )
        rules = resolve_cleaning_settings(warehouse, config).rules
        changes_df, new_watermark = run_concurrently(
            warehouse.spark,
            lambda: warehouse.merge(
                SILVER, _compute_changes(warehouse, new_bronze_df, rules)
            ),
            lambda: _compute_watermark(new_bronze_df, watermark),
        )
        warehouse.set_note(WATERMARK_PROPERTY, new_watermark)
    return changes_df.filter(HAS_ROW_ID).drop("source_row_id")


def merged_up_to(warehouse: Warehouse) -> int:
    """Return the highest bronze id processed into silver, or 0 if there is no watermark."""
    return (warehouse.note(WATERMARK_PROPERTY) or {}).get("bronze_id", 0)


def _compute_changes(
    warehouse: Warehouse, new_bronze_df: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Compute the change set to merge into silver for new bronze rows.

    Existing lines are fetched only if they are replaced or their canonical product name changes.
    """
    existing_df = warehouse.read(SILVER)
    incoming_df = get_latest_lines(warehouse, new_bronze_df)
    if not warehouse.has(SURVIVOR_LINES):
        warehouse.replace(SURVIVOR_LINES, deciding.deciding_lines(existing_df))
    upserts_df, replaced_df = _find_upserts(existing_df, incoming_df)
    survivors_df = deciding.update_survivors(
        warehouse, existing_df, upserts_df, replaced_df
    )
    changes_df = with_quality_flags(
        upserts_df, _get_canonical_names(survivors_df), rules
    )
    new_names_df = _get_canonical_names(
        survivors_df.filter("attributes <> old_attributes")
    )
    if new_names_df.isEmpty():
        return changes_df
    if not fits_broadcast(new_names_df):
        new_names_df = materialize(new_names_df)
    renamed_df = (
        filter_by_keys(existing_df, new_names_df, ["product_id"])
        .join(replaced_df.select("bronze_id"), "bronze_id", "left_anti")
        .drop("canonical_product_name")
        .withColumn("merge_action", lit("renamed"))
    )
    return union_all([changes_df, with_quality_flags(renamed_df, new_names_df, rules)])


def _find_upserts(
    existing_df: DataFrame, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the lines to upsert, with their ``merge_action``, and the existing lines they replace.

    Versions are compared by id only, so an insert-only load shuffles no full existing rows.
    """
    join_key = ["source_row_id"]
    existing_ids_df = prefilter(existing_df, incoming_df, join_key).selectExpr(
        *join_key, "bronze_id AS old_id"
    )
    matched_df = materialize(
        incoming_df.join(existing_ids_df, join_key).selectExpr(
            *join_key, "(bronze_id > old_id) IS TRUE AS is_newer"
        )
    )
    if matched_df.isEmpty():
        return incoming_df.withColumn(
            "merge_action", lit("inserted")
        ), incoming_df.limit(0)
    upserts_df = (
        incoming_df.join(matched_df, join_key, "left")
        .filter("is_newer IS NOT FALSE")
        .selectExpr(
            *incoming_df.columns, "if(is_newer, 'replaced', 'inserted') AS merge_action"
        )
    )
    replaced_df = prefilter(existing_df, matched_df, join_key).join(
        matched_df.filter("is_newer"), join_key, "left_semi"
    )
    return materialize(upserts_df), materialize(replaced_df)


def _get_canonical_names(survivors_df: DataFrame) -> DataFrame:
    return deciding.get_survivor_attributes(survivors_df, deciding.NAME).toDF(
        "product_id", "canonical_product_name"
    )


def _compute_watermark(
    bronze_df: DataFrame, previous: dict | None = None
) -> dict | None:
    """Return the maximum id and load time across ``bronze_df`` and the ``previous`` watermark."""
    max_id, max_timestamp = bronze_df.selectExpr(
        "max(bronze_id)", "string(max(load_timestamp))"
    ).first()
    if max_id is None:
        return previous
    watermark = {"bronze_id": max_id, "load_timestamp": max_timestamp}
    return (
        {key: max(value, previous[key]) for key, value in watermark.items()}
        if previous
        else watermark
    )


def _after_watermark_predicate(watermark: dict) -> str:
    """Build a predicate for rows newer by id or by load time, as the two orderings can differ."""
    return (
        f"bronze_id > {watermark['bronze_id']} "
        f"OR load_timestamp > TIMESTAMP_NTZ '{watermark['load_timestamp']}'"
    )
