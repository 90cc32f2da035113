"""Bronze layer: the append-only history of raw rows.

A row id is owned by the first load that contains it. Duplicates within that load are kept, but
later loads' rows with that id are skipped, so redelivering a file is safe. Ids are compared as
exact strings unless the warehouse is case-insensitive. Rows with a null id cannot be deduplicated
and are always appended.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from tillhouse.functions.text import folded, is_blank
from tillhouse.layers.settings import load_cleaning_settings
from tillhouse.operators.constraints import find_duplicate_keys
from tillhouse.operators.joins import lookup, prefilter
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.sets import split_into_ranges, union_all
from tillhouse.operators.sizes import fits_broadcast, exceeds_broadcast_threshold
from tillhouse.runtime import materialize
from tillhouse.schemas import BRONZE_SALES, FIELDS, Table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Lineage stored with each raw row: its load, source file (if any) and position.
LINEAGE_COLUMNS = {"load_id": "string", "file_name": "string", "staged_id": "bigint"}
BRONZE = Table(
    "bronze", "sales", {**BRONZE_SALES.columns, **LINEAGE_COLUMNS}, sought=("row_id",)
)
LOAD_LOG = Table(
    "bronze",
    "load_log",
    {
        "load_id": "string",
        "staged_rows": "bigint",
        "appended_rows": "bigint",
        "skipped_rows": "bigint",
        "new_row_ids": "bigint",
        "bronze_rows": "bigint",
    },
)

IMPORTED_LOAD_ID = "(imported history)"
_WATERMARK_PROPERTY = "bronze.extent"


@dataclass(frozen=True)
class BronzeWatermark:
    """Bronze's row count and highest id, saved on every append so loads avoid a table scan."""

    row_count: int = 0
    last_id: int = 0


def get_bronze_watermark(warehouse: Warehouse) -> BronzeWatermark:
    return BronzeWatermark(**warehouse.note(_WATERMARK_PROPERTY, {}))


def get_latest_rows_with_counts(bronze: DataFrame) -> DataFrame:
    """Return the most recently loaded row and the version count for each non-blank row id."""
    rows_with_id = bronze.filter(~is_blank("row_id"))
    version_count = count("*").alias("version_count")
    return latest_per_key(rows_with_id, ["row_id"], ["bronze_id"], version_count)


def get_latest_rows(bronze: DataFrame, reused: bool = False) -> DataFrame:
    """Return the same rows as :func:`get_latest_rows_with_counts`, without the counts.

    Set ``reused`` to make the result cheap to read more than once.

    Most ids have a single version. If the hashes of the duplicate ids fit in a broadcast, only
    their rows are shuffled. Hash collisions are safe because those rows are deduplicated by id.
    """
    rows_with_id = bronze.filter(~is_blank("row_id"))
    if exceeds_broadcast_threshold(rows_with_id):
        hashed = rows_with_id.withColumn("id_hash", F.hash("row_id"))
        duplicate_hashes = materialize(
            find_duplicate_keys(hashed, ["id_hash"]).select("id_hash")
        )
        if fits_broadcast(duplicate_hashes):
            unique_rows, duplicate_rows = (
                hashed.join(duplicate_hashes, "id_hash", how).drop("id_hash")
                for how in ("anti", "semi")
            )
            deduplicated = materialize(
                latest_per_key(duplicate_rows, ["row_id"], ["bronze_id"])
            )
            return unique_rows.select(*deduplicated.columns).union(deduplicated)
    latest = latest_per_key(rows_with_id, ["row_id"], ["bronze_id"])
    return materialize(latest) if reused else latest


def filter_appendable_rows(
    staged: DataFrame, bronze: DataFrame, load_col: str, ignore_case: bool = False
) -> DataFrame:
    """Return the staged rows whose row id is null or first appeared in their own load.

    ``staged`` may contain any number of loads, identified and ordered by ``load_col``. All are
    evaluated in one pass over the bronze ids, with the same result as applying them sequentially.
    Only ids that appear in more than one load are joined back to the rows.
    """
    if ignore_case:
        id_cols = {"written_id": col("row_id"), "row_id": folded("row_id")}
        appendable = filter_appendable_rows(
            staged.withColumns(id_cols), bronze.withColumns(id_cols), load_col
        )
        return appendable.withColumn("row_id", col("written_id")).drop("written_id")
    id_occurrences = union_all(
        [
            prefilter(bronze, staged, ["row_id"]).selectExpr(
                "row_id", "load_id AS stored_load"
            ),
            staged.selectExpr("row_id", f"{load_col} AS staged_load"),
        ]
    )
    conflicting_ids = (
        id_occurrences.filter("row_id IS NOT NULL")
        .groupBy("row_id")
        .agg(
            expr("coalesce(min(stored_load), string(min(staged_load))) AS owner"),
            F.min("staged_load").alias("first_load"),
            F.max("staged_load").alias("last_load"),
        )
        .filter("owner <> string(first_load) OR first_load <> last_load")
        .select("row_id", "owner")
    )
    return (
        lookup(staged, conflicting_ids, ["row_id"])
        .filter(
            f"row_id IS NULL OR coalesce(owner, string({load_col})) = string({load_col})"
        )
        .drop("owner")
    )


def import_history(warehouse: Warehouse, history: DataFrame) -> None:
    """Initialize bronze from an external history. Does nothing if bronze already has rows."""
    with warehouse.update():
        if not get_bronze_watermark(warehouse).row_count:
            lineage = (
                f"'{IMPORTED_LOAD_ID}' AS load_id",
                "NULL AS file_name",
                "NULL AS staged_id",
            )
            _append_and_update_watermark(
                warehouse, history.selectExpr(*BRONZE_SALES.columns, *lineage)
            )


def append_rows(
    warehouse: Warehouse, staged: DataFrame, load_col: str, position: str
) -> DataFrame:
    """Append eligible rows with a shared load timestamp and new ids, and return the written rows.

    Ids increase by ``load_col``, then ``file_name`` if present, then ``position``. Each sorted
    partition assigns ids from its own range, so ids have gaps but tasks need no coordination.
    """
    if "file_name" not in staged.columns:
        staged = staged.selectExpr("*", "string(NULL) AS file_name")
    with warehouse.update():
        first_id = get_bronze_watermark(warehouse).last_id + 1
        ignore_case = load_cleaning_settings(warehouse).ignore_case
        new_rows = (
            filter_appendable_rows(
                staged, warehouse.read(BRONZE), load_col, ignore_case
            )
            .orderBy(load_col, "file_name", position)
            .selectExpr(
                f"{first_id} + monotonically_increasing_id() AS bronze_id",
                "localtimestamp() AS load_timestamp",
                f"{load_col} AS load_id",
                "file_name",
                f"{position} AS staged_id",
                *FIELDS,
            )
        )
        return _append_and_update_watermark(warehouse, new_rows)


def append_loads(
    warehouse: Warehouse, staged: DataFrame, load_col: str, position: str
) -> DataFrame:
    """Append complete loads, record them in the load log, and return the appended rows.

    Loads already in the log are skipped, so retries are idempotent.
    """
    with warehouse.update():
        pending = _filter_pending_loads(warehouse, staged, load_col)
        rows_before = get_bronze_watermark(warehouse).row_count
        appended = append_rows(warehouse, pending, load_col, position)
        warehouse.append(
            LOAD_LOG, _build_load_log_entries(pending, appended, load_col, rows_before)
        )
    return appended


def append_load(
    warehouse: Warehouse, staged: DataFrame, load_id: str, position: str = "staged_id"
) -> DataFrame:
    """Idempotently append ``staged`` as a single load and return that load's bronze rows."""
    append_loads(
        warehouse, staged.withColumn("load_id", lit(load_id)), "load_id", position
    )
    return warehouse.read(BRONZE).filter(col("load_id") == load_id)


def replay_loads(warehouse: Warehouse, backlog: DataFrame, steps: int = 2) -> DataFrame:
    """Apply a backlog of loads in ``load_no`` order and return the load log.

    Progress is committed in ``steps`` batches of complete loads, and a restarted run skips loads
    already in the log. Fewer steps mean fewer scans of the bronze ids; more steps mean less work
    lost on failure.
    """
    for batch in split_into_ranges(
        _filter_pending_loads(warehouse, backlog, "load_no"), "load_no", steps
    ):
        append_loads(warehouse, batch, "load_no", "staged_id")
    return warehouse.read(LOAD_LOG)


def _append_and_update_watermark(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    watermark = get_bronze_watermark(warehouse)
    written = warehouse.append(BRONZE, rows)
    added_count, last_id = written.selectExpr("count(*)", "max(bronze_id)").first()
    if added_count:
        warehouse.set_note(
            _WATERMARK_PROPERTY,
            asdict(BronzeWatermark(watermark.row_count + added_count, last_id)),
        )
    log.info("Appended %d row(s) to bronze", added_count)
    return written


def _filter_pending_loads(
    warehouse: Warehouse, staged: DataFrame, load_col: str
) -> DataFrame:
    completed_loads = warehouse.read(LOAD_LOG).selectExpr("load_id AS load_name")
    with_load_name = staged.selectExpr("*", f"string({load_col}) AS load_name")
    return lookup(with_load_name, completed_loads, ["load_name"], "left_anti").drop(
        "load_name"
    )


def _build_load_log_entries(
    staged: DataFrame, appended: DataFrame, load_col: str, rows_before: int
) -> DataFrame:
    staged_counts = staged.groupBy(expr(f"{load_col} AS load_order")).agg(
        count("*").alias("staged_rows")
    )
    appended_counts = appended.groupBy("load_id").agg(
        count("*").alias("appended_rows"), count_distinct("row_id").alias("new_row_ids")
    )
    return (
        staged_counts.selectExpr("*", "string(load_order) AS load_id")
        .join(appended_counts, "load_id", "left")
        .fillna(0, ["appended_rows", "new_row_ids"])
        .selectExpr(
            "*",
            "staged_rows - appended_rows AS skipped_rows",
            f"{rows_before} + sum(appended_rows) OVER (ORDER BY load_order) AS bronze_rows",
        )
    )
