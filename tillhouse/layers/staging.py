"""Staging layer: source records loaded as strings, with strict CSV validation.

A malformed record usually indicates a truncated or corrupt file, so the whole file is rejected.
The other files in the batch are still loaded.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.csv_records import is_record, parse_csv_record
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize
from tillhouse.schemas import FIELDS, RAW_FIELDS, Table
from tillhouse.sources.extracts import read_extract_lines
from tillhouse.sources.files import Folder
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING = Table(
    "staging", "sales", {"file_name": "string", "line_no": "bigint", **RAW_FIELDS}
)
REJECTED_FILES = Table(
    "audit",
    "rejected_files",
    {
        "file_name": "string",
        "record_count": "bigint",
        "malformed_count": "bigint",
        "first_bad_line": "bigint",
    },
)

IS_HEADER = "line_no = 1"
MAX_LOGGED_FILES = 20
_FINGERPRINT_PROPERTY = "staging.delivery"


def audit_files(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each file's record count, malformed count, first malformed line and accepted flag.

    ``extra_aggs`` are computed over each file's lines and added as extra columns.
    """
    malformed_filter = f"FILTER (WHERE NOT ({IS_HEADER} OR well_formed))"
    return (
        lines_df.withColumn("well_formed", is_record("line_text"))
        .groupBy("file_name")
        .agg(
            expr(f"count_if(NOT {IS_HEADER}) AS record_count"),
            expr(f"count(*) {malformed_filter} AS malformed_count"),
            expr(f"min(line_no) {malformed_filter} AS first_bad_line"),
            *extra_aggs,
        )
        .withColumn("accepted", expr("malformed_count = 0"))
    )


def rejected_files(lines_df: DataFrame) -> DataFrame:
    """Return the audit rows for files that fail validation."""
    return audit_files(lines_df).filter("NOT accepted").drop("accepted")


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse well-formed lines into the order-line fields, skipping each file's header."""
    return (
        lines_df.filter(f"NOT {IS_HEADER}")
        .withColumn("record", parse_csv_record("line_text"))
        .selectExpr("file_name", "line_no", *(f"record.{field}" for field in FIELDS))
    )


def parse_accepted_records(lines_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Parse the records of all files not listed in ``rejected_df``."""
    return parse_records(
        lookup(lines_df, rejected_df.select("file_name"), ["file_name"], "left_anti")
    )


def log_rejections(rejected_df: DataFrame) -> None:
    """Log the first few rejected files, plus the total if capped. The audit table lists all."""
    sample_rows = rejected_df.select(
        "file_name", "malformed_count", "first_bad_line"
    ).take(MAX_LOGGED_FILES)
    for row in sample_rows:
        log.warning("Rejected %s: %d malformed record(s), the first on line %d", *row)
    if len(sample_rows) == MAX_LOGGED_FILES:
        log.warning(
            "Rejected %d files in all; see %s", rejected_df.count(), REJECTED_FILES.path
        )


def load_staging(warehouse: Warehouse, extract_dir: str) -> DataFrame:
    """Overwrite staging with the CSV files in ``extract_dir`` and return the staged rows.

    Rejected files are logged and recorded in ``audit/rejected_files``. CSV files whose names start
    with ``.`` or ``_``, which Spark skips, are reported the same way with null counts.
    """
    lines_df = read_extract_lines(warehouse.spark, extract_dir)
    digest_expr = f"bit_xor(xxhash64(file_name, line_no, line_text)) FILTER (WHERE NOT {IS_HEADER})"
    audit_df = materialize(audit_files(lines_df, expr(digest_expr).alias("digest")))
    fingerprint_expr = (
        "concat_ws('-', coalesce(sum(record_count), 0), hex(bit_xor(digest)))"
    )
    with warehouse.update():
        warehouse.set_note(
            _FINGERPRINT_PROPERTY,
            audit_df.filter("accepted").selectExpr(fingerprint_expr).first()[0],
        )
        rejected_df = warehouse.replace(REJECTED_FILES, audit_df.filter("NOT accepted"))
        log_rejections(rejected_df)
        if hidden_files := Folder(warehouse.spark, extract_dir).names("[._]*.csv"):
            log.warning(
                "Passed over %d hidden file(s): %s",
                len(hidden_files),
                hidden_files[:MAX_LOGGED_FILES],
            )
            skipped_rows = [(file_name, None, None, None) for file_name in hidden_files]
            skipped_df = warehouse.spark.createDataFrame(
                skipped_rows, REJECTED_FILES.ddl
            )
            warehouse.append(REJECTED_FILES, skipped_df)
        return warehouse.replace(STAGING, parse_accepted_records(lines_df, rejected_df))


def get_staging_fingerprint(warehouse: Warehouse) -> str | None:
    """Return the deterministic fingerprint of the records last loaded by :func:`load_staging`."""
    return warehouse.note(_FINGERPRINT_PROPERTY)
