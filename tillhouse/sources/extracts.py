"""Read and write CSV extracts in a landing directory as numbered lines.

An extract is either one file, or a set of parts under ``file_name=<name>/part=<n>/`` when it is
too large for one writer. Every file and every part starts with a header line.

Files are read as text lines and parsed afterwards, because Spark's CSV reader skips empty lines
and repairs stray quotes, and a load must reject both.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, row_number
from pyspark.sql.streaming import DataStreamReader

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize
from tillhouse.schemas import FIELDS
from tillhouse.sources.files import Folder

LINES_PER_PART = 500_000
_PART_PATH = r"(?:^|/)file_name=([^/]+)/part=(-?[0-9]+)/[^/]+$"
# The partition directory value that Spark writes for an empty file name.
_NO_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_extracts(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore archived lines (``file_name``, ``line_no``, ``line_text``) as CSV files.

    Lines are written verbatim. A large extract is split into parts that are written in parallel.
    """
    parts_df = lines.selectExpr(
        "*", f"line_no DIV {lines_per_part} AS part", "line_no <> 1 AS is_record"
    )
    headers_df = (
        parts_df.groupBy("file_name", "part")
        .agg(bool_and("is_record").alias("lacks_header"))
        .filter("lacks_header")
        .selectExpr(
            "file_name",
            "part",
            "false AS is_record",
            f"'{','.join(FIELDS)}' AS line_text",
        )
    )
    (
        parts_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "is_record", "line_no")
        .select("file_name", "part", "line_text")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("file_name", "part")
        .text(folder, lineSep="\n")
    )


def read_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all extract lines in ``folder`` as ``file_name``, ``line_no``, ``line_text``."""
    return number_lines(scan_lines(spark.read, folder), folder)


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read UTF-8 lines under ``folder`` with their path and block offset, as a batch or stream."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )


def number_lines(scanned_df: DataFrame, folder: str) -> DataFrame:
    """Assign an extract name and line number to each line from :func:`scan_lines`.

    A large file is read by many tasks, one block each. Lines are counted per block, and only
    those counts are summed per extract, so no task ever holds a whole file. Repeated headers in
    later parts are dropped.
    """
    lines_df = materialize(
        scanned_df.selectExpr("*", "monotonically_increasing_id() AS tick")
    )
    block_window = Window.partitionBy("file_name").orderBy(
        "part", "path", "block_start"
    )
    repeats_header = (col("block_start") == 0) & (row_number().over(block_window) > 1)
    blocks_df = (
        lines_df.groupBy("path", "block_start")
        .agg(F.min("tick").alias("first_tick"), count("*").alias("line_count"))
        .withColumns(
            _extract_name_and_part_columns(Folder(scanned_df.sparkSession, folder))
        )
        .withColumn("skipped", repeats_header.cast("int"))
        .withColumn(
            "last_line_no", F.sum(col("line_count") - col("skipped")).over(block_window)
        )
        .selectExpr(
            "path",
            "block_start",
            "file_name",
            "first_tick + skipped AS first_kept_tick",
            "last_line_no - (first_tick + line_count - 1) AS shift",
        )
    )
    return (
        lookup(lines_df, materialize(blocks_df), ["path", "block_start"], "inner")
        .filter("tick >= first_kept_tick")
        .selectExpr("file_name", "tick + shift AS line_no", "line_text")
    )


def _extract_name_and_part_columns(folder: Folder) -> dict[str, Column]:
    """Derive the ``file_name`` and ``part`` columns from the file path.

    A plain file is named by its path relative to ``folder``, and a part by its parent extract.
    """
    depth = len(re.split("/+", folder.uri))
    relative_path = _percent_decode(f"split(path, '/+', {depth + 1})[{depth}]")
    extract_name = _percent_decode(
        f"regexp_extract({relative_path}, r'{_PART_PATH}', 1)"
    )
    file_name = f"CASE {extract_name} WHEN '' THEN {relative_path} WHEN '{_NO_NAME}' THEN '' ELSE {extract_name} END"
    return {
        "file_name": expr(file_name),
        "part": expr(
            f"try_cast(regexp_extract({relative_path}, r'{_PART_PATH}', 2) AS bigint)"
        ),
    }


def _percent_decode(path_expr: str) -> str:
    """Build SQL to percent-decode a path. Unlike in form encoding, a plus sign is literal."""
    return f"url_decode(replace({path_expr}, '+', '%2B'))"
