"""File stream sources, and helpers that replay stored tables as streams for backfills."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.operators.sets import compute_content_id
from tillhouse.runtime import create_temp_dir
from tillhouse.schemas import Table
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import read_table, table_path

DEFAULT_NUM_BATCHES = 3


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader, overriding Spark's default of skipping files over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the table's schema."""
    reader = (
        create_file_stream_reader(spark)
        .schema(table.ddl)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batch_if_absent(
    inbox: str, df: DataFrame, write_fn: Callable[[DataFrame, str], None]
) -> None:
    """Atomically write ``df`` to ``inbox`` using ``write_fn``, unless an identical batch exists."""
    folder = Folder(df.sparkSession, inbox)
    content_id = compute_content_id(df)
    if not folder.has(content_id):
        with folder.drafting(content_id) as temp_path:
            write_fn(df, temp_path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    num_batches: int = DEFAULT_NUM_BATCHES,
    inbox: str | None = None,
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``num_batches`` unordered micro-batches.

    File streams read whole files, so a table with too few files is split first. The split files go
    to a temporary directory, or to a persistent ``inbox`` so that an interrupted stream can resume.
    """
    folder = table_path(data_dir, table)
    df = read_table(spark, data_dir, table)
    file_count = len(df.inputFiles())
    if file_count < num_batches:
        folder = inbox or create_temp_dir(spark, "arrivals")
        rows_per_file = ceil(df.count() / num_batches)
        writer = df.write.option("maxRecordsPerFile", rows_per_file)
        write_batch_if_absent(folder, df, lambda _, path: writer.parquet(path))
        written = spark.read.schema(table.ddl).parquet(folder, recursiveFileLookup=True)
        file_count = len(written.inputFiles())
    return read_parquet_stream(spark, folder, table, ceil(file_count / num_batches))
