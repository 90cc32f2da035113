"""Shared helpers for corpus operators: batch text processing and joining results to documents.

A document is identified by its id and text. Rows that match on both are duplicates and get the
same results. Rows with different texts are distinct documents, even if their ids are equal or null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillhouse.llm.arrays import iter_slices
from tillhouse.operators.joins import column, make_unique_column_name
from tillhouse.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum number of document id hashes to broadcast (8 bytes each).
MAX_BROADCAST_IDS = 2_000_000


def frees_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator so Spark deletes shuffle files as each materialized step finishes.

    Otherwise the files stay on executor disks until garbage collection triggers their cleanup.
    """

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        conf = docs.sparkSession.conf
        previous_value = conf.get(CLEANUP_SETTING)
        conf.set(CLEANUP_SETTING, True)
        try:
            return operator(docs, *args, **kwargs)
        finally:
            conf.set(CLEANUP_SETTING, previous_value)

    return wrapper


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def document_key(id_col: str, text_col: str) -> Column:
    return struct(
        column(id_col).alias("id"), F.hash(column(text_col)).alias("text_hash")
    )


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select only the ``doc`` key, ``text`` and ``extra_cols`` to avoid column name collisions."""
    key = document_key(id_col, text_col)
    return docs.select(key.alias("doc"), column(text_col).alias("text"), *extra_cols)


def map_batches(rows: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with a byte limit that keeps batches small even for long texts."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], tuple],
    output_ddl: str,
    text_col: str = "text",
) -> DataFrame:
    """Flat-map each text to zero or more rows with the columns declared in ``output_ddl``.

    ``func`` takes a slice of texts. It returns an array with each output row's source text index,
    followed by one array per new column. All columns except ``text_col`` are passed through.
    """
    passthrough_schema = rows.drop(text_col).schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[text_col]):
                text_idx, *new_cols = func(batch[text_col][row_slice])
                text_idx = pa.array(text_idx, pa.int64())
                passthrough_cols = [
                    batch[name][row_slice].take(text_idx)
                    for name in passthrough_schema.names
                ]
                yield pa.record_batch(
                    [*passthrough_cols, *new_cols], names=schema.names
                ).cast(arrow_schema)

    return map_batches(rows, process_partition, schema)


def make_text_udf(
    spark: SparkSession, convert: Callable[[pa.Array], object], result: DataType
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from ``convert``, which maps a slice of texts to one value per text."""
    _limit_arrow_batch_size(spark)
    arrow_type = to_arrow_type(result)

    def convert_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(convert(texts[row_slice]), arrow_type)
            for row_slice in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(convert_batch, result)


def join_to_documents(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str, how: str = "left"
) -> DataFrame:
    """Join ``results``, which must have at most one row per ``doc``, to the documents.

    ``how`` is ``left``, ``inner``, or ``once`` for an inner join that also deduplicates documents.
    Result columns overwrite columns of ``docs`` with the same name. If the result ids are few
    enough to broadcast, only the matching documents are shuffled; otherwise all documents are.
    """
    results = materialize(results)
    key_col, result_col, hash_col = (
        make_unique_column_name(name, docs) for name in ("_doc", "_found", "_mark")
    )
    field_names = results.drop("doc").columns
    packed = results.select(
        col("doc").alias(key_col), struct(*map(column, field_names)).alias(result_col)
    )
    keyed_docs = docs.withColumns(
        {key_col: document_key(id_col, text_col), hash_col: xxhash64(column(id_col))}
    )
    candidates = keyed_docs
    unmatched = keyed_docs.limit(0)
    if results.count() <= MAX_BROADCAST_IDS:
        id_hashes = broadcast(results.select(xxhash64("doc.id").alias(hash_col)))
        candidates, unmatched = (
            keyed_docs.join(id_hashes, hash_col, join_type)
            for join_type in ("left_semi", "left_anti")
        )
    if how == "once":
        candidates = candidates.dropDuplicates([key_col])
        how = "inner"
    joined = candidates.join(packed, key_col, how)
    if how == "left":
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined.withColumns(
        {name: col(result_col)[name] for name in field_names}
    ).drop(key_col, result_col, hash_col)


def remove_spans(
    docs: DataFrame, spans: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Add the sorted ``removed_spans`` and ``kept_bytes``, the UTF-8 text without those spans.

    ``spans`` must have ``doc`` and the byte offsets ``start`` and ``end``. Spans must not overlap.
    """
    span = struct("start", "end").cast("struct<start: int, end: int>")
    spans_by_doc = spans.groupBy("doc").agg(
        sort_array(collect_list(span)).alias("removed_spans")
    )
    joined = join_to_documents(docs, spans_by_doc, id_col, text_col).withColumns(
        {
            "removed_spans": coalesce("removed_spans", array()),
            "kept_bytes": column(text_col).cast("binary"),
        }
    )
    segments = zip_with(
        array_prepend("removed_spans.end", 0),
        array_append("removed_spans.start", length("kept_bytes")),
        lambda start, end: substring("kept_bytes", start + 1, end - start).cast(
            "string"
        ),
    )
    remaining_bytes = when(
        size("removed_spans") > 0, array_join(segments, "").cast("binary")
    )
    return joined.withColumn("kept_bytes", remaining_bytes.otherwise(col("kept_bytes")))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
