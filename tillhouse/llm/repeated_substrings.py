"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A window is the first ``min_bytes`` of a suffix. Identical windows are adjacent in a suffix array,
so the array can be built one bucket at a time as long as identical windows share a bucket:

1. Bucket each window by its minimizer (minimum n-gram hash). Consecutive windows usually share a
   minimizer, so they are shuffled as a single text segment instead of one row per window.
2. Skip segments that are alone in their bucket and cannot match themselves, without fetching them.
3. Deduplicate and count identical segments so each is sorted once. Split buckets that are still
   too large for a task using longer n-grams, up to the full window.
4. Sort each bucket's suffixes with a difference cover and flag adjacent duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lag,
    length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    TextBatch,
    run_start_mask,
    sliding_uint64_view,
    concat_ranges,
    mix64,
)
from tillhouse.llm.documents import (
    join_to_documents,
    remove_spans,
    frees_shuffles,
    select_keyed_texts,
    map_texts,
)
from tillhouse.llm.suffix_sort import iter_sorted_buckets
from tillhouse.operators.joins import column, lookup
from tillhouse.runtime import materialize

MAX_WINDOWS_PER_SEGMENT = 1024
HASH_BATCH_WINDOWS = 1 << 15
BLOCK_BYTES = 1 << 20
MAX_BUCKET_BYTES = 4 << 20


@frees_shuffles
def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches
    are exact, are computed on the original input and never cross document boundaries. Adds
    ``removed_spans``, the maximal removed ranges as UTF-8 byte offsets, and ``kept_bytes``, which
    may begin or end in the middle of a character.

    Null texts and texts shorter than ``min_bytes`` are unchanged. A duplicate row counts as another
    occurrence of its text. IDs may be null or duplicated. Empty input produces an empty result.
    Other columns are preserved unless their name conflicts with an added column.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    # N-gram size for each bucketing level, from coarse buckets to one bucket per window.
    ngram_sizes = sorted(
        {math.ceil(min_bytes * fraction) for fraction in (0.32, 0.92, 1)}
    )
    segments = _find_candidate_segments(
        docs, min_bytes, ngram_sizes[0], id_col, text_col
    )
    repeated_windows = _find_repeated_windows(
        segments, min_bytes, ngram_sizes[1:], max_bucket_bytes
    )

    window_spec = Window.partitionBy("owner").orderBy("first")
    is_span_start = col("first") > lag("last").over(window_spec) + min_bytes
    spans = (
        repeated_windows.distinct()
        .withColumn("span", count_if(is_span_start).over(window_spec))
        .groupBy(col("owner").alias("doc"), "span")
        .agg(F.min("first").alias("start"), (F.max("last") + min_bytes).alias("end"))
    )
    return remove_spans(docs, spans, id_col, text_col)


def split_into_segments(
    texts: TextBatch, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Split texts into runs of consecutive windows that share a minimizer (minimum n-gram hash).

    Returns each segment's text index, minimizer, offset, window count, and whether the minimizer
    recurs within it. A segment can only contain duplicate windows if its minimizer recurs.
    """
    window_counts = np.maximum(texts.lengths - window_size + 1, 0)
    text_starts = texts.bounds[:-1]
    window_stops = texts.bounds[:-1] + window_counts
    batches = [(np.empty(0, int),) * 4 + (np.empty(0, bool),)]
    num_positions = int(window_stops[window_counts > 0].max(initial=0))
    for base in range(0, num_positions, HASH_BATCH_WINDOWS):
        batch_size = min(HASH_BATCH_WINDOWS, num_positions - base)
        hashes = _hash_ngrams(
            texts.data[base : base + batch_size + window_size + 7], ngram_size
        )
        minimizers = _sliding_minimum(hashes, window_size - ngram_size + 1)[:batch_size]
        is_start = run_start_mask(minimizers)
        minimizer_recurs = np.append(
            (hashes[: batch_size - 1] == minimizers[:-1]) & ~is_start[1:], False
        )
        for boundaries in (text_starts, window_stops):
            is_start[
                boundaries[slice(*boundaries.searchsorted([base, base + batch_size]))]
                - base
            ] = True
        starts = np.flatnonzero(is_start)
        split_counts = -(-np.diff(starts, append=batch_size) // MAX_WINDOWS_PER_SEGMENT)
        starts = (
            np.repeat(starts, split_counts)
            + concat_ranges(0, split_counts) * MAX_WINDOWS_PER_SEGMENT
        )
        text_ids = text_starts.searchsorted(base + starts, "right") - 1
        segment_columns = (
            text_ids,
            minimizers[starts].view(np.int64),
            base + starts - text_starts[text_ids],
            np.diff(starts, append=batch_size),
            np.logical_or.reduceat(minimizer_recurs, starts),
        )
        within_text = base + starts < window_stops[text_ids]
        batches.append(tuple(values[within_text] for values in segment_columns))
    return tuple(map(np.concatenate, zip(*batches)))


def _hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    hashed_bytes = min(ngram_size, 8)
    hashes = mix64(sliding_uint64_view(data) << np.uint64(64 - 8 * hashed_bytes))
    while hashed_bytes < ngram_size:
        step = min(hashed_bytes, ngram_size - hashed_bytes)
        hashes = (
            hashes[:-step] * (HASH_MULTIPLIER + np.uint64(2 * hashed_bytes))
            + hashes[step:]
        )
        hashed_bytes += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_candidate_segments(
    docs: DataFrame, window_size: int, ngram_size: int, id_col: str, text_col: str
) -> DataFrame:
    """Return the segments, with their bytes, whose bucket may contain duplicate windows."""
    segments = materialize(
        map_texts(
            select_keyed_texts(docs, id_col, text_col),
            lambda texts: split_into_segments(
                TextBatch.of(texts), window_size, ngram_size
            ),
            "bucket long, offset int, windows int, recurs boolean",
        )
    )
    candidate_buckets = (
        segments.groupBy("bucket")
        .agg(expr("sum(if(recurs, 2, 1)) AS runs"))
        .filter("runs > 1")
    )
    candidates_by_doc = (
        lookup(segments, candidate_buckets.select("bucket"), ["bucket"], "left_semi")
        .groupBy("doc")
        .agg(
            sort_array(collect_set(struct("offset", "windows", "bucket"))).alias("runs")
        )
    )
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    candidate_docs = select_keyed_texts(
        join_to_documents(texts, candidates_by_doc, "id", "text", "inner"),
        "id",
        "text",
        col("runs"),
    )
    return candidate_docs.selectExpr(
        "doc", "binary(text) AS whole", "inline(runs)"
    ).selectExpr(
        "doc AS owner",
        "1L AS copies",
        "bucket",
        "offset",
        f"substring(whole, offset + 1, windows + {window_size - 1}) AS bytes",
    )


def _find_repeated_windows(
    segments: DataFrame,
    window_size: int,
    next_ngram_sizes: Sequence[int],
    max_bucket_bytes: int,
) -> DataFrame:
    """Return the runs of repeated windows for each ``owner``, as offsets ``first`` to ``last``."""
    segments = materialize(segments.withColumn("digest", unhex(sha2("bytes", 256))))
    distinct_segments = materialize(
        segments.groupBy("bucket", "digest", "bytes")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("size", length("bytes"))
    )
    bucket_sizes = distinct_segments.groupBy("bucket").agg(F.sum("size").alias("size"))
    total_bytes, largest_bucket_bytes = bucket_sizes.agg(
        F.sum("size"), F.max("size")
    ).first()
    num_blocks = (total_bytes or 0) // BLOCK_BYTES + 1
    if next_ngram_sizes and (largest_bucket_bytes or 0) > max_bucket_bytes:
        oversized_buckets = materialize(
            bucket_sizes.filter(col("size") > max_bucket_bytes).select("bucket")
        )
        oversized, remaining = (
            lookup(distinct_segments, oversized_buckets, ["bucket"], how)
            for how in ("semi", "anti")
        )
        subsegments = _resplit_segments(oversized, window_size, next_ngram_sizes[0])
        oversized_runs = _find_repeated_windows(
            subsegments, window_size, next_ngram_sizes[1:], max_bucket_bytes
        )
        runs = _find_repeats_by_suffix_sort(
            remaining, window_size, num_blocks
        ).unionByName(oversized_runs)
    else:
        runs = _find_repeats_by_suffix_sort(distinct_segments, window_size, num_blocks)
    runs_by_segment = runs.groupBy(col("owner").alias("digest")).agg(
        collect_list(struct("first", "last")).alias("runs")
    )
    occurrences = segments.select("owner", "offset", "digest")
    return (
        lookup(occurrences, materialize(runs_by_segment), ["digest"], "inner")
        .selectExpr("owner", "offset", "inline(runs)")
        .selectExpr("owner", "offset + first AS first", "offset + last AS last")
    )


def _resplit_segments(
    segments: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    def split_batch(values: pa.Array) -> tuple:
        texts = TextBatch.of(values)
        text_ids, buckets, offsets, window_counts, _ = split_into_segments(
            texts, window_size, ngram_size
        )
        starts = texts.bounds[text_ids] + offsets
        spans = map(
            slice, starts.tolist(), (starts + window_counts + window_size - 1).tolist()
        )
        return (
            text_ids,
            buckets,
            offsets,
            pa.array([texts.data[span] for span in spans], pa.binary()),
        )

    parent_segments = segments.selectExpr("digest AS owner", "copies", "bytes AS text")
    return map_texts(
        parent_segments, split_batch, "bucket long, offset int, bytes binary"
    )


def _find_repeats_by_suffix_sort(
    segments: DataFrame, window_size: int, num_blocks: int
) -> DataFrame:
    """Return the runs of repeated windows in each segment, with its digest as ``owner``."""

    def mark_repeats(block: pa.Table) -> pa.Table:
        texts = TextBatch.of(block["bytes"])
        window_counts = texts.lengths - window_size + 1
        has_duplicates = np.repeat(block["copies"].to_numpy() > 1, texts.lengths + 1)
        is_repeated = np.zeros(len(texts.data), bool)
        for order, is_run_start in iter_sorted_buckets(
            texts.data, concat_ranges(texts.bounds[:-1], window_counts), window_size
        ):
            is_repeated[order] = has_duplicates[order] | ~(
                is_run_start & np.append(is_run_start[1:], True)
            )
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
        segment_ids = texts.bounds.searchsorted(boundaries[0::2], "right") - 1
        starts, ends = (
            (boundaries.reshape(-1, 2) - texts.bounds[segment_ids, None])
            .astype(np.int32)
            .T
        )
        return pa.table(
            {
                "owner": block["digest"].take(segment_ids),
                "first": starts,
                "last": ends - 1,
            }
        )

    block_id = pmod(xxhash64("bucket"), num_blocks).alias("block")
    segments_by_block = segments.select(block_id, "digest", "bytes", "copies").groupBy(
        "block"
    )
    return segments_by_block.applyInArrow(
        mark_repeats, "owner binary, first int, last int"
    )
