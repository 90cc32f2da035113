"""Hash-based deduplication of lines and paragraphs, keeping the first occurrence of each.

Texts are split into units. Each unit is normalised to lowercase words without punctuation and
hashed to a 128-bit digest. A single aggregation over the corpus finds the best-ranked document for
each digest, and all other occurrences are removed from their texts.

A passage pasted into the middle of a line shares no whole line with its source, so the sentences
within lines can also be hashed as units.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from tillhouse.llm.arrays import (
    SPACE_BYTE,
    HASH_MULTIPLIER,
    TextBatch,
    WordBatch,
    run_start_mask,
    concat_ranges,
    mix64,
)
from tillhouse.llm.documents import (
    remove_spans,
    frees_shuffles,
    select_keyed_texts,
    map_texts,
)
from tillhouse.operators.joins import column, lookup
from tillhouse.runtime import materialize

UNITS = ("paragraph", "line", "sentence")
_HASHED_UNITS_SCHEMA = (
    "high long, low long, start int, end int, first_word int, end_word int, "
    "again boolean, whole boolean, whole_again boolean"
)


@frees_shuffles
def remove_repeated_lines(
    docs: DataFrame,
    units: Sequence[str] = ("line",),
    min_words: int = 1,
    rank: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    all_lines: bool = False,
) -> DataFrame:
    """Deduplicate text, adding ``kept_text`` and ``removed_spans`` (original UTF-8 byte offsets).

    ``units`` is one or more of paragraph, line and sentence. Each unit's first occurrence is kept
    in the document with the lowest ``rank``, with ties broken by lowest id. Adjacent duplicates are
    merged into one span, which is removed if it has at least ``min_words`` words, so short common
    phrases can be preserved. With ``all_lines``, duplicate lines and paragraphs are removed
    regardless of length. Trailing separators are removed with their unit.

    Null, empty and wordless texts are unchanged. Null ranks and ids sort last. Rows that tie on
    both, such as duplicate rows, are each treated as the first. Empty input returns an empty
    result. Other columns are preserved unless their names clash with the added ones or
    ``kept_bytes``.
    """
    if not units or set(units) - set(UNITS):
        raise ValueError(f"units must be some of {UNITS}")
    keys = [column(id_col)] if rank is None else [rank, column(id_col)]
    nulls_last_keys = [field for key in keys for field in (key.isNull(), key)]
    sort_key = struct(
        *(field.alias(f"key{i}") for i, field in enumerate(nulls_last_keys))
    )
    texts = select_keyed_texts(docs, id_col, text_col, sort_key.alias("rank"))
    hashed_units = materialize(
        map_texts(
            texts,
            lambda batch: hash_units(TextBatch.of(batch), units),
            _HASHED_UNITS_SCHEMA,
        )
    )

    first_occurrences = (
        hashed_units.groupBy("high", "low")
        .agg(
            F.min("rank").alias("best_rank"),
            F.min(when(col("whole"), col("rank"))).alias("best_whole_rank"),
            count("*").alias("occurrences"),
        )
        .filter("occurrences > 1")
    )
    is_duplicate_line = expr("whole_again OR whole AND rank > best_whole_rank") & lit(
        all_lines
    )
    duplicates = (
        lookup(
            hashed_units,
            first_occurrences.drop("occurrences"),
            ["high", "low"],
            "inner",
        )
        .filter("again OR rank > best_rank")
        .select(
            "doc",
            "start",
            "end",
            "first_word",
            "end_word",
            is_duplicate_line.alias("is_line"),
        )
        .distinct()
    )
    span_window = Window.partitionBy("doc", "span")
    units_to_remove = (
        _assign_spans(duplicates)
        .withColumn(
            "words",
            F.max("end_word").over(span_window) - F.min("first_word").over(span_window),
        )
        .filter((col("words") >= min_words) | col("is_line"))
    )
    spans = (
        _assign_spans(units_to_remove)
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    deduplicated = remove_spans(docs, spans, id_col, text_col)
    return deduplicated.withColumn("kept_text", col("kept_bytes").cast("string")).drop(
        "kept_bytes"
    )


def hash_units(texts: TextBatch, units: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Hash each unit and return its text index, digest, byte range, word range and three flags.

    The flags indicate whether the unit occurs earlier in the same text, whether it is a whole line
    or paragraph, and whether both it and an earlier occurrence in that text are whole.
    """
    folded = texts.folded()
    words = texts.words(folded)
    unit_arrays = [
        _extract_units(_find_unit_boundaries(texts, folded, words, unit), texts, words)
        for unit in units
    ]
    is_whole = np.repeat(
        [unit != "sentence" for unit in units],
        [len(arrays[0]) for arrays in unit_arrays],
    )
    unit_arrays = [np.concatenate(values) for values in zip(*unit_arrays)]
    order = np.lexsort((~is_whole, unit_arrays[5], unit_arrays[1], unit_arrays[0]))
    text_idx, high, low, *offsets, is_whole = (
        values[order] for values in (*unit_arrays, is_whole)
    )
    is_duplicate = ~(
        run_start_mask(text_idx) | run_start_mask(high) | run_start_mask(low)
    )
    # A single-sentence line is extracted as both unit types but counts as one occurrence.
    is_distinct = ~is_duplicate | run_start_mask(offsets[2])
    is_whole_duplicate = np.zeros_like(is_whole)
    is_whole_duplicate[is_whole & is_distinct] = ~run_start_mask(
        np.cumsum(~is_duplicate)[is_whole & is_distinct]
    )
    flags = (is_duplicate, is_whole, is_whole_duplicate)
    return tuple(
        values[is_distinct] for values in (text_idx, high, low, *offsets, *flags)
    )


def _assign_spans(units: DataFrame) -> DataFrame:
    """Assign a ``span`` id to each run of adjacent or overlapping units within a document."""
    doc_window = Window.partitionBy("doc").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return units.withColumn(
        "span", count_if(col("first_word") > prev_max_end).over(doc_window)
    )


def _find_unit_boundaries(
    texts: TextBatch, folded: np.ndarray, words: WordBatch, unit: str
) -> np.ndarray:
    """Return the byte offsets at which a unit may start."""
    data = np.frombuffer(texts.data, np.uint8)
    newlines = np.flatnonzero(data == ord("\n"))
    boundaries = [texts.bounds, newlines + 1]
    if unit == "paragraph":
        non_space_counts = np.cumsum(texts.lowered() != SPACE_BYTE)[newlines]
        boundaries[1] = newlines[~run_start_mask(non_space_counts)] + 1
    elif unit == "sentence":
        terminators = np.flatnonzero(
            (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        )
        boundaries.append(terminators[data[terminators + 1] == SPACE_BYTE] + 2)
        # Treat a capitalised word as a sentence start even without preceding punctuation.
        first_letter = words.starts + (data[words.starts] > 127)
        boundaries.append(words.starts[data[first_letter] != folded[first_letter]])
    return np.sort(np.concatenate(boundaries))


def _extract_units(
    boundaries: np.ndarray, texts: TextBatch, words: WordBatch
) -> tuple[np.ndarray, ...]:
    next_word = words.starts.searchsorted(boundaries)
    has_words = np.diff(next_word, append=len(words.starts)) > 0
    starts = boundaries[has_words]
    word_offsets = next_word[has_words]
    word_counts = np.diff(word_offsets, append=len(words.starts))
    text_idx = texts.bounds.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(texts.data))[1:], texts.bounds[text_idx + 1] - 1
    )
    positional_hashes = mix64(
        words.hashes + concat_ranges(0, word_counts).astype(np.uint64) * HASH_MULTIPLIER
    )
    hash_lanes = (positional_hashes, mix64(positional_hashes))
    high, low = (
        np.add.reduceat(lane, word_offsets).view(np.int64) for lane in hash_lanes
    )
    text_start = texts.bounds[text_idx]
    first_word = word_offsets - words.bounds[text_idx]
    return (
        text_idx,
        high,
        low,
        starts - text_start,
        ends - text_start,
        first_word,
        first_word + word_counts,
    )
