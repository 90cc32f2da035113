"""Detect exact and edited copies of benchmark items in training documents.

Every word n-gram of an item is a seed. A single corpus scan extracts the passages around candidate
seeds, a join on the n-gram pairs them with items, and each pair is scored with a word-level
Smith-Waterman alignment. Only the candidate passages are shuffled.

Frequent seeds are not filtered out, because an item that leaked into many documents makes its own
n-grams frequent. Spurious candidate pairs are pruned with an upper bound on their score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    struct,
)

from tillhouse.llm.arrays import (
    TextBatch,
    WordBatch,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.documents import join_to_documents, select_keyed_texts, map_texts
from tillhouse.operators.joins import column, lookup_all, make_unique_column_name
from tillhouse.runtime import materialize

MATCH, MISMATCH, GAP = 2, -1, -1
# The seed bitmap and the context window sizes are fixed-size hash tables: 8 MB each to broadcast.
FILTER_BITS, REACH_BITS = 26, 20


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a passage as a copy of a benchmark item.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It is a
    leak if it reaches ``min_similarity`` times the item's self-alignment score, or the score of
    ``long_match`` matching words. It must also reach the score of ``short_match`` words, unless the
    item is shorter and matches in full. Detection is guaranteed for any such copy that retains
    ``seed_words`` consecutive words from anywhere in the item.
    """

    min_similarity: float = 0.5
    long_match: int = 13
    short_match: int = 6
    seed_words: int = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and ``leak`` (the document's best alignment, if any).

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``leak`` is a struct of ``item_id``,
    ``score``, ``similarity`` and the document's word range from ``first_word`` to ``end_word``
    (exclusive). Ties are broken by smallest item id, then earliest position. Case and punctuation
    are ignored.

    Null or empty texts and items shorter than a seed never match. Items with identical words are
    deduplicated, keeping the smallest id. Ids may be null, and duplicate rows get the same result.
    An empty benchmark leaves all documents uncontaminated, and empty input returns an empty result.
    Existing columns are preserved unless an added column has the same name.
    """
    leak = struct("item_id", "score", "similarity", "first_word", "end_word")
    leaks_by_doc = (
        _find_leak_alignments(
            select_keyed_texts(docs, id_col, text_col), benchmark, rule
        )
        .groupBy("doc")
        .agg(
            count_distinct("item").alias("n_items"),
            min_by(leak, struct(-col("score"), "item_id", "first_word")).alias("leak"),
        )
    )
    return join_to_documents(docs, leaks_by_doc, id_col, text_col).withColumns(
        {
            "n_items": coalesce("n_items", lit(0)),
            "contaminated": col("leak").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, leaving the rest unchanged."""
    flag_col = make_unique_column_name("_leaked", docs)
    leaks = _find_leak_alignments(
        select_keyed_texts(docs, id_col, text_col), benchmark, rule
    )
    flagged = leaks.select("doc", lit(True).alias(flag_col)).distinct()
    return (
        join_to_documents(docs, flagged, id_col, text_col)
        .filter(column(flag_col).isNull())
        .drop(flag_col)
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in ``passage``.

    The scoring matrix is computed row by row. Each cell packs its score into the high 32 bits and
    its start offset into the low 32 bits. A cumulative maximum propagates gaps along the row.
    """
    scale = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * GAP * scale
    row, best = initial_row.copy(), initial_row.copy()
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row[1:] = np.maximum(diagonal, row[1:] + GAP * scale)
        row = (
            np.maximum.accumulate(np.maximum(row, initial_row) - gap_penalties)
            + gap_penalties
        )
        np.maximum(best, row, out=best)
    end = int((best // scale).argmax())
    return *divmod(int(best[end]), scale), end


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score by ignoring the order of the item's words."""
    prefix_sums = lengths_to_offsets(
        np.where(np.isin(passage, item), MATCH, max(MISMATCH, GAP))
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _find_leak_alignments(
    texts: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return all passage-item alignments that meet the thresholds in ``rule``."""
    items = _deduplicate_items(benchmark)
    seeds = _build_seed_ngrams(items, rule.seed_words)
    passages = _find_candidate_passages(texts, seeds, rule.seed_words)
    hits = passages.select("passage", explode(array_distinct("grams")).alias("gram"))
    candidate_pairs = materialize(
        hits.join(seeds, "gram").select("passage", "item").distinct()
    )
    lookups = [(passages.drop("grams"), ["passage"]), (items.drop("text"), ["item"])]

    def align_batch(
        item_words: pa.Array, words: pa.Array, min_scores: pa.Array
    ) -> pa.Array:
        alignments = []
        for item, passage, min_score in zip(item_words, words, min_scores.to_pylist()):
            pair = item.values.to_numpy(), passage.values.to_numpy()
            alignments.append(
                align(*pair) if score_upper_bound(*pair) >= min_score else None
            )
        return pa.array(alignments, pa.list_(pa.int32()))

    item_length = size("item_words")
    min_matches = greatest(
        least(item_length * rule.min_similarity, lit(rule.long_match)),
        least(item_length, lit(rule.short_match)),
    )
    align_udf = arrow_udf(align_batch, "array<int>").asNondeterministic()
    score, start, end = (col("alignment")[i] for i in range(3))
    return (
        lookup_all(candidate_pairs, lookups, "inner")
        .withColumn("alignment", align_udf("item_words", "words", MATCH * min_matches))
        .filter(score >= MATCH * min_matches)
        .select(
            "doc",
            "item",
            "item_id",
            score.alias("score"),
            (score / (MATCH * item_length)).alias("similarity"),
            (col("offset") + start).alias("first_word"),
            (col("offset") + end).alias("end_word"),
        )
    )


def _tokenize(texts: pa.Array) -> WordBatch:
    batch = TextBatch.of(texts)
    return batch.words(batch.folded())


def _hashes_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes & np.uint64((1 << bits) - 1)).view(np.int64)


def _to_list_array(offsets: np.ndarray, hashes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate benchmark items by word sequence and assign each a surrogate key, ``item``."""

    def tokenize_items(texts: pa.Array) -> tuple:
        words = _tokenize(texts)
        return np.arange(len(texts)), _to_list_array(words.bounds, words.hashes), texts

    return materialize(
        map_texts(
            benchmark.select("item_id", "text"),
            tokenize_items,
            "item_words array<long>, text string",
        )
        .groupBy("item_words")
        .agg(F.min("item_id").alias("item_id"), F.min("text").alias("text"))
        .withColumn("item", monotonically_increasing_id())
    )


def _build_seed_ngrams(items: DataFrame, ngram_size: int) -> DataFrame:
    """Return each ``item`` and ``gram`` pair with the max word counts ``before`` and ``after``."""

    def extract_ngrams(texts: pa.Array) -> tuple:
        words = _tokenize(texts)
        counts = np.maximum(np.diff(words.bounds) - ngram_size + 1, 0)
        ngrams = words.grams(ngram_size)[concat_ranges(words.bounds[:-1], counts)].view(
            np.int64
        )
        item_idx = lengths_to_segment_ids(counts)
        positions = concat_ranges(0, counts)
        return item_idx, ngrams, positions, counts[item_idx] - 1 - positions

    return materialize(
        map_texts(
            items.select("item", "text"),
            extract_ngrams,
            "gram long, before int, after int",
        )
        .groupBy("item", "gram")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Extract the passages (``words``) surrounding candidate seed n-grams (``grams``)."""
    slot = pmod("gram", lit(1 << FILTER_BITS))
    filter_entries = (
        seeds.withColumns({"byte": shiftright(slot, 3), "bit": (slot % 8).cast("int")})
        .groupBy("byte")
        .agg(
            expr("bit_or(shiftleft(1, bit)) AS bits"),
            F.max("before").alias("before"),
            F.max("after").alias("after"),
        )
        .toArrow()
    )
    bitmap = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    bitmap[filter_entries["byte"].to_numpy()] = filter_entries["bits"].to_numpy()
    window_sizes = np.zeros((2, 1 << REACH_BITS), np.int32)
    slot_shift = FILTER_BITS - REACH_BITS
    for table, side in zip(window_sizes, ("before", "after")):
        # Beyond this distance from the seed, gap penalties outweigh any possible match score.
        max_distance = filter_entries[side].to_numpy() * (1 + MATCH // -GAP)
        np.maximum.at(
            table, filter_entries["byte"].to_numpy() << 3 >> slot_shift, max_distance
        )
    broadcast_tables = texts.sparkSession.sparkContext.broadcast((bitmap, window_sizes))

    def extract_passages(batch: pa.Array) -> tuple:
        (bitmap, window_sizes), words = broadcast_tables.value, _tokenize(batch)
        ngrams = words.grams(seed_words)
        slots = _hashes_to_slots(ngrams, FILTER_BITS)
        hits = np.flatnonzero(bitmap[slots >> 3] >> (slots & 7) & 1)
        text_idx = words.bounds.searchsorted(hits, "right") - 1
        before, after = window_sizes[:, slots[hits] >> slot_shift]
        starts = np.minimum.accumulate(
            np.maximum(hits - before, words.bounds[text_idx])[::-1]
        )[::-1]
        ends = np.maximum.accumulate(
            np.minimum(hits + seed_words + after, words.bounds[text_idx + 1])
        )
        first_hit_idx = np.flatnonzero(
            run_start_mask(text_idx) | (starts > np.roll(ends, 1))
        )
        hit_offsets = np.append(first_hit_idx, len(hits))
        text_idx = text_idx[first_hit_idx]
        starts = starts[first_hit_idx]
        lengths = ends[hit_offsets[1:] - 1] - starts
        passage_words = _to_list_array(
            lengths_to_offsets(lengths), words.hashes[concat_ranges(starts, lengths)]
        )
        return (
            text_idx,
            starts - words.bounds[text_idx],
            passage_words,
            _to_list_array(hit_offsets, ngrams[hits]),
        )

    passages = map_texts(
        texts, extract_passages, "offset int, words array<long>, grams array<long>"
    )
    return materialize(passages.withColumn("passage", monotonically_increasing_id()))
