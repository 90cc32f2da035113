"""Task-local word shingling, MinHash signatures and pairwise comparison of small text batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    TextBatch,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
)

NUM_MINHASHES = 128
MAX_BATCH_CELLS = 1 << 21


def build_shingle_sets(
    texts: TextBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated, and the count per text."""
    words = texts.words(texts.lowered())
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    shingles = words.grams(shingle_size)[
        concat_ranges(words.bounds[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    text_ids = lengths_to_segment_ids(shingle_counts)
    is_first = run_start_mask(shingles) | run_start_mask(text_ids)
    return shingles[is_first], np.bincount(
        text_ids[is_first], minlength=len(shingle_counts)
    )


def compute_minhash_signatures(texts: TextBatch, shingle_size: int, seed: int) -> tuple:
    """Return each text's index, shingle set size and digest, MinHash signature and 8-bit sketch."""
    shingles, set_sizes = build_shingle_sets(texts, shingle_size)
    non_empty = np.flatnonzero(set_sizes)
    starts = lengths_to_offsets(set_sizes)[non_empty]
    digests = np.zeros((len(set_sizes), 2), np.uint64)
    for digest_index, values in enumerate((shingles, mix64(shingles))):
        digests[non_empty, digest_index] = np.add.reduceat(values, starts)
    minhashes = np.zeros((len(set_sizes), NUM_MINHASHES), np.uint64)
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=NUM_MINHASHES, dtype=np.uint64)
        | 1
    )
    for hash_index, multiplier in enumerate(multipliers):
        minhashes[non_empty, hash_index] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    signatures = mix64(minhashes).astype(np.uint32)
    binary_columns = map(
        _rows_to_binary, (digests, signatures, signatures.astype(np.uint8))
    )
    return np.arange(len(set_sizes)), set_sizes, *binary_columns


def count_sketch_matches(sketches: pa.ChunkedArray) -> np.ndarray:
    """Count the matching MinHash values for every pair of sketches."""
    minhashes = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        -1, NUM_MINHASHES
    )
    match_counts = np.empty((len(minhashes), len(minhashes)), np.uint8)
    batch_size = max(MAX_BATCH_CELLS // minhashes.size, 1)
    for start in range(0, len(minhashes), batch_size):
        matches = (minhashes[start : start + batch_size, None] == minhashes).view(
            np.uint64
        )
        match_counts[start : start + batch_size] = np.bitwise_count(matches).sum(
            axis=2, dtype=np.uint8
        )
    return match_counts


def count_shared_shingles(texts: TextBatch, shingle_size: int) -> np.ndarray:
    """Return the pairwise intersection sizes of the shingle sets, with set sizes on the diagonal.

    Shingles that occur in exactly the same texts are merged into one weighted column of the
    membership matrix. Near-duplicates therefore need few columns, regardless of their length.
    """
    shingles, set_sizes = build_shingle_sets(texts, shingle_size)
    order = shingles.argsort()
    text_ids = lengths_to_segment_ids(set_sizes)[order]
    posting_starts = np.flatnonzero(run_start_mask(shingles[order]))
    doc_freqs = np.diff(posting_starts, append=len(order))
    posting_hashes = np.add.reduceat(
        mix64(text_ids.astype(np.uint64) + 1), posting_starts
    )
    shared = np.flatnonzero(doc_freqs > 1)
    _, representatives, weights = np.unique(
        posting_hashes[shared], return_index=True, return_counts=True
    )
    intersection_sizes = np.zeros((len(set_sizes), len(set_sizes)))
    batch_size = max(MAX_BATCH_CELLS // len(set_sizes), 1)
    for start in range(0, len(representatives), batch_size):
        columns = shared[representatives[start : start + batch_size]]
        membership = np.zeros((len(set_sizes), len(columns)))
        membership[
            text_ids[concat_ranges(posting_starts[columns], doc_freqs[columns])],
            lengths_to_segment_ids(doc_freqs[columns]),
        ] = 1
        intersection_sizes += (
            membership * weights[start : start + batch_size]
        ) @ membership.T
    np.fill_diagonal(intersection_sizes, set_sizes)
    return intersection_sizes


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given symmetric ``adjacency``."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(binary_type, len(matrix), [None, pa.py_buffer(matrix)])
