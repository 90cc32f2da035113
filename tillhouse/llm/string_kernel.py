"""A subsequence string kernel, and a support vector machine on its Nystroem approximation.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002): two words are
similar if they share three-character subsequences, with a decay factor applied for each skipped
character. This makes the similarity robust to single-character insertions and deletions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_segment_ids,
    concat_ranges,
)

DECAY = 0.8
# Offsets of a subsequence's second and third characters. At most three characters are skipped.
SUBSEQUENCE_OFFSETS = list(combinations(range(1, 6), 2))
# The normalised kernel is raised to this power to suppress weak similarities.
KERNEL_DEGREE = 3
FEATURE_BITS = 20
CHARACTERS_PER_BATCH = 2048
_SUBSEQUENCE_WEIGHTS = np.array(
    [DECAY ** (third - 2) for _, third in SUBSEQUENCE_OFFSETS]
)


def extract_subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse vectors in COO format: word index, subsequence hash and weight.

    Each word is padded with a space on both sides to mark its boundaries.
    """
    padded_text = "".join(f" {word} " for word in words)
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_ids = lengths_to_segment_ids(
        np.array([len(word) + 2 for word in words], int)
    ).astype(np.uint64)
    entries = []
    for pattern_id, (second, third) in enumerate(SUBSEQUENCE_OFFSETS):
        starts = np.flatnonzero(word_ids[third:] == word_ids[:-third])
        trigrams = (
            code_points[starts] << 42
            | code_points[starts + second] << 21
            | code_points[starts + third]
        )
        feature_ids = (trigrams ^ trigrams >> 29) * HASH_MULTIPLIER >> 64 - FEATURE_BITS
        entries.append(
            (word_ids[starts] << FEATURE_BITS | feature_ids) << 4 | pattern_id
        )
    entries = np.sort(np.concatenate(entries)).view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(entries >> 4))
    weights = np.add.reduceat(_SUBSEQUENCE_WEIGHTS[entries & 15], run_starts)
    unique_keys = entries[run_starts] >> 4
    word_ids = unique_keys >> FEATURE_BITS
    feature_ids = unique_keys & (1 << FEATURE_BITS) - 1
    return (
        word_ids,
        feature_ids,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class Landmarks:
    """Landmark words for the Nystroem approximation, with an inverted index on subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_ids, feature_ids, weights = extract_subsequence_features(self.words)
        order = feature_ids.argsort()
        self._word = word_ids[order]
        self._weight = weights[order]
        self._bounds = lengths_to_offsets(
            np.bincount(feature_ids, minlength=1 << FEATURE_BITS)
        ).astype(np.int32)

    def kernel(
        self, words: Sequence[str], weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the word-by-landmark kernel matrix or, given ``weights``, its weighted row sums."""
        offsets = lengths_to_offsets([len(word) + 2 for word in words])[:-1]
        batch_starts = np.flatnonzero(
            run_start_mask(offsets // CHARACTERS_PER_BATCH)
        ).tolist() or [0]
        blocks = (
            self._block(words[start:end])
            for start, end in zip(batch_starts, [*batch_starts[1:], len(words)])
        )
        return np.concatenate(
            [block if weights is None else block @ weights for block in blocks]
        )

    def sentence_kernel(self, sentences: Sequence[Sequence[str]]) -> np.ndarray:
        """Return the sentence-by-landmark kernel matrix, summing over each sentence's words."""
        rows = []
        for start in range(0, len(sentences), 256):
            batch = sentences[start : start + 256]
            word_kernel = self.kernel([word for sentence in batch for word in sentence])
            rows.append(
                np.add.reduceat(
                    word_kernel, lengths_to_offsets([*map(len, batch)])[:-1]
                )
            )
        return np.vstack(rows)

    def whitening(self) -> np.ndarray:
        """Return the Nystroem whitening matrix.

        Multiplying kernel rows by it gives features whose dot products approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        is_stable = eigenvalues > 1e-4
        return (eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])).astype(
            np.float32
        )

    def _block(self, words: Sequence[str]) -> np.ndarray:
        word_ids, feature_ids, weights = extract_subsequence_features(words)
        posting_starts = self._bounds[feature_ids]
        match_counts = self._bounds[feature_ids + 1] - posting_starts
        matches = concat_ranges(posting_starts, match_counts)
        num_landmarks = len(self.words)
        flat_indices = (
            np.repeat(word_ids * num_landmarks, match_counts) + self._word[matches]
        )
        products = np.repeat(weights, match_counts) * self._weight[matches]
        cosines = np.bincount(
            flat_indices, products, len(words) * num_landmarks
        ).astype(np.float32)
        kernel = cosines
        for _ in range(KERNEL_DEGREE - 1):
            kernel = kernel * cosines
        return kernel.reshape(len(words), num_landmarks)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method; return its weights and bias."""
    signed_features = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    )
    signed_features[~labels] *= -1

    def objective(weights: np.ndarray) -> float:
        slack = np.maximum(1 - signed_features @ weights, 0)
        return float(weights @ weights + cost * slack @ slack)

    weights = np.zeros(signed_features.shape[1], signed_features.dtype)
    while True:
        support_vectors = signed_features[signed_features @ weights < 1]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / cost
        newton_weights = np.linalg.solve(
            hessian, support_vectors.sum(axis=0, dtype=float)
        ).astype(signed_features.dtype)
        next_weights = min(
            (weights + (newton_weights - weights) / 2**n for n in range(8)),
            key=objective,
        )
        if objective(next_weights) >= 0.999 * objective(weights):
            return next_weights[:-1], float(next_weights[-1])
        weights = next_weights
