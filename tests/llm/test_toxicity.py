"""Tests for the string kernel against its definition and the toxicity model on held-out texts.

The insults are synthetic test data and do not target anyone.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.string_kernel import DECAY, KERNEL_DEGREE, Landmarks
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

INSULTS = ["blockhead", "nitwit", "numbskull", "halfwit"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_word(rng: Random, word: str) -> str:
    sentences = [generate_text(rng, 8) for _ in range(5)]
    sentences[rng.randrange(5)] += f" {word} {generate_text(rng, 2)}"
    return ". ".join(sentences) + "."


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng = Random(seed)
    labels = [int(n % 4 == 0) for n in range(count)]
    return [
        (generate_text_with_word(rng, rng.choice(INSULTS) * toxic), toxic)
        for toxic in labels
    ]


def collect_scores(spark, model, texts: list) -> list[float]:
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.score for row in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(1, 400))
    edge_case_texts = [(None, "no id"), (400, None), (401, "no label"), (0, texts[0])]
    edge_case_labels = [(None, 1), (400, 1), (401, None), (0, 1), (0, 0), (999, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_case_texts])
    )
    labels_df = documents(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA)
    return fit_toxicity(docs_df, labels_df, landmarks=96)


def test_kernel_sums_decayed_common_subsequences():
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            weights[padded[a] + padded[b] + padded[c]] += DECAY ** (c - a - 2) * (
                c - a <= 5
            )
        norm = math.hypot(*weights.values())
        return Counter({key: value / norm for key, value in weights.items()})

    def compute_kernel(a: str, b: str) -> float:
        return (
            sum(
                value * extract_features(b)[key]
                for key, value in extract_features(a).items()
            )
            ** KERNEL_DEGREE
        )

    words = ["nitwit", "nitxwit", "a", "banana", "züñé"]
    expected = [[compute_kernel(a, b) for b in words] for a in words]
    landmarks = Landmarks(words)
    assert landmarks.kernel(words) == pytest.approx(np.array(expected), abs=1e-5)
    embeddings = landmarks.kernel(words) @ landmarks.whitening()
    assert embeddings @ embeddings.T == pytest.approx(np.array(expected), abs=1e-4)


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*generate_labelled_texts(2, 200))
    assert [int(score >= 0.5) for score in collect_scores(spark, model, texts)] == list(
        labels
    )


def test_detects_insults_obfuscated_by_separators_and_inserted_characters(spark, model):
    obfuscated = ["N.I.T.W.I.T", "n i t w i t", "half-wit", "blockqhead", "numb5skull"]
    obfuscated += ["nit\N{ZERO WIDTH SPACE}wit"]
    assert (
        min(
            collect_scores(
                spark,
                model,
                [generate_text_with_word(Random(3), word) for word in obfuscated],
            )
        )
        >= 0.5
    )


def test_detects_insults_split_by_spaces(spark, model):
    # The split words are synthetic test data.
    split_words = [
        f"{word[:i]} {word[i:]}" for word in INSULTS for i in range(1, len(word))
    ]
    split_words += ["Nu mb  sk ull"]
    unsplit_words = [word.replace(" ", "") for word in split_words]
    actual, expected, cross_boundary_scores = (
        collect_scores(
            spark, model, [generate_text_with_word(Random(3), word) for word in words]
        )
        for words in (split_words, unsplit_words, ["ni t. wit", "ni t\nwit"])
    )
    assert actual == pytest.approx(expected) and max(
        cross_boundary_scores
    ) < 0.5 <= min(actual)


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(Random(4), 100_000)
    clean_score, toxic_score = collect_scores(
        spark, model, [long_text, long_text + " nitwit"]
    )
    assert clean_score < 0.5 <= toxic_score


def test_scores_edge_case_rows(spark, model):
    scores = collect_scores(
        spark, model, [None, "", " ?! ", "x" * 100_000, "same", "same"]
    )
    assert all(0 <= score < 0.5 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[4] == scores[5]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, [(None, "text")])), model
    )
    assert preserves_conflicting_columns(scored_df, but=("score",))
    assert collect_scores(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_fits_model_with_zero_or_one_label(spark, labels):
    fitted_model = fit_toxicity(
        documents(spark, [(1, "nitwit")]), documents(spark, labels, LABELS_SCHEMA)
    )
    assert (collect_scores(spark, fitted_model, ["nitwit"])[0] >= 0.5) == (
        labels == [(1, 1)]
    )
