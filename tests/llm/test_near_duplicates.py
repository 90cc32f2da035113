"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

from tests.llm.corpus import (
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (n, len(shingles[n]), label, n == label)
        for n, label in enumerate(component_ids)
    ]


def groups(
    spark, texts: list, similarity: SimilarityConfig = SimilarityConfig()
) -> list:
    return sorted(
        near_duplicate_groups(documents(spark, enumerate(texts)), similarity).collect()
    )


def test_clusters_match_brute_force_near_similarity_threshold(spark):
    rng = Random(1)
    texts = [
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
        "x " * 50,
        "x " * 9,
        "x " * 4,
    ]
    for _ in range(40):
        words = generate_text(rng, 104).split()
        # Sharing 75 of 100 shingles meets the Jaccard threshold exactly; 74 falls below it.
        texts += [" ".join(part) for part in (words, words[:79], words[-78:])]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    long_text = generate_text(rng, 100_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 500),
        long_text[:5000] + generate_text(rng, 50_000),
    ]
    rng.shuffle(texts)
    assert groups(spark, texts) == brute_force_clusters(texts)


def test_unsplittable_dense_clusters_match_brute_force(spark_at_scale):
    rng = Random(2)
    tight_base = generate_text(rng, 300)
    loose_base = generate_text(rng, 100)
    footer = generate_text(rng, 60)
    texts = [replace_random_words(rng, tight_base, 1) for _ in range(120)] + [
        tight_base
    ] * 100
    texts += [
        replace_random_words(rng, loose_base, rng.randint(1, 4)) for _ in range(100)
    ]
    texts += [f"{generate_text(rng, 12)} {footer}" for _ in range(80)]
    rng.shuffle(texts)
    assert groups(
        spark_at_scale, texts, SimilarityConfig(node_size=16)
    ) == brute_force_clusters(texts)


def test_tree_count_grows_with_recall_and_corpus_size():
    config = SimilarityConfig()
    assert (
        SimilarityConfig(recall=0.9).trees(9)
        < config.trees(9)
        < SimilarityConfig(recall=0.9999).trees(9)
    )
    assert (
        config.trees(sum(config.descents(10**3)))
        < config.trees(sum(config.descents(10**10)))
        < 200
    )
    assert SimilarityConfig(threshold=1).trees(9) == 1


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rows = [
        (None, "a b"),
        (7, "A b"),
        (7, "A b"),
        (9, "a  b"),
        (7, "other"),
        (None, "alone"),
    ]
    rows += [(1, None), (2, None), (3, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and preserves_conflicting_columns(
        deduped_df
    )
    assert Counter(deduped_df.select("doc_id", "text").collect()) == Counter(
        rows[2:3] + rows[4:]
    )
    counts = Counter(near_duplicate_groups(docs).collect())
    assert (
        counts[None, 1, 7, False],
        counts[None, 1, None, True],
        counts[7, 1, 7, True],
    ) == (1, 1, 3)


def test_empty_input_returns_no_clusters(spark):
    assert groups(spark, []) == []
