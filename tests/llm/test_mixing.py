"""Tests for source mixing: capped water-filling allocation and seeded sampling."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix

SCHEMA = "doc_id long, text string, source string"


def generate_corpus(docs_per_source: dict) -> list[tuple]:
    """Generate the given number of ten-word documents for each source."""
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    return [
        (n, generate_text(Random(n), 10), source) for n, source in enumerate(sources)
    ]


def collect_targets(plan_df) -> dict:
    return dict(plan_df.select("source", "target").distinct().collect())


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = documents(spark, generate_corpus({"a": 1, "b": 9, "c": 40, "d": 50}), SCHEMA)
    plan_df = plan_mix(docs, named_weights(dict.fromkeys("abcd", 1)))
    # The first round allocates 250 per source and caps only a. The second, at 323, also caps b.
    assert collect_targets(plan_df) == pytest.approx(
        {"a": 30, "b": 270, "c": 350, "d": 350}
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, generate_corpus({"é": 6, None: 6, "b": 6, "Z": 6, "": 6}), SCHEMA
    )
    weights = {"": 1, "Z": 2, "b": 3, "é": 1, None: 2}
    expected = {source: 300 * weight / 9 for source, weight in weights.items()}
    assert collect_targets(plan_mix(docs, cyclic_weights([1, 2, 3]))) == pytest.approx(
        expected
    )


def test_oversized_budget_caps_every_weighted_source_at_max_epochs(spark):
    docs = documents(spark, generate_corpus({"a": 2, "b": 3, "unweighted": 1}), SCHEMA)
    plan_df = plan_mix(
        docs, named_weights({"a": 1, "b": 5}), budget_share=10, max_epochs=2
    )
    copies = set(plan_df.select("source", "copies").collect())
    assert copies == {("a", 2), ("b", 2), ("unweighted", 0)}


def test_sampling_is_deterministic_and_within_half_a_document_of_target(
    spark, spark_at_scale
):
    rng = Random(1)
    rows = [
        (n, generate_text(rng, rng.randint(0, 60)), f"s{max(n % 9, 4)}")
        for n in range(400)
    ]
    plan_rows = plan_mix(
        documents(spark, rows, SCHEMA), cyclic_weights([1, 2, 3])
    ).collect()
    sampled_word_counts = defaultdict(int)
    for row in plan_rows:
        sampled_word_counts[row.source, row.target] += row.size * row.copies
    assert all(
        abs(count - target) <= 30 for (_, target), count in sampled_word_counts.items()
    )
    assert max(row.copies for row in plan_rows) <= 3

    rerun_df = plan_mix(
        documents(spark_at_scale, rows[::-1], SCHEMA), cyclic_weights([1, 2, 3])
    )
    assert sorted(rerun_df.collect()) == sorted(plan_rows)
    reseeded_df = plan_mix(
        documents(spark, rows, SCHEMA), cyclic_weights([1, 2, 3]), seed=1
    )
    assert sorted(reseeded_df.collect()) != sorted(plan_rows)


def test_resamples_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (None, "x y", "a"),
        (3, "x", None),
        (3, "x", None),
    ]
    rows += [(4, "", "wordless"), (5, "w " * 200_000, "long")]
    docs = with_conflicting_columns(documents(spark, rows, SCHEMA))
    mixed_df = mix_sources(docs, named_weights({}, default=1.0))
    assert mixed_df.columns == docs.columns and preserves_conflicting_columns(mixed_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 3,
        2: 3,
        None: 3,
        3: 6,
        5: 1,
    }
    assert preserves_conflicting_columns(
        plan_mix(docs, cyclic_weights([1])), but=("size",)
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, [], SCHEMA), cyclic_weights([1, 2])).isEmpty()
