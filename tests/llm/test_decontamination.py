"""Tests for benchmark contamination detection using seeded Smith-Waterman alignment."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import (
    align,
    drop_contaminated,
    find_leaks,
    score_upper_bound,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_alignment_score(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=30)
)
def test_alignment_matches_reference_implementation(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@given(
    st.lists(st.integers(0, 5), max_size=15), st.lists(st.integers(0, 9), max_size=30)
)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert score_upper_bound(
        np.array(item), np.array(passage)
    ) >= reference_alignment_score(item, passage)


def test_find_leaks_matches_brute_force(spark_at_scale):
    rng = Random(1)
    items = [
        f"Answer the following question: {generate_text(rng, 16 + 8 * n)}"
        for n in range(5)
    ]
    words = items[3].split()
    copies = [
        items[0],
        items[1].upper(),
        replace_random_words(rng, items[2], 7),
        " ".join(words[10:25]),
    ]
    copies += [
        " ".join(words[:12] + ["um", "well"] + words[14:]),
        " ".join(words[5:13]),
    ]
    copies += ["Answer the following question:", ""] * 5 + [
        replace_random_words(rng, items[4], 9)
    ] * 20
    texts = [
        f"{generate_text(rng, 30)} {copy} {generate_text(rng, 30)}" for copy in copies
    ]
    benchmark_df = documents(spark_at_scale, enumerate(items), BENCHMARK_SCHEMA)
    actual = sorted(
        find_leaks(documents(spark_at_scale, enumerate(texts)), benchmark_df).collect()
    )

    def find_expected_leak(text: str) -> tuple | None:
        for item_id, item in enumerate(items):
            score = reference_alignment_score(
                item.lower().split(), text.lower().split()
            )
            if score >= min(len(item.split()), 26):
                return item_id, score

    assert [row.leak and row.leak[:2] for row in actual] == [
        find_expected_leak(text) for text in texts
    ]
    assert [row.contaminated for row in actual] == [True] * 5 + [False] * 11 + [
        True
    ] * 20
    assert actual[0].leak == (0, 40, 1.0, 30, 50) and actual[0].n_items == 1


def test_detects_edited_and_partial_copies_of_frequently_leaked_item(spark):
    rng = Random(4)
    words = generate_text(rng, 25).split()
    # Synthetic variants: excerpts, copies with every fourth word replaced, and copies with filler
    # words inserted so that only one trigram stays intact, at each possible position.
    copies = [words[i : i + size] for size in (12, 13) for i in range(26 - size)]
    copies += [
        ["um" if i % 4 == n else word for i, word in enumerate(words)] for n in range(4)
    ]
    for i in range(23):
        copies.append(
            [" um ".join([*words[:i], " ".join(words[i : i + 3]), *words[i + 3 :]])]
        )
    copies += [words, [], []] * 1000
    texts = [
        " ".join([generate_text(rng, 3), *copy, generate_text(rng, 3)])
        for copy in copies
    ]
    benchmark_df = documents(spark, [(1, " ".join(words))], BENCHMARK_SCHEMA)
    actual = sorted(
        find_leaks(documents(spark, enumerate(texts)), benchmark_df).collect()
    )

    scores = (reference_alignment_score(words, text.split()) for text in texts)
    expected = {
        doc_id: score for doc_id, score in enumerate(scores) if score >= len(words)
    }
    assert len(expected) == 13 + 4 + 23 + 1000
    assert {
        row.doc_id: row.leak.score for row in actual if row.contaminated
    } == expected


def test_handles_edge_case_rows_and_leak_at_end_of_long_text(spark):
    item = generate_text(Random(2), 20)
    items = [
        (1, item),
        (1, item),
        (None, "one two three four"),
        (2, None),
        (3, ""),
        (4, "hi"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "hi"),
        (3, "one two three"),
        (3, "one two three"),
    ]
    contaminated_rows = [(None, item), (3, "One, two, three, four!")]
    contaminated_rows += [(4, f"{generate_text(Random(3), 100_000)} {item}")]
    docs = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(documents(spark, items, BENCHMARK_SCHEMA))
    )
    assert clean_df.columns == docs.columns and preserves_conflicting_columns(clean_df)
    assert Counter(clean_df.select("doc_id", "text").collect()) == Counter(clean_rows)


def test_handles_empty_inputs(spark):
    rows, empty_rows = [(1, "one two three")], []
    assert find_leaks(
        documents(spark, empty_rows), documents(spark, rows, BENCHMARK_SCHEMA)
    ).isEmpty()
    result_df = find_leaks(
        documents(spark, rows), documents(spark, empty_rows, BENCHMARK_SCHEMA)
    )
    assert not result_df.first().contaminated
