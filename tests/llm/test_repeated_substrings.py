"""Tests for difference-cover suffix sorting and substring deduplication against brute force."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import documents as document_helpers
from tillhouse.llm.repeated_substrings import remove_repeated_substrings
from tillhouse.llm.suffix_sort import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    iter_sorted_buckets,
)


def brute_force_dedup(texts: list[str], min_length: int) -> list[tuple]:
    encoded = [text.encode() for text in texts]
    counts = Counter(
        data[i : i + min_length] for data in encoded for i in range(len(data))
    )
    results = []
    for doc_id, data in enumerate(encoded):
        mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                mask[i : i + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (doc_id, spans, bytes(b for b, removed in zip(data, mask) if not removed))
        )
    return results


def collect_results(deduped_df) -> list[tuple]:
    return sorted(
        map(tuple, deduped_df.select("doc_id", "removed_spans", "kept_bytes").collect())
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([b"a", b"ab", b"\0", b"\xffab"]), st.integers(1, 150))
    ),
    st.sampled_from([1, 7, 32, 45, 63, 100, 400]),
)
def test_concatenated_buckets_form_suffix_array(runs, depth):
    text = b"".join(pattern * count for pattern, count in runs)
    starts = np.arange(max(len(text) - depth + 1, 0))
    actual = [
        pair
        for bucket in iter_sorted_buckets(text, starts, depth, 64)
        for pair in zip(*bucket)
    ]
    prefixes = [text[start : start + depth] for start, _ in actual]
    assert sorted(start for start, _ in actual) == starts.tolist()
    assert prefixes == sorted(prefixes)
    assert [is_new for _, is_new in actual] == [
        a != b for a, b in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize("length", [5, 400])
def test_substring_dedup_matches_brute_force(spark, length):
    rng = Random(length)
    passage = generate_text(rng, 200).encode("ascii", "ignore").decode()
    base = generate_text(rng, 900)
    texts = [
        base,
        base,
        *(replace_random_words(rng, base, num_edits) for num_edits in (1, 5, 30)),
    ]
    texts += [
        f"<{passage[:399]}>",
        f"({passage[:399]})",
        f"<{passage[500:900]}>",
        passage[500:900],
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "cd" * 3000,
        "",
        "é" * 201,
        generate_text(rng, 70) * 2,
    ]
    texts += [generate_text(rng, 30_000) + base[1000:1700] + generate_text(rng, 30_000)]
    # Split a repeated string across adjacent documents; matches must not span the boundary.
    boundary_text = generate_text(rng, 70)
    texts += [boundary_text[:250], boundary_text[250:], boundary_text]
    deduped_df = remove_repeated_substrings(documents(spark, enumerate(texts)), length)
    assert collect_results(deduped_df) == brute_force_dedup(texts, length)


def test_splitting_oversized_buckets_preserves_results(spark_at_scale, monkeypatch):
    monkeypatch.setattr(document_helpers, "MAX_BROADCAST_IDS", 0)
    rng = Random(3)
    shared_passages = [generate_text(rng, 50), generate_text(rng, 90), "z" * 700]
    texts = [
        generate_text(rng, 40) + shared_passages[n % 3] + generate_text(rng, n)
        for n in range(60)
    ]
    docs = documents(spark_at_scale, enumerate(texts))
    deduped_df = remove_repeated_substrings(docs, max_bucket_bytes=2000)
    assert collect_results(deduped_df) == brute_force_dedup(texts, 400)


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (None, "abcdefgh"), (None, "-cdef-")]
    rows += [(2, "twice"), (2, "twice"), (2, "once")]
    deduped_df = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows)), 4
    )
    actual = Counter(row.kept_bytes for row in deduped_df.collect())
    assert actual == Counter([None, b"abgh", b"--", b"", b"", b"once"])
    assert preserves_conflicting_columns(deduped_df)
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
