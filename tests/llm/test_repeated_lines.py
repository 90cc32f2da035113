"""Tests for hash-based deduplication of lines, paragraphs and sentences."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import expr

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.queries import repeated_line_removal
from tillhouse.llm.repeated_lines import remove_repeated_lines


def collect_kept_texts(spark, texts: list, **options) -> list:
    deduped_df = remove_repeated_lines(documents(spark, enumerate(texts)), **options)
    return [row.kept_text for row in sorted(deduped_df.collect())]


def test_line_dedup_matches_brute_force_and_spans_reconstruct_output(spark_at_scale):
    rng = Random(1)
    line_pool = [generate_text(rng, rng.randint(1, 12)) for _ in range(150)] + [
        "All rights reserved"
    ] * 75
    formatters = [str, str.upper, "  {}!".format, lambda line: line.replace(" ", " — ")]
    texts = [
        "\n".join(
            rng.choice(formatters)(line) for line in rng.choices(line_pool, k=n % 7)
        )
        for n in range(80)
    ]
    texts.append(
        "\n".join(generate_text(rng, 5) for _ in range(20_000)) + "\n" + line_pool[-1]
    )
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            words = tuple(re.findall(r"\w+", line.lower()))
            expected[-1] += "" if words in seen else line
            seen.add(words)
    rows = sorted(
        remove_repeated_lines(documents(spark_at_scale, enumerate(texts))).collect()
    )
    assert [row.kept_text for row in rows] == expected
    for row in rows:
        text_bytes = bytearray(row.text.encode())
        for start, end in reversed(row.removed_spans):
            del text_bytes[start:end]
        assert text_bytes.decode() == row.kept_text


def test_paragraphs_end_at_blank_lines(spark):
    texts = ["one\ntwo\n\nthree", "one\nfour\n \nOne two.\n\nfive"]
    assert collect_kept_texts(spark, texts, units=["paragraph"]) == [
        texts[0],
        "one\nfour\n \nfive",
    ]


def test_removes_inline_duplicate_passage_but_keeps_short_phrase(spark):
    rng = Random(2)
    passage = " ".join(generate_text(rng, 11).capitalize() + "." for _ in range(5))
    prefix = generate_text(rng, 9)
    suffix = generate_text(rng, 9)
    texts = [
        f"Thank you.\n{passage}",
        f"Thank you.\n{prefix} {passage} {suffix}",
        passage.upper(),
    ]
    actual = collect_kept_texts(spark, texts, units=["line", "sentence"], min_words=20)
    assert actual == [texts[0], f"Thank you.\n{prefix} {suffix}", ""]


def test_removes_short_duplicate_lines_but_keeps_short_inline_matches(spark, tmp_path):
    # Synthetic page fragments, as (input, expected output) pairs.
    cases = [
        ("Home | Shop\nThank you. Come again.", "Home | Shop\nThank you. Come again."),
        ("Home | Shop\nThank you. We are shut.", "Thank you. We are shut."),
        ("Come again.\nmenu\nMENU\nCome again!", "Come again.\nmenu\n"),
        ("come again\nmenu", ""),
        ("We are shut. Call us.\nWe are shut.", "We are shut. Call us.\nWe are shut."),
    ]
    texts, expected = zip(*cases)
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(repeated_line_removal(spark, str(tmp_path)).collect())
    assert tuple(row.kept_text for row in rows) == expected


def test_keeps_duplicate_line_in_top_ranked_document(spark):
    rank = expr("array(NULL, 5, 1, 1)[doc_id]")
    assert collect_kept_texts(spark, ["same"] * 4, rank=rank) == ["", "", "same", ""]


def test_handles_edge_case_rows(spark):
    rows = [(None, "a\nb"), (1, None), (2, ""), (3, "--\n--")]
    rows += [(4, "a\na"), (4, "a\na"), (5, "c\na")]
    deduped_df = remove_repeated_lines(with_conflicting_columns(documents(spark, rows)))
    actual = Counter(row.kept_text for row in deduped_df.collect())
    assert actual == Counter(["b", None, "", "--\n--", "a\n", "a\n", "c\n"])
    assert preserves_conflicting_columns(deduped_df)
    assert collect_kept_texts(spark, []) == []
    assert collect_kept_texts(spark, [None], units=["paragraph", "sentence"]) == [None]
