"""Tests for URL rules and the boosted-tree classifier. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import (
    entropy,
    fit_url_model,
    classify_urls,
    label_by_rules,
)

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    rng, urls = Random(seed), []
    for n in range(count):
        site = generate_text(rng, 1)
        path = generate_text(rng, rng.randint(1, 3)).replace(" ", "/")
        variants = [
            (f"https://{site}.example/{path}.html", False),
            (f"https://www.{site}.example/{path}?page={n}", False),
            (f"https://{site}.example/{path}.exe", True),
            (f"https://{site}.invalid/{path}.html", True),
            (f"https://{rng.getrandbits(64):x}.example/{path}?a={n}&b=1&c=2&d=3", True),
        ]
        urls.append(variants[n % 5])
    return urls


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_urls(1, 300) * 2 + [(None, False), ("unlabelled", None)]
    return fit_url_model(
        documents(spark, rows, LABELLED_URLS_SCHEMA), sample_rows=250, trees=4
    )


def test_classifies_held_out_urls(spark, model):
    predictions = classify_urls(
        documents(spark, generate_labelled_urls(2, 200), LABELLED_URLS_SCHEMA),
        model,
        {},
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in predictions) >= 196


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark, model):
    expected = {
        "HTTP://A.Example.NET/en/x?q=/#y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "http://example.net?x=/": ("example.net", "", None),
        "http://internet/": ("internet", "/", None),
        "x://org/fr/http://example.com/de/": (
            "org",
            "/fr/http://example.com/de/",
            "org/fr/",
        ),
        "http://É.example.com/de/\n": ("É.example.com", "/de/\n", "example.com/de/"),
        "http://a.test/" + "p" * 50_000: ("a.test", "/" + "p" * 50_000, None),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None)),
    }
    pages_df = with_conflicting_columns(
        documents(spark, zip([*expected, None]), "url string")
    )
    classified_df = classify_urls(pages_df, model, URL_RULES)
    rows = classified_df.collect()
    assert {row.url: (row.host, row.path, row.rule) for row in rows} == expected
    assert len(rows) == len(expected) + 1 and preserves_conflicting_columns(
        classified_df
    )
    for row in rows:
        model_verdict = "block" if row.block_score >= 0.5 else "allow"
        assert row.verdict == URL_RULES.get(row.rule, model_verdict)


@pytest.mark.parametrize(
    ("urls", "verdicts"),
    [([], []), (["x"], ["allow"]), (["x", "http://a.net/"], ["block"] * 2)],
)
def test_verdict_is_constant_with_zero_or_one_label(spark, urls, verdicts):
    pages_df = documents(spark, zip(urls), "url string")
    classified_df = classify_urls(
        pages_df, fit_url_model(label_by_rules(pages_df, URL_RULES)), URL_RULES
    )
    assert [row.verdict for row in classified_df.collect()] == verdicts


def test_entropy_is_in_bits_per_character(spark):
    entropy_df = spark.range(1).select(
        *(entropy(lit(text)) for text in ("", "aaa", "abab", "aébé"))
    )
    assert list(entropy_df.first()) == pytest.approx([0, 0, 1, 1.5])
