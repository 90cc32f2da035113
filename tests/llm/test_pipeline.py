"""End-to-end pipeline tests on a synthetic corpus with injected bad records and edge cases."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.runtime import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(spark, directory, **rows_by_table) -> str:
    for table, schema in SCHEMAS.items():
        table_df = with_conflicting_columns(
            documents(spark, rows_by_table.get(table, []), schema)
        )
        table_df.write.parquet(f"{directory}/{table}.parquet")
    return str(directory)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = Random(1)
    item = generate_text(rng, 25)
    texts = {n: generate_text(rng, 120) for n in range(100)}
    texts |= {100: None, 101: "", 102: generate_text(rng, 20_000), None: "no id"}
    toxic = {
        n: f"{generate_text(rng, 20)} nitwit {generate_text(rng, 20)}"
        for n in range(200, 230)
    }
    duplicates = {300: texts[0], 301: replace_random_words(rng, texts[1], 1)}
    leaks = {400: f"{generate_text(rng, 50)} {replace_random_words(rng, item, 2)}"}
    all_texts = texts | toxic | duplicates | leaks
    rows = [(n, text, [None, "a", "b"][(n or 0) % 3]) for n, text in all_texts.items()]
    labels = [(n, int(n in toxic)) for n, _, _ in rows]
    sf_dir = write_tables(
        spark, tmp_path, documents=rows + rows[:1], labels=labels, benchmark=[(1, item)]
    )

    docs, id_counts = queries.read(spark, sf_dir, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns and preserves_conflicting_columns(docs)
        docs = materialize(stage(spark, docs, sf_dir))
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
    assert id_counts["toxicity"] == Counter([*texts, *duplicates, *leaks, 0])
    assert id_counts["near_dedup"] == Counter([*texts, *leaks])
    assert id_counts["decontamination"] == Counter([*texts])
    assert (
        set(id_counts["mixing"]) < set(texts) and max(id_counts["mixing"].values()) == 3
    )
    assert id_counts["sharding"] == id_counts["mixing"]


def test_empty_input_returns_empty_manifest(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()


def test_toxicity_model_generalizes_to_held_out_data(spark, larger_tables):
    labels_df = queries.read(spark, larger_tables, "labels")
    held_out_df = queries.toxicity_scores(spark, larger_tables).filter("held_out")
    positive_rates = dict(
        held_out_df.join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] == pytest.approx(0, abs=0.02)
