"""Tests for assigning documents to shards using vector bin packing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.sharding import assign_shards, pack_into_shards, write_shards


def skew_ratio(manifest: list, load_fn) -> float:
    loads = Counter()
    for row in manifest:
        loads[row.shard] += load_fn(row)
    return max(loads.values()) / min(loads.values())


def has_contiguous_slots(manifest: list) -> bool:
    slots_by_shard = defaultdict(list)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigns_group_to_highest_dot_product_shard_with_capacity():
    capacity = np.array([[5.0, 1, 9], [4, 9, 1], [0.5, 99, 99]])
    assert pack_into_shards(np.array([[1.0, 3, 0]]), capacity).tolist() == [1]
    assert pack_into_shards(np.array([[1.0, 0, 3]]), capacity).tolist() == [0]
    assert pack_into_shards(np.array([[7.0, 3, 0]]), capacity).tolist() == [0]


@pytest.mark.parametrize("groups_per_lane", [50_000, 400])
def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(
    spark_at_scale, groups_per_lane
):
    rng = Random(2)
    texts = [generate_text(rng, int(rng.lognormvariate(3, 1))) for _ in range(1500)]
    texts += (
        [text.replace(" ", "") for text in texts[:300]] + texts[:100] + [texts[7]] * 40
    )
    docs = documents(spark_at_scale, enumerate(texts))
    manifest = assign_shards(docs, 4, groups_per_lane=groups_per_lane).collect()
    assert sorted(row.doc_id for row in manifest) == list(range(len(texts)))
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(set(texts))
    assert skew_ratio(manifest, lambda row: row.size) < 1.01
    assert skew_ratio(manifest, lambda row: row.tokens) < 1.1
    assert skew_ratio(manifest, lambda row: 1) < 1.15
    assert has_contiguous_slots(manifest)


def test_splits_only_groups_larger_than_a_shard(spark):
    texts = [generate_text(Random(n), 20) for n in range(600)] + [
        generate_text(Random(-1), 20)
    ] * 300
    manifest = assign_shards(documents(spark, enumerate(texts)), 8).collect()
    assert skew_ratio(manifest, lambda row: row.size) < 1.03 and has_contiguous_slots(
        manifest
    )


def test_many_small_duplicates_do_not_skew_shard_sizes(spark):
    texts = [generate_text(Random(n), 20) for n in range(600)] + [""] * 300
    manifest = assign_shards(documents(spark, enumerate(texts)), 8).collect()
    assert skew_ratio(manifest, lambda row: row.size) < 1.03
    assert len({row.shard for row in manifest if row.size == 1}) == 1


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [(1, None), (2, ""), (None, "né"), (3, "x"), (3, "x"), (4, "w " * 500_000)]
    manifest = assign_shards(
        with_conflicting_columns(documents(spark, rows)), 16
    ).collect()
    expected = [
        (
            (n, 1, None)
            if text is None
            else (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        )
        for n, text in rows
    ]
    assert Counter(
        (row.doc_id, row.size, row.text_crc32) for row in manifest
    ) == Counter(expected)
    assert has_contiguous_slots(manifest)
    assert assign_shards(documents(spark, []), 16).isEmpty()


def test_written_shards_match_manifest(spark, tmp_path):
    rows = [(n, generate_text(Random(n % 90), n % 90)) for n in range(100)]
    docs = with_conflicting_columns(documents(spark, rows))
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    shard_by_doc_id = dict(assign_shards(docs, 3).select("doc_id", "shard").collect())
    actual = sorted(written_df.select("doc_id", "text", "shard").collect())
    assert actual == [(n, text, shard_by_doc_id[n]) for n, text in rows]
    assert preserves_conflicting_columns(written_df, but=("shard",))
