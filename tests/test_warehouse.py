"""Tests for warehouse table writes, merges and commits."""

from __future__ import annotations

from random import Random

import pytest

from tests.builders import create_df, values
from tillhouse.schemas import Table
from tillhouse.sources.files import Folder
from tillhouse.sources.warehouse import Warehouse

STOCK = Table("silver", "stock", {"item": "int", "units": "int"}, key=("item",))
MOVES = Table("bronze", "moves", STOCK.columns)


def create_changes_df(spark, *rows):
    return create_df(spark, "item int, units int, merge_action string", rows)


def test_unwritten_and_newly_created_tables_are_empty(warehouse):
    assert values(warehouse.read(STOCK)) == []
    warehouse.create(STOCK)
    assert warehouse.has(STOCK) and not warehouse.has(MOVES)
    assert warehouse.read(STOCK).dtypes == list(STOCK.columns.items())


def test_append_adds_rows_and_replace_overwrites(spark, warehouse):
    warehouse.append(MOVES, create_df(spark, MOVES, [(1, 1)]))
    warehouse.append(MOVES, create_df(spark, MOVES, [(1, 1)]))
    warehouse.create(MOVES)
    snapshot_df = warehouse.read(MOVES)
    warehouse.replace(MOVES, create_df(spark, MOVES, [(2, 2)]))

    assert values(snapshot_df) == [(1, 1), (1, 1)]
    assert values(Warehouse(spark, warehouse.root).read(MOVES)) == [(2, 2)]
    assert len(warehouse.unused_folders()) == 2


def test_random_merges_match_reference_dict(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), max_merges=4)
    rng, expected = Random(1), {}
    for step in range(7):
        batch = []
        for item in rng.sample([None, *range(7)], 5):
            action = (
                rng.choice(["updated", "deleted"]) if item in expected else "inserted"
            )
            batch.append((item, step, action))
            expected[item] = step
            if action == "deleted":
                del expected[item]
        warehouse.merge(STOCK, create_changes_df(spark, *batch))
        actual = values(warehouse.read(STOCK))
        assert dict(actual) == expected and len(actual) == len(expected)
    assert warehouse.layout(STOCK).merges == 3


def test_merge_action_reflects_only_latest_merge(spark, warehouse):
    warehouse.replace(STOCK, create_df(spark, STOCK, [(1, 1), (2, 1)]))
    warehouse.merge(STOCK, create_changes_df(spark, (3, 1, "inserted")))
    warehouse.merge(STOCK, create_changes_df(spark, (2, 5, "counted")))
    merged_df = warehouse.read_merged(STOCK)
    assert values(merged_df) == [(1, 1, "kept"), (2, 5, "counted"), (3, 1, "kept")]
    assert warehouse.unused_folders() == []

    warehouse.merge(STOCK, create_changes_df(spark))
    assert values(warehouse.read_merged(STOCK), "merge_action") == ["kept"] * 3


def test_failed_update_commits_nothing(spark, warehouse, stop_after_writing):
    warehouse.replace(STOCK, create_df(spark, STOCK, [(1, 1)]))
    with stop_after_writing(MOVES), warehouse.update():
        warehouse.merge(STOCK, create_changes_df(spark, (1, None, "deleted")))
        warehouse.set_note("done", True)
        warehouse.append(MOVES, create_df(spark, MOVES, [(1, -1)]))

    for instance in (warehouse, Warehouse(spark, warehouse.root)):
        assert values(instance.read(STOCK)) == [(1, 1)]
        assert not instance.has(MOVES) and instance.note("done") is None


def test_concurrent_writer_cannot_overwrite_earlier_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.update():
        warehouse.set_note("writer", "slow")
        Warehouse(spark, warehouse.root).set_note("writer", "quick")
    assert Warehouse(spark, warehouse.root).note("writer") == "quick"


def test_merge_requires_key_and_append_rejects_keyed_table(spark, warehouse):
    with pytest.raises(ValueError, match="no key"):
        warehouse.merge(MOVES, create_changes_df(spark))
    with pytest.raises(ValueError, match="has a key"):
        warehouse.append(STOCK, create_changes_df(spark))


def test_small_appends_are_compacted_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), max_merges=4)
    warehouse.append(
        MOVES, spark.range(20_000).selectExpr("hash(id) AS item", "0 AS units")
    )
    large_folder = warehouse.layout(MOVES).rows[0]
    monkeypatch.delattr(Folder, "names")
    for step in range(11):
        warehouse.append(MOVES, create_df(spark, MOVES, [(step, 1)]))
        folders = Warehouse(spark, warehouse.root).layout(MOVES).rows
        assert (
            folders == warehouse.layout(MOVES).rows
            and len(folders) <= 4
            and large_folder in folders
        )
    warehouse.append(MOVES, create_df(spark, MOVES, []))
    assert warehouse.layout(MOVES).rows == folders

    warehouse.compact(MOVES)
    assert len(warehouse.layout(MOVES).rows) == 1
    assert values(warehouse.read(MOVES), "count(*)", "sum(units)") == [(20_011, 11)]


def test_empty_append_at_folder_limit_does_not_trigger_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), max_merges=2)
    for step in range(2):
        warehouse.append(MOVES, create_df(spark, MOVES, [(step, 1)]))
    folders = list(warehouse.layout(MOVES).rows)
    warehouse.append(MOVES, create_df(spark, MOVES, []))
    assert warehouse.layout(MOVES).rows == folders


def test_changes_above_broadcast_threshold_are_applied_on_write(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.replace(STOCK, create_df(session, STOCK, [(1, 1), (2, 1), (3, 1)]))
    warehouse.merge(
        STOCK, create_changes_df(session, (2, 5, "counted"), (3, None, "deleted"))
    )
    assert warehouse.layout(STOCK).corrections == []
    assert values(warehouse.read_merged(STOCK)) == [(1, 1, "kept"), (2, 5, "counted")]
    warehouse.merge(STOCK, create_changes_df(session, (2, 6, "recounted")))
    assert values(warehouse.read_merged(STOCK)) == [(1, 1, "kept"), (2, 6, "recounted")]
