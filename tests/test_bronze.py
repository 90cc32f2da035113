"""Tests for the bronze layer: first-load-wins deduplication and idempotent loads."""

from __future__ import annotations

from tests.builders import history, line, create_staged_df, values
from tests.comparison import assert_matches_sql
from tillhouse.layers import bronze, current_state
from tillhouse.layers.bronze import BRONZE, LOAD_LOG
from tillhouse.layers.queries import bronze_incremental_append


def test_append_skips_row_ids_from_earlier_loads(spark, warehouse):
    bronze.import_history(warehouse, history(spark, line("1")))
    staged_df = create_staged_df(
        spark, line("1", sales="9"), *map(line, [" 1", "2", "2", None, ""])
    )

    assert values(bronze.append_load(warehouse, staged_df, "monday"), "staged_id") == [
        2,
        3,
        4,
        5,
        6,
    ]
    assert values(bronze.append_load(warehouse, staged_df, "tuesday"), "row_id") == [
        None
    ]


def test_load_retry_is_idempotent(spark, warehouse, stop_after_writing):
    staged_df = create_staged_df(spark, line(None), line("1"))
    with stop_after_writing(LOAD_LOG):
        bronze.append_load(warehouse, staged_df, "monday")
    first_retry_rows = values(bronze.append_load(warehouse, staged_df, "monday"))

    assert (
        values(bronze.append_load(warehouse, staged_df, "monday")) == first_retry_rows
    )
    assert len(first_retry_rows) == warehouse.read(BRONZE).count() == 2


def test_appended_rows_have_increasing_ids_and_same_load_timestamp(
    spark_at_scale, odd_tables
):
    appended_df = bronze_incremental_append(spark_at_scale, odd_tables)
    assert_matches_sql(
        appended_df.drop("bronze_id", "load_timestamp"),
        odd_tables,
        "SELECT * EXCLUDE (load_no) FROM staging_sales ANTI JOIN bronze_sales USING (row_id)",
    )
    _, ids, timestamps = zip(
        *values(appended_df, "staged_id", "bronze_id", "load_timestamp")
    )
    existing_df = spark_at_scale.read.parquet(f"{odd_tables}/bronze_sales.parquet")
    assert list(ids) == sorted(set(ids)) and ids[0] > max(
        values(existing_df, "bronze_id")
    )
    assert len(set(timestamps)) == 1 and timestamps[0] is not None


def test_interrupted_replay_resumes(spark, warehouse, stop_after_writing):
    loads = {2: ["a", "a", None], 9: ["a", "b"], 10: ["b", None, "c"]}
    backlog_df = create_staged_df(
        spark,
        *(line(i, load_no=load_no) for load_no, ids in loads.items() for i in ids),
    )
    with stop_after_writing(BRONZE, skip=1):
        bronze.replay_loads(warehouse, backlog_df, steps=3)
    assert values(warehouse.read(LOAD_LOG), "load_id") == ["2"]

    assert values(bronze.replay_loads(warehouse, backlog_df)) == [
        ("10", 3, 2, 1, 1, 6),
        ("2", 3, 3, 0, 1, 3),
        ("9", 2, 1, 1, 1, 4),
    ]


def test_current_state_upsert_keeps_latest_record(spark, warehouse):
    current_state.initialize_current_raw(
        warehouse, history(spark, line(1), line(2), line(3))
    )
    staged_df = create_staged_df(
        spark, line(1, sales=None, load_no=2), line(1, sales="7"), line(2), line(4)
    )

    changes_df = current_state.upsert_raw(warehouse, staged_df)
    assert values(changes_df, "row_id", "sales", "merge_action") == [
        ("1", None, "updated"),
        ("2", "100", "unchanged"),
        ("4", "100", "inserted"),
    ]
    assert set(
        values(current_state.upsert_raw(warehouse, staged_df), "merge_action")
    ) == {"unchanged"}
    assert values(warehouse.read(current_state.CURRENT_RAW), "row_id") == [
        "1",
        "2",
        "3",
        "4",
    ]
