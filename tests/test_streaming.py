"""Tests for stream failures, restarts and late data. The malformed records are synthetic."""

from __future__ import annotations

import os
from itertools import count

import pytest

from tests.builders import (
    to_csv_record,
    write_extract,
    create_df,
    line,
    values,
    write_table,
)
from tests.odd_rows import DAYS, date_row
from tillhouse import schemas
from tillhouse.layers.bronze import BRONZE
from tillhouse.layers.current_state import CURRENT_LINES
from tillhouse.layers.staging import REJECTED_FILES
from tillhouse.plans.build import rebuild_from_bronze
from tillhouse.plans.export import denormalize_sales
from tillhouse.sources.files import Folder
from tillhouse.star import Star
from tillhouse.streaming import ingest, summaries
from tillhouse.streaming.replay import read_parquet_stream, replay_table


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes rows to a new file and returns a stream over its directory."""
    file_counter = count()

    def write_batch(table, *rows):
        write_table(tmp_path / "inbox" / f"{next(file_counter)}.parquet", table, rows)
        return read_parquet_stream(spark, str(tmp_path / "inbox"), table)

    return write_batch


def crash_before_checkpoint(monkeypatch, start_query):
    """Run a stream that fails after the warehouse commit but before the checkpoint commit."""
    original_publish = Folder.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "publish_text", publish_then_fail)
        start_query().awaitTermination()


def test_replays_table_in_multiple_batches(spark, warehouse, odd_tables):
    lines_stream = replay_table(spark, odd_tables, schemas.EXTRACT_LINES)
    query = ingest.start_landing_stream(lines_stream, warehouse)
    query.awaitTermination()
    assert query.lastProgress["batchId"] >= 2


def test_replays_multi_file_table_in_place(spark, warehouse, tmp_path):
    table = schemas.EXTRACT_LINES
    for line_no in range(2, 6):
        file_path = tmp_path / "extract_lines.parquet" / f"{line_no}.parquet"
        write_table(file_path, table, [("a.csv", line_no, "")])
    query = ingest.start_landing_stream(
        replay_table(spark, str(tmp_path), table), warehouse
    )
    query.awaitTermination()
    assert str(tmp_path) in query.lastProgress["sources"][0]["description"]
    assert values(warehouse.read(ingest.QUARANTINED_LINES), "line_no") == [2, 3, 4, 5]


def test_retried_batch_does_not_duplicate_lines(warehouse, arrive, monkeypatch):
    lines = ["header", to_csv_record(line(1)), "2,O-1"]
    lines_stream = arrive(
        schemas.EXTRACT_LINES,
        *(("a.csv", n, text) for n, text in enumerate(lines, start=1)),
    )
    crash_before_checkpoint(
        monkeypatch, lambda: ingest.start_landing_stream(lines_stream, warehouse)
    )
    ingest.start_landing_stream(lines_stream, warehouse).awaitTermination()

    assert values(warehouse.read(ingest.LANDED_LINES), "row_id") == ["1"]
    assert values(warehouse.read(ingest.QUARANTINED_LINES)) == [("a.csv", 3, "2,O-1")]


def test_file_with_old_modification_time_is_not_skipped(warehouse, arrive, tmp_path):
    lines_stream = arrive(schemas.EXTRACT_LINES, ("new.csv", 2, ""))
    ingest.start_landing_stream(lines_stream, warehouse).awaitTermination()
    arrive(schemas.EXTRACT_LINES, ("old.csv", 2, ""))
    os.utime(tmp_path / "inbox" / "1.parquet", (1e9, 1e9))
    ingest.start_landing_stream(lines_stream, warehouse).awaitTermination()
    assert values(warehouse.read(ingest.QUARANTINED_LINES), "file_name") == [
        "new.csv",
        "old.csv",
    ]


def test_bronze_load_can_span_batches(warehouse, arrive, stop_after_writing):
    batches = [
        [(1, 1, "a")],
        [(2, 1, "a"), (3, 2, "a"), (4, 2, "b")],
        [(5, 2, "b"), (6, 3, "b")],
    ]
    for batch in batches:
        staging_stream = arrive(schemas.STAGING_SALES, *batch)
        with stop_after_writing(BRONZE):
            ingest.start_bronze_stream(staging_stream, warehouse).awaitTermination()
        ingest.start_bronze_stream(staging_stream, warehouse).awaitTermination()
    assert values(warehouse.read(BRONZE), "staged_id") == [1, 2, 4, 5]


def test_upsert_ignores_late_arriving_older_version(
    warehouse, arrive, stop_after_writing
):
    batches = [{5: "7", 2: "8"}, {3: "07", 6: "+8"}]
    for batch in batches:
        bronze_stream = arrive(
            schemas.BRONZE_SALES,
            *(line(row_id, bronze_id=n) for n, row_id in batch.items()),
        )
        with stop_after_writing(CURRENT_LINES):
            ingest.start_silver_upsert_stream(
                bronze_stream, warehouse
            ).awaitTermination()
        ingest.start_silver_upsert_stream(bronze_stream, warehouse).awaitTermination()
    assert values(warehouse.read(CURRENT_LINES), "row_id", "bronze_id") == [
        (7, 5),
        (8, 6),
    ]


def test_late_line_is_counted_without_changing_canonical_name(
    warehouse, arrive, stop_after_writing
):
    lines_stream = arrive(
        schemas.ORDER_LINES, line(1, product_name="New", order_date="2016-06-01")
    )
    summaries.start_canonical_names_stream(lines_stream, warehouse).awaitTermination()
    arrive(
        schemas.ORDER_LINES, line(2, product_name="New"), line(3, product_name="Old")
    )
    with stop_after_writing(summaries.CANONICAL_NAMES):
        summaries.start_canonical_names_stream(
            lines_stream, warehouse
        ).awaitTermination()
    summaries.start_canonical_names_stream(lines_stream, warehouse).awaitTermination()

    names_df = warehouse.read(summaries.CANONICAL_NAMES)
    assert values(names_df, "canonical_product_name", "line_count", "name_count") == [
        ("New", 3, 2)
    ]


def test_order_split_across_batches_is_counted_once(
    spark, warehouse, arrive, stop_after_writing
):
    dim_date_row = date_row(DAYS[0])
    dimensions = Star.of(
        {
            schemas.DIM_DATE: create_df(spark, schemas.DIM_DATE, [dim_date_row]),
            schemas.DIM_PRODUCT: create_df(
                spark, schemas.DIM_PRODUCT, [(1, "P-1", None)]
            ),
        }
    )
    sale = {"product_key": 1, "date_key": dim_date_row[0], "sales": 10}
    for order_ids in ("aa", "ab"):
        fact_stream = arrive(
            schemas.FACT_SALES,
            *({**sale, "order_id": order_id} for order_id in order_ids),
        )
        with stop_after_writing(summaries.CATEGORY_KPIS):
            summaries.start_monthly_kpi_stream(
                fact_stream, dimensions, warehouse
            ).awaitTermination()
        summaries.start_monthly_kpi_stream(
            fact_stream, dimensions, warehouse
        ).awaitTermination()
    kpis_df = warehouse.read(summaries.CATEGORY_KPIS)
    assert values(kpis_df) == [(2012, 6, None, 4, 2, 40, None, None)]


def test_load_monitor_counts_late_rows_once(warehouse, arrive, monkeypatch):
    bronze_stream = arrive(
        schemas.BRONZE_SALES, line(1, load_timestamp="2016-06-01 23:59:59")
    )
    crash_before_checkpoint(
        monkeypatch,
        lambda: summaries.start_load_monitor_stream(bronze_stream, warehouse),
    )
    late_rows = [
        line(" ", load_timestamp="2016-06-01"),
        line(2, load_timestamp="2013-01-01", city=None),
    ]
    summaries.start_load_monitor_stream(
        arrive(schemas.BRONZE_SALES, *late_rows), warehouse
    ).awaitTermination()

    daily_loads_df = warehouse.read(summaries.DAILY_LOADS)
    assert values(
        daily_loads_df,
        "string(load_date)",
        "row_count",
        "missing_id_rows",
        "incomplete_rows",
    ) == [
        ("2013-01-01", 1, 0, 1),
        ("2016-06-01", 2, 1, 1),
    ]


def test_incremental_refresh_matches_full_rebuild(
    warehouse, tmp_path, stop_after_writing
):
    input_dir = tmp_path / "inbox"

    def run_refresh():
        ingest.start_warehouse_refresh_stream(
            warehouse, str(input_dir)
        ).awaitTermination()
        return Star.in_warehouse(warehouse)

    write_extract(input_dir, "1.csv", line(1), line(2, product_id="P-2"), line(None))
    initial_keys = values(
        run_refresh()[schemas.DIM_PRODUCT], "product_key", "product_id"
    )

    renamed_row = line(3, product_name="Renamed", order_date="2016-04-01", quantity="0")
    late_row = line(4, product_id="P-0", segment="Outdated", order_date="2015-01-01")
    write_extract(
        input_dir,
        "2.csv",
        line(1, sales="1"),
        line("02", sales="2"),
        renamed_row,
        late_row,
    )
    write_extract(input_dir, "3.csv", line(5), "6,O-1")
    with stop_after_writing(schemas.DIM_PRODUCT):
        run_refresh()
    star = run_refresh()

    assert values(
        star.lines("product_name", "segment"), "sales", "product_name", "segment"
    ) == [
        (2, "Renamed", "Consumer"),
        (100, "Pine Chair", "Consumer"),
        (100, "Renamed", "Consumer"),
    ]
    keys = values(star[schemas.DIM_PRODUCT], "product_key", "product_id")
    assert keys == [*initial_keys, (3, "P-0")]
    assert values(warehouse.read(REJECTED_FILES), "file_name") == ["3.csv"]
    assert values(denormalize_sales(star)) == values(
        denormalize_sales(rebuild_from_bronze(warehouse))
    )
