"""Tests for the silver layer: quality flags, canonical names and merge/full-refresh parity."""

from __future__ import annotations

import re

from pyspark.sql import DataFrameWriter

from tests.builders import history, line, create_order_lines_df, values
from tillhouse.layers import product_names, silver
from tillhouse.layers.deciding import SURVIVOR_LINES
from tillhouse.layers.silver import DUPLICATE_ROW_IDS, SILVER, SilverReport
from tillhouse.schemas import BRONZE_SALES
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse


def test_quality_rules_at_boundary_values(spark):
    invalid_cases = [
        {"quantity": 0},
        {"sales": "-0.0001"},
        {"discount": "-0.01"},
        {"discount": "1.01", "quantity": None},
        {"ship_date": "2016-03-06"},
    ]
    valid_cases = [
        {"sales": 0},
        {"discount": 0},
        {"discount": 1},
        {"ship_date": "2016-03-07"},
        dict.fromkeys(["quantity", "sales", "discount", "ship_date"]),
    ]
    lines_df = create_order_lines_df(
        spark,
        *(
            line(n, **overrides)
            for n, overrides in enumerate(invalid_cases + valid_cases)
        ),
    )
    flags = values(silver.with_quality_flags(lines_df), "row_id", "has_invalid_value")
    assert [flag for _, flag in flags] == [True] * len(invalid_cases) + [False] * len(
        valid_cases
    )


def test_canonical_product_name_comes_from_latest_line(spark):
    lines_df = create_order_lines_df(
        spark,
        line(1, product_name="Same day, smaller id", order_date="2016-05-01"),
        line(2, product_name="Newest", order_date="2016-05-01", quantity=0),
        line(3, product_name=None),
        line(4, product_name="Undated", order_date=None),
        line(5, product_id="P-2"),
        line(6, product_id="P-2", product_name=None),
        line(7, product_id=None),
    )
    flagged_df = silver.with_quality_flags(lines_df)
    assert values(
        flagged_df, "row_id", "canonical_product_name", "has_name_mismatch"
    ) == [
        (1, "Newest", True),
        (2, "Newest", False),
        (3, "Newest", False),
        (4, "Newest", True),
        *((row_id, None, False) for row_id in (5, 6, 7)),
    ]


def test_refresh_reports_flags_and_duplicate_row_ids(spark, warehouse):
    raw_df = history(
        spark,
        line("7", quantity="0"),
        line("7", quantity="abc"),
        line(" 7", sales="-1"),
        line("  ", product_name="Without id", order_date="2017-01-02"),
        line("n/a", product_name="Renamed", order_date="2017-01-01"),
    )
    assert silver.refresh_silver(warehouse, raw_df) == SilverReport(2, 1, 2, 1)
    assert values(warehouse.read(DUPLICATE_ROW_IDS)) == [(7, 2)]
    silver_rows = values(
        silver.read_silver_lines(warehouse), "bronze_id", "canonical_product_name"
    )
    assert silver_rows == [(2, "Renamed"), (3, "Renamed")]


def test_canonical_name_reverts_when_latest_line_changes_product(spark, warehouse):
    initial_rows = [line(1, product_name="Old"), line(2, product_name="New")]
    silver.refresh_silver(warehouse, history(spark, *initial_rows))
    changes_df = silver.merge_silver(
        warehouse, history(spark, *initial_rows, line(2, product_id="P-2"))
    )
    assert values(changes_df, "row_id", "canonical_product_name", "merge_action") == [
        (1, "Old", "renamed"),
        (2, "Pine Chair", "replaced"),
    ]


def test_merges_match_full_refresh_after_interruption(
    spark, warehouse, odd_tables, stop_after_writing
):
    raw_df = read_table(spark, odd_tables, BRONZE_SALES)
    silver.merge_silver(warehouse, raw_df.filter("bronze_id < 500"))
    silver.merge_silver(warehouse, raw_df.filter("bronze_id < 1300"))
    with stop_after_writing(SILVER):
        silver.merge_silver(warehouse, raw_df)

    assert not silver.merge_silver(warehouse, raw_df).isEmpty()
    assert silver.merge_silver(warehouse, raw_df).isEmpty()
    merged = [values(warehouse.read(table)) for table in (SILVER, SURVIVOR_LINES)]
    silver.refresh_silver(warehouse, raw_df)
    assert merged == [
        values(warehouse.read(table)) for table in (SILVER, SURVIVOR_LINES)
    ]


def test_refresh_deduplicates_bronze_once(
    spark_at_scale, odd_tables, tmp_path, monkeypatch
):
    """Bronze row IDs are read only for deduplication, so each scan counts as one pass."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    raw_df = read_table(spark_at_scale, odd_tables, BRONZE_SALES)
    silver.refresh_silver(Warehouse(spark_at_scale, str(tmp_path)), raw_df)
    assert (
        len(re.findall(r"Relation \[bronze_id#\w+, ?load_timestamp", "".join(plans)))
        == 1
    )


def test_only_ids_with_multiple_versions_are_sorted(spark, tmp_path, written_plans):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    rows = [*map(line, range(3000)), line(7, sales="1"), line(7, sales="2"), line(" ")]
    history(session, *rows).write.parquet(str(tmp_path / "raw"))
    raw_df = session.read.parquet(str(tmp_path / "raw"))
    with_duplicate_df = raw_df.union(raw_df.filter("row_id = '8'"))
    latest_df = silver.get_latest_lines(
        Warehouse(session, str(tmp_path / "warehouse")), with_duplicate_df
    )
    assert values(latest_df, "row_id", "sales") == [
        (n, 2 if n == 7 else 100) for n in range(3000)
    ]
    [sort_plan] = [plan for plan in written_plans if "SortAggregate" in plan]
    assert "LeftSemi" in sort_plan


def test_insert_only_merge_joins_silver_using_only_id_columns(
    spark_at_scale, tmp_path, written_plans
):
    warehouse = Warehouse(spark_at_scale, str(tmp_path))
    raw_df = history(spark_at_scale, line(1), line(2))
    silver.refresh_silver(warehouse, raw_df.filter("bronze_id = 1"))
    written_plans.clear()
    changes_df = silver.merge_silver(warehouse, raw_df)
    assert values(changes_df, "row_id", "merge_action") == [(2, "inserted")]
    scans = re.findall(
        r"FileScan parquet \[(source_row_id#[^\]]*)\]", "".join(written_plans)
    )
    assert scans and not any("order_id" in columns for columns in scans)


def test_reverted_product_name_starts_new_version(spark):
    names = [
        ("01", "A"),
        ("02", "B"),
        ("02", "A"),
        ("03", "B"),
        ("04", None),
        ("05", "A"),
    ]
    lines = [
        line(row_id, order_date=f"2016-01-{day}", product_name=name)
        for row_id, (day, name) in enumerate(names)
    ]
    versions_df = product_names.build_name_history(create_order_lines_df(spark, *lines))
    assert values(
        versions_df, "version_no", "product_name", "day(valid_from)", "day(valid_to)"
    ) == [
        (1, "A", 1, 3),
        (2, "B", 3, 5),
        (3, "A", 5, None),
    ]
