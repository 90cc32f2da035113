"""Tests for the end-to-end jobs: persisted output, failure recovery and idempotency."""

from __future__ import annotations

from tests.builders import write_extract, history, line, values
from tests.comparison import assert_matches_sql, get_reference_sql
from tillhouse.layers import gold
from tillhouse.layers.bronze import BRONZE, LOAD_LOG
from tillhouse.layers.silver import SILVER
from tillhouse.layers.staging import STAGING
from tillhouse.plans import monthly, revisions
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.export import export_flat_sales, denormalize_sales
from tillhouse.plans.reports import REPORTS, run_reports
from tillhouse.rules import Cleaning
from tillhouse.schemas import DIM_CUSTOMER, FACT_SALES, ORDER_LINES, STAR_TABLES
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star


def test_build_resumes_at_any_stage_and_is_idempotent(
    spark, warehouse, tmp_path, stop_after_writing
):
    input_dir = write_extract(
        tmp_path / "in", "a.csv", line(1), line(2), line("02", sales="5"), line(None)
    )
    write_extract(tmp_path / "in", "cut-off.csv", line(3), "4,O-1")

    def build():
        return dict(
            values(
                build_warehouse(
                    spark, input_dir, warehouse.root, history(spark, line(1))
                )
            )
        )

    def read_snapshot():
        reopened = Warehouse(spark, warehouse.root)
        return [
            values(reopened.read(table)) for table in (BRONZE, SILVER, *STAR_TABLES)
        ]

    for table in (STAGING, LOAD_LOG, SILVER, FACT_SALES):
        with stop_after_writing(table):
            build()
    counts, snapshot = build(), read_snapshot()

    assert [counts[name] for name in ("staging", "bronze", "silver", "fact_sales")] == [
        4,
        4,
        3,
        2,
    ]
    assert values(spark.sql("SELECT total_sales FROM monthly_sales_kpi")) == [(105,)]
    assert (build(), read_snapshot()) == (counts, snapshot)


def test_build_with_custom_rules_date_formats_and_case_handling(
    spark, warehouse, tmp_path
):
    lines = [
        line(1),
        line(2, quantity="-1"),
        line(3, customer_id="c-1", order_date="20160308"),
        line(4, sales="2000000"),
    ]
    config = Cleaning(
        ("yyyyMMdd",), rules={"implausible": "sales > 1000000"}, ignore_case=True
    )
    input_dir = write_extract(tmp_path / "in", "a.csv", *lines)
    build_warehouse(spark, input_dir, warehouse.root, cleaning=config)

    star = Star.in_warehouse(Warehouse(spark, warehouse.root))
    assert values(star.fact, "row_id", "date_key % 100") == [(1, 7), (2, 7), (3, 8)]
    assert values(star[DIM_CUSTOMER], "customer_id") == ["C-1"]


def test_reports_overwrite_previous_output_and_match_sql(spark, odd_tables, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "segment_sale_size"))
    run_reports(Star.in_folder(spark, odd_tables), str(tmp_path))
    for name in REPORTS:
        report_df = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(report_df, odd_tables, get_reference_sql(name))


def test_export_removes_stale_month_partitions(spark, odd_tables, tmp_path):
    star = Star.in_folder(spark, odd_tables)
    export_flat_sales(star, str(tmp_path))
    leap_day_df = star.fact.filter("date_key = 20160229")
    filtered_star = Star.of(
        {**{table: star[table] for table in STAR_TABLES}, FACT_SALES: leap_day_df}
    )

    assert (
        export_flat_sales(filtered_star, str(tmp_path)).count() == leap_day_df.count()
    )
    partitions = [path.parts[-2:] for path in tmp_path.glob("sales_flat/*/*")]
    assert partitions == [("year_number=2016", "month_number=2")]


def test_export_does_not_reshuffle_joined_rows(
    spark_at_scale, odd_tables, tmp_path, written_plans
):
    star = Star.in_folder(spark_at_scale, odd_tables)
    exported_df = export_flat_sales(star, str(tmp_path))
    assert "hashpartitioning(year_number" not in written_plans[-1]
    assert values(exported_df) == values(denormalize_sales(star))
    months = set(values(exported_df, "year_number", "month_number"))
    assert len(list(tmp_path.glob("sales_flat/year_number=*/month_number=*"))) == len(
        months
    )


def test_restated_kpis_match_full_recompute_after_merge(
    spark, warehouse, odd_tables, stop_after_writing
):
    star = Star.in_folder(spark, odd_tables)
    lines_df = read_table(spark, odd_tables, ORDER_LINES).filter(
        "order_date < DATE '2017-01-01'"
    )
    monthly.store_monthly_figures(warehouse, star)
    with stop_after_writing(monthly.MONTHLY_FIGURES):
        monthly.restate_months(warehouse, star, lines_df)
    monthly.restate_months(warehouse, star, lines_df)
    restated = values(warehouse.read(monthly.MONTHLY_FIGURES))

    gold.import_star(warehouse, star)
    gold.merge_into_star(warehouse, lines_df)
    monthly.store_monthly_figures(warehouse, Star.in_warehouse(warehouse))
    assert values(warehouse.read(monthly.MONTHLY_FIGURES)) == restated


def test_kpi_revisions_track_corrections_date_changes_and_row_id_collisions(spark):
    versions = [
        (1, line(1)),
        (4, line(1, sales="999")),
        (2, line(1, order_date="2016-04-01")),
        (3, line("01", order_date="2016-04-01", sales="5")),
        (5, line("01", quantity="0")),
    ]
    raw_df = history(
        spark, *({**row, "load_timestamp": f"2016-05-0{day}"} for day, row in versions)
    )
    columns = (
        "month_number",
        "revision_no",
        "day(load_date)",
        "order_count",
        "total_sales",
    )
    assert values(revisions.kpi_revisions(raw_df), *columns) == [
        (3, 1, 1, 1, 100),
        (3, 2, 2, 0, None),
        (4, 1, 2, 1, 100),
        (4, 2, 3, 1, 5),
        (4, 3, 5, 1, 100),
    ]
