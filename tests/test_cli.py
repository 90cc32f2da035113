"""End-to-end CLI tests, from building a new warehouse to running reports."""

from __future__ import annotations

import pytest

from tests.builders import write_extract, line, values
from tillhouse.cli import main
from tillhouse.layers.gold import import_star
from tillhouse.star import Star


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its saved output as a DataFrame."""

    def run_command(*args):
        output_dir = str(tmp_path_factory.mktemp("cli") / "result")
        assert main([*map(str, args), "--save", output_dir]) == 0
        return spark.read.parquet(output_dir)

    return run_command


def test_build_follow_and_query(spark, result_of, warehouse, tmp_path):
    root = warehouse.root
    extracts_dir = write_extract(
        tmp_path / "extracts", "a.csv", line(1, order_date="07.03.2016"), line("?")
    )
    row_counts_df = result_of("build", extracts_dir, root, "--date-format=dd.MM.yyyy")
    assert ("fact_sales", 1) in values(row_counts_df)
    reader_session = spark.newSession()
    assert values(reader_session.table("gold.monthly_sales_kpi"), "total_sales") == [
        100
    ]

    renamed_product_line = line(2, order_date="08.03.2016", product_name="New")
    inbox_dir = write_extract(tmp_path / "inbox", "b.csv", renamed_product_line)
    assert main(["follow", inbox_dir, root, "--ignore-case"]) == 1
    assert ("fact_sales", 2) in values(result_of("follow", inbox_dir, root))
    assert values(reader_session.table("gold.monthly_sales_kpi"), "total_sales") == [
        200
    ]
    assert not result_of("compact", root).isEmpty()
    assert ("silver/sales", 2) in values(result_of("check", root))

    period_df = result_of(
        "period", root, "--start-date=2016-03-08", "--end-date=2016-03-08"
    )
    assert values(period_df, "total_sales", "prior_period_sales") == [(100, 100)]
    top_products_df = result_of(
        "top-products", root, "-n", 1, "--category", "Furniture"
    )
    assert values(top_products_df, "product_name", "total_profit") == [("New", 40)]
    statement = "SELECT row_id FROM cli_silver.sales WHERE has_name_mismatch"
    assert values(result_of("sql", root, statement, "--schema-prefix=cli_")) == [(1,)]
    statement = "SELECT product_name FROM top_products_by_profit(top_n => 1)"
    assert values(result_of("sql", root, statement, "--schema-prefix=cli_")) == [
        ("New",)
    ]
    assert values(result_of("export", root, tmp_path / "out")) == [("sales_flat", 2)]
    assert result_of("reports", root, tmp_path / "out").count() == 18


def test_runs_job_by_name_and_prints_result(spark, odd_tables, capsys):
    assert main(["run", "star_row_counts", odd_tables]) == 0
    assert "dim_ship_mode" in capsys.readouterr().out


def test_job_reuses_state_in_persistent_warehouse(result_of, warehouse, odd_tables):
    command = ("run", "dim_customer_upsert", odd_tables, "--warehouse", warehouse.root)
    assert "inserted" in values(result_of(*command), "merge_action")
    assert set(values(result_of(*command), "merge_action")) == {"unchanged"}
    with pytest.raises(SystemExit, match="lasting warehouse"):
        main(["run", "star_row_counts", odd_tables, "--warehouse", warehouse.root])


def test_check_fails_on_missing_or_invalid_star_schema(
    spark, warehouse, odd_tables, caplog
):
    assert main(["check", warehouse.root]) == 1
    assert "no warehouse" in caplog.text
    import_star(warehouse, Star.in_folder(spark, odd_tables))
    assert main(["check", warehouse.root]) == 1
    assert "known customer_key" in caplog.text
