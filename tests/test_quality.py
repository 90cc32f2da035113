"""Tests for data quality checks against hand-computed expected results."""

from __future__ import annotations

import re

from tests.builders import create_df, line, create_order_lines_df, values, write_tables
from tillhouse.catalog import QUERIES
from tillhouse.layers.dimensions import customer_history
from tillhouse.quality.integrity import change_violations, find_inconsistent_orders
from tillhouse.quality.spellings import (
    AGREED_SPELLINGS,
    register_and_apply_spellings,
    normalize_spellings,
)
from tillhouse.schemas import (
    BRONZE_SALES,
    DIMENSION_TABLES,
    FACT_SALES,
    FOREIGN_KEYS,
    TEXT_FIELDS,
)
from tillhouse.star import Star

SALE = {"order_id": "a", **dict.fromkeys(FOREIGN_KEYS, 1)}


def test_normalizes_all_text_fields_to_most_frequent_spelling(spark):
    variant = line(
        3, **{field: line(3)[field].swapcase() + " " for field in TEXT_FIELDS}
    )
    normalized_df = normalize_spellings(
        create_order_lines_df(spark, line(1), line(2), variant)
    )
    assert values(normalized_df) == values(
        create_order_lines_df(spark, line(1), line(2), line(3))
    )


def test_load_ranks_spellings_once_and_preserves_registered_spellings(
    spark, warehouse, written_plans
):
    def normalize_cities(*cities):
        lines_df = create_order_lines_df(
            spark, *(line(n, city=city) for n, city in enumerate(cities))
        )
        return values(register_and_apply_spellings(warehouse, lines_df), "city")

    assert normalize_cities("OAKBY", "Oakby", "Oakby") == ["Oakby"] * 3
    assert normalize_cities("oakby", "oakby", "elm", "Elm", None) == [
        None,
        "Elm",
        "Elm",
        "Oakby",
        "Oakby",
    ]
    assert normalize_cities("Elm") == ["Elm"]
    cities_df = warehouse.read(AGREED_SPELLINGS).filter("column_name = 'city'")
    assert values(cities_df, "folded_value", "usual_spelling") == [
        ("elm", "Elm"),
        ("oakby", "Oakby"),
    ]
    shuffle_pattern = re.compile(r"Exchange hashpartitioning\([^)]*folded_value")
    assert sum(bool(shuffle_pattern.search(plan)) for plan in written_plans) == 3
    assert not any("SortAggregate" in plan for plan in written_plans)


def test_skips_join_when_spellings_are_already_canonical(spark, warehouse, capsys):
    register_and_apply_spellings(
        warehouse, create_order_lines_df(spark, line(1), line(2))
    ).explain("extended")
    assert "Join" not in capsys.readouterr().out


def test_reconciliation_accounts_for_every_raw_row(spark, tmp_path):
    rows = [
        line(" "),
        line(1),
        line(1),
        line("x"),
        line(2),
        line("02"),
        line(3, quantity="0"),
    ]
    bronze_rows = (
        {**row, "bronze_id": bronze_id} for bronze_id, row in enumerate(rows)
    )
    data_dir = write_tables(tmp_path, {BRONZE_SALES: bronze_rows})
    assert dict(values(QUERIES["history_reconciliation"](spark, data_dir))) == {
        "missing_row_id": 1,
        "older_version": 1,
        "unusable_row_id": 1,
        "superseded_row_id": 1,
        "invalid_value": 1,
        "loaded": 2,
    }


def test_inconsistent_order_is_reported_once_per_conflicting_key(spark):
    rows = [
        SALE,
        {**SALE, "date_key": 5},
        {**SALE, "customer_key": 0},
        {**SALE, "order_id": "b"},
    ]
    assert values(
        find_inconsistent_orders(
            Star.of({FACT_SALES: create_df(spark, FACT_SALES, rows)})
        )
    ) == [
        ("a", "customer_key", 0, 1, 3),
        ("a", "date_key", 1, 5, 3),
    ]


def test_customer_history_adds_version_when_valid_line_changes_attribute(spark):
    daily_overrides = [
        {},
        {"segment": "Wrong", "quantity": 0},
        {"segment": None},
        {"segment": None},
        {},
    ]
    lines = (
        line(n, order_date=f"2016-01-0{n}", **overrides)
        for n, overrides in enumerate(daily_overrides, 1)
    )
    versions_df = customer_history(create_order_lines_df(spark, *lines))
    assert values(
        versions_df, "version_no", "segment", "day(valid_from)", "day(valid_to)"
    ) == [
        (1, "Consumer", 1, 3),
        (2, None, 3, 5),
        (3, "Consumer", 5, None),
    ]


def test_merge_validation_checks_only_changed_rows(spark):
    existing = {**SALE, "row_id": 1, "date_key": 9}
    changed = {**SALE, "row_id": 2, "product_key": 9}
    tables = {table: create_df(spark, table, [(1,)]) for table in DIMENSION_TABLES}
    star = Star.of(
        {
            **tables,
            FACT_SALES: create_df(spark, FACT_SALES, [existing, existing, changed]),
        }
    )
    violations_df = change_violations(
        star, FACT_SALES, create_df(spark, FACT_SALES, [changed])
    )
    assert values(violations_df) == [("fact_sales", "known product_key", 1)]
