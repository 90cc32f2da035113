"""Tests for the gold star schema: rebuilds, integrity checks and incremental merges."""

from __future__ import annotations

import pytest

from tests.builders import create_df, line, create_order_lines_df, values
from tillhouse.layers import dimensions, facts, gold
from tillhouse.layers.facts import QUARANTINED_LINES
from tillhouse.quality.integrity import (
    IntegrityError,
    foreign_key_orphans,
    key_violations,
)
from tillhouse.schemas import DIM_CUSTOMER, FACT_SALES, ORDER_LINES, STAR_TABLES
from tillhouse.sources.tables import read_table
from tillhouse.star import Star


def collect_gold_tables(warehouse):
    return {
        table.name: values(warehouse.read(table))
        for table in (*STAR_TABLES, QUARANTINED_LINES)
    }


def test_rebuild_records_conflicts_and_quarantined_lines(spark, warehouse):
    lines_df = create_order_lines_df(
        spark,
        line(1),
        line(2, segment="Corporate"),
        line(3, postal_code=None, customer_id="C-2"),
        line(4, order_id=None, customer_id=None),
        line(5, quantity=0, customer_id="C-3"),
    )
    star = gold.rebuild_star(warehouse, lines_df)

    assert values(star.fact, "row_id", "date_key") == [(1, 20160307), (2, 20160307)]
    assert values(star[DIM_CUSTOMER], "customer_key", "customer_id", "segment") == [
        (1, "C-1", "Corporate"),
        (2, "C-2", "Consumer"),
    ]
    assert values(warehouse.read(dimensions.CUSTOMER.conflict_table)) == [("C-1", 2, 2)]
    assert values(warehouse.read(QUARANTINED_LINES), "row_id", "outcome") == [
        (3, "missing_location"),
        (4, "missing_order_id"),
    ]

    with pytest.raises(IntegrityError, match="fact_sales: 2 row.* 'unique row_id'"):
        gold.rebuild_star(warehouse, create_order_lines_df(spark, line(9), line(9)))
    assert values(warehouse.read(FACT_SALES), "row_id") == [1, 2]


def test_invalid_line_sets_product_name_but_is_excluded_from_conflicts(
    spark, warehouse
):
    lines_df = create_order_lines_df(
        spark,
        line(1, product_id="P-1", category="Toys", product_name="first"),
        line(2, product_id="P-1", category="Games", product_name="second"),
        line(3, product_id="P-1", category="Toys", product_name="third"),
        line(4, product_id="P-1", category="Tools", product_name="fourth", quantity=0),
        line(5, product_id="P-2", category=None, product_name="fifth"),
        line(6, product_id="P-2", category="Toys", product_name=None, quantity=0),
        line(7, product_id="P-3", quantity=0),
        line(8, product_id=None),
    )
    products_df = dimensions.rebuild_dimension(warehouse, dimensions.PRODUCT, lines_df)
    assert values(products_df, "product_id", "category", "product_name") == [
        ("P-1", "Toys", "fourth"),
        ("P-2", None, None),
    ]
    assert values(warehouse.read(dimensions.PRODUCT.conflict_table)) == [("P-1", 2, 3)]


def test_lines_with_unknown_dimension_members_are_quarantined(
    spark, warehouse, odd_tables
):
    lines_df = create_order_lines_df(
        spark,
        line(1, customer_id="?"),
        line(2, product_id="?"),
        line(3, city="Nowhere"),
    )
    assert facts.load_fact(
        warehouse, lines_df, Star.in_folder(spark, odd_tables)
    ).isEmpty()
    assert values(warehouse.read(QUARANTINED_LINES), "row_id", "outcome") == [
        (1, "unknown_customer"),
        (2, "unknown_product"),
        (3, "unknown_location"),
    ]


def test_merge_preserves_surrogate_keys_and_is_idempotent(
    spark, warehouse, odd_tables, stop_after_writing
):
    initial_star = Star.in_folder(spark, odd_tables)
    lines_df = read_table(spark, odd_tables, ORDER_LINES)
    gold.import_star(warehouse, initial_star)
    before_merge = collect_gold_tables(warehouse)
    with stop_after_writing(FACT_SALES):
        gold.merge_into_star(warehouse, lines_df)
    assert collect_gold_tables(warehouse) == before_merge

    changes_df = gold.merge_into_star(warehouse, lines_df)
    after_merge = collect_gold_tables(warehouse)
    assert set(values(changes_df, "merge_action")) == {
        "inserted",
        "replaced",
        "deleted",
    }
    for dimension in dimensions.DIMENSIONS:
        assert set(before_merge[dimension.table.name]) < set(
            after_merge[dimension.table.name]
        )

    def collect_orphan_keys(star):
        orphans_df = foreign_key_orphans(star).filter("key_column <> 'date_key'")
        return values(orphans_df, "key_column", "key_value")

    tables = {table: warehouse.read(table) for table in STAR_TABLES}
    assert collect_orphan_keys(
        Star.of({**tables, FACT_SALES: initial_star.fact})
    ) == collect_orphan_keys(initial_star)

    gold.merge_into_star(warehouse, lines_df)
    assert collect_gold_tables(warehouse) == after_merge


def test_dimension_upsert_is_idempotent(spark, warehouse):
    warehouse.replace(
        DIM_CUSTOMER, create_df(spark, DIM_CUSTOMER, [(40, "C-1", None, "Consumer")])
    )
    lines_df = create_order_lines_df(
        spark, line(1), line(2, customer_id="C-0", segment=None)
    )

    changes_df = dimensions.upsert_members(warehouse, dimensions.CUSTOMER, lines_df)
    assert values(changes_df) == [
        (40, "C-1", "Robin Vale", "Consumer", "updated"),
        (41, "C-0", "Robin Vale", None, "inserted"),
    ]
    assert dimensions.upsert_members(warehouse, dimensions.CUSTOMER, lines_df).isEmpty()


def test_counts_key_violations(spark):
    rows = [(1, "a"), (1, "b"), (2, "b"), (3, "b"), (4, None), (None, "c")]
    customers_df = create_df(spark, DIM_CUSTOMER, rows)
    assert values(key_violations(DIM_CUSTOMER, customers_df), "rule", "row_count") == [
        ("required customer_id", 1),
        ("required customer_key", 1),
        ("unique customer_id", 3),
        ("unique customer_key", 2),
    ]


@pytest.mark.parametrize(
    ("key", "rule"), [("1", "unique customer_key"), ("NULL", "required customer_key")]
)
def test_merge_with_integrity_violation_is_not_committed(
    spark, warehouse, monkeypatch, key, rule
):
    gold.rebuild_star(warehouse, create_order_lines_df(spark, line(1)))
    before_merge = collect_gold_tables(warehouse)
    invalid_key_expr = f"bigint({key}) AS customer_key"
    monkeypatch.setattr(
        dimensions, "with_keys", lambda df, *_: df.selectExpr("*", invalid_key_expr)
    )
    with pytest.raises(IntegrityError, match=rule):
        gold.merge_into_star(
            warehouse, create_order_lines_df(spark, line(2, customer_id="C-2"))
        )
    with pytest.raises(IntegrityError, match="unique row_id"):
        gold.merge_into_star(warehouse, create_order_lines_df(spark, line(2), line(2)))
    assert collect_gold_tables(warehouse) == before_merge
