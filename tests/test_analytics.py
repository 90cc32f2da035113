"""Tests for report boundary conditions, non-default parameters and sort order."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import create_df, values
from tests.comparison import connect
from tests.odd_rows import DAYS, date_row
from tillhouse.analytics import discounts, kpis, products, profitability, states
from tillhouse.catalog import QUERIES
from tillhouse.functions.measures import DiscountBands
from tillhouse.schemas import DIM_DATE, DIM_LOCATION, DIM_PRODUCT, FACT_SALES
from tillhouse.star import Star

SALE = {
    "order_id": "O-1",
    "product_key": 1,
    "location_key": 1,
    "sales": 100,
    "profit": 10,
}
PRODUCTS = [
    (1, "P-1", "Furniture", "Chairs", "Chair"),
    (2, "P-2", "Furniture", "Chairs", "Chair"),
    (3, "P-3", "Furniture", "Desks", "Desk"),
    (4, "P-4", "Lighting", "Lamps", "Lamp"),
    (5, "P-5", None, None, None),
]


@pytest.fixture
def star_of(spark):
    """Return a star schema factory that builds each fact row from SALE plus field overrides."""
    dimensions = {
        DIM_PRODUCT: create_df(spark, DIM_PRODUCT, PRODUCTS),
        DIM_LOCATION: create_df(
            spark, DIM_LOCATION, [(n, "", "", f"S-{n}") for n in (1, 2, 3)]
        ),
        DIM_DATE: create_df(spark, DIM_DATE, map(date_row, DAYS)),
    }
    return lambda *sales: Star.of(
        {
            **dimensions,
            FACT_SALES: create_df(
                spark, FACT_SALES, ({**SALE, **sale} for sale in sales)
            ),
        }
    )


def test_discount_band_upper_bounds_are_inclusive(star_of):
    star = star_of(
        *({"discount": d} for d in ["0", "-0.1", "0.2", "0.21", "0.5", "0.51", None])
    )
    assert dict(
        values(discounts.profit_by_band(star), "discount_band", "line_count")
    ) == {
        "No discount": 1,
        "Light (up to 20%)": 2,
        "Moderate (21-50%)": 2,
        "Heavy (over 50%)": 2,
    }
    assert values(discounts.heavy_discounts(star), "line_count") == [2]
    custom_bands = DiscountBands("none", ((Decimal("0.5"), "some"),), "more")
    assert values(discounts.profit_by_band(star, custom_bands), "line_count") == [
        1,
        2,
        4,
    ]


def test_correlation_is_null_with_zero_variance(star_of):
    star = star_of(*({"discount": "0.1", "profit": profit} for profit in (1, 2, 3)))
    assert values(discounts.profit_correlation(star)) == [(3, None)]


def test_discount_cap_recovers_part_of_list_price(star_of):
    star = star_of(
        {"discount": "0.5", "profit": -30}, {"discount": "0.1"}, {"discount": "1"}
    )
    recovery_df = discounts.cap_recovery(star, cap=Decimal("0.1"))
    assert values(recovery_df) == [
        ("Chairs", 2, 200, -20, pytest.approx(80), pytest.approx(60), 1)
    ]


def test_margin_at_threshold_is_healthy(star_of):
    star = star_of(
        {}, {"product_key": 4, "profit": "9.9999"}, {"product_key": 5, "sales": 0}
    )
    assert values(profitability.category_health(star), "category", "profit_health") == [
        (None, "Healthy margin"),
        ("Furniture", "Healthy margin"),
        ("Lighting", "Low margin"),
    ]


def test_state_thresholds_are_exclusive(star_of):
    high_sales = {"sales": 101}
    low_profit = {"profit": 9}
    star = star_of(
        high_sales,
        {"location_key": 2, **low_profit},
        {"location_key": 3, **high_sales, **low_profit},
    )
    assert values(
        states.high_sales_low_profit(star, Decimal(100), Decimal(10)), "state"
    ) == ["S-3"]


def test_same_name_products_are_grouped_in_result_but_not_in_average(star_of):
    star = star_of(
        {"sales": 60}, {"product_key": 2, "sales": 60}, {"product_key": 3, "sales": 150}
    )
    assert values(products.above_average_sales(star)) == [("Chair", 120), ("Desk", 150)]


def test_margins_equal_to_six_decimal_places_are_tied(star_of):
    star = star_of({}, {"product_key": 3, "sales": 1_000_000, "profit": "100000.4"})
    assert values(products.best_margin_per_category(star), "product_name") == ["Chair"]


@pytest.mark.parametrize(
    ("n", "category", "expected"),
    [
        (2, None, ["Lamp", "Chair"]),
        (9, "Furniture", ["Chair", "Desk"]),
        (1, "furniture", []),
    ],
)
def test_top_products_accepts_keyword_arguments(star_of, n, category, expected):
    star = star_of({}, {"product_key": 3}, {"product_key": 4, "profit": 11})
    top_products_df = products.top_by_profit(star, n=n, category=category)
    assert [row.product_name for row in top_products_df.collect()] == expected


@pytest.mark.parametrize(
    ("start_date", "end_date", "expected"),
    [
        (date(2016, 1, 1), date(2016, 12, 31), (400, 1, 600)),
        (date(2016, 3, 1), date(2016, 3, 1), (100, 1, 100)),
        (date(2016, 3, 1), date(2016, 2, 29), (None, 0, None)),
        (date(2030, 1, 1), date(2030, 1, 31), (None, 0, None)),
        (date.min, date.max, (100 * len(DAYS), 1, None)),
    ],
)
def test_prior_period_has_same_length(star_of, start_date, end_date, expected):
    star = star_of(*({"date_key": date_row(day)[0]} for day in DAYS))
    totals_df = kpis.period_kpis(star, start_date=start_date, end_date=end_date)
    assert values(totals_df, "total_sales", "order_count", "prior_period_sales") == [
        expected
    ]


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("best_margin_product_per_category", ["profit_margin"], True),
        ("categories_above_average_profit", ["total_profit"], True),
        ("category_profit_health", ["total_profit"], True),
        ("discount_band_profit", ["total_profit"], False),
        ("high_sales_low_profit_states", ["total_sales"], True),
        ("monthly_sales_kpi", ["year_number", "month_number"], False),
        ("products_above_average_sales", ["total_sales"], True),
        ("quarterly_sales_trend", ["year_number", "quarter_number"], False),
        ("segment_sale_size", ["total_profit"], True),
        ("ship_mode_performance", ["total_profit"], True),
        ("state_sales_gaps", ["sales_rank"], False),
        ("top_products_per_category", ["category", "sales_rank"], False),
        ("yearly_sales_growth", ["year_number"], False),
    ],
)
def test_reports_are_sorted(spark, odd_tables, name, columns, descending):
    rows = QUERIES[name](spark, odd_tables).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in columns] for row in rows
    ]
    assert sort_keys and sort_keys == sorted(sort_keys, reverse=descending)


def test_approx_distinct_counts_are_within_five_percent(spark, larger_tables):
    with connect(larger_tables) as connection:
        exact_rows = connection.sql("""
            SELECT year_number, month_number, count(*), count(DISTINCT order_id),
                count(DISTINCT customer_key), count(DISTINCT product_key)
            FROM fact_sales JOIN dim_date USING (date_key)
            GROUP BY ROLLUP (year_number, month_number) ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
        """).fetchall()
    result_df = QUERIES["approx_distinct_kpis"](spark, larger_tables)
    levels = values(
        result_df, "period_level", "year_number IS NULL", "month_number IS NULL"
    )
    assert set(levels) == {
        ("month", False, False),
        ("year", False, True),
        ("all", True, True),
    }
    approx_rows = values(result_df.drop("period_level"))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["odd_tables", "larger_tables"])
def test_quantile_rank_error_is_within_half_a_percentage_point(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect(data_dir) as connection:
        groups = connection.sql("""
            SELECT segment, category, list(sales ORDER BY sales)
            FROM fact_sales JOIN dim_customer USING (customer_key)
            JOIN dim_product USING (product_key) WHERE sales IS NOT NULL GROUP BY ALL
        """).fetchall()
    sales_by_group = {(segment, category): sales for segment, category, sales in groups}
    quantiles = QUERIES["approx_sale_size_quantiles"](spark, data_dir).collect()

    assert len(quantiles) == 5 * len(sales_by_group)
    for segment, category, percent, line_count, quantile in quantiles:
        sales = sales_by_group[segment, category]
        lower_rank = bisect_left(sales, quantile)
        upper_rank = bisect_right(sales, quantile)
        assert line_count == len(sales) and lower_rank < upper_rank
        assert (
            100 * lower_rank / len(sales) - 0.5
            <= percent
            <= 100 * upper_rank / len(sales) + 0.5
        )


def test_cap_recovery_counts_lines_that_cannot_be_repriced(star_of):
    sales = [("0.5", 50, -10), ("1", 0, -30), ("0.3", None, -1), ("0.2", 80, 5)]
    star = star_of(
        *(dict(zip(("discount", "sales", "profit"), sale)) for sale in sales)
    )
    assert values(discounts.cap_recovery(star)) == [("Chairs", 3, 50, -41, 30, -11, 2)]
