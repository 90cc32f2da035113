"""Approximate distinct counts and quantiles. Bounded-size sketches avoid shuffling fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.measures import line_count
from tillhouse.schemas import Table
from tillhouse.star import Star

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

DISTINCT_COUNT_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_key",
    "products": "product_key",
}
MONTHLY_SKETCHES = Table(
    "gold",
    "monthly_sketches",
    {
        "year_number": "int",
        "month_number": "int",
        "line_count": "bigint",
        **dict.fromkeys(DISTINCT_COUNT_COLUMNS, "binary"),
    },
)


def monthly_sketches(star: Star) -> DataFrame:
    """Return monthly line counts and mergeable HLL sketches of orders, customers and products."""
    sketch_exprs = [
        expr(f"hll_sketch_agg(xxhash64({column}), {REGISTER_BITS}) AS {name}")
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    month_cols = ("year_number", "month_number")
    return star.lines(*month_cols).groupBy(*month_cols).agg(line_count(), *sketch_exprs)


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and overall distinct counts using only :func:`monthly_sketches`."""
    level_expr = (
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END"
    )
    rollup_df = sketches_df.rollup("year_number", "month_number").agg(
        expr(f"{level_expr} AS period_level"),
        F.sum("line_count").alias("line_count"),
        *(
            expr(f"hll_sketch_estimate(hll_union_agg({name})) AS approx_{name}")
            for name in DISTINCT_COUNT_COLUMNS
        ),
    )
    return rollup_df.selectExpr("period_level", "* EXCEPT (period_level)")


def sale_size_quantiles(
    star: Star, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of order line sales per segment and category, one row per quantile."""
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantiles_expr = f"approx_percentile(sales, array({fractions}), {QUANTILE_ACCURACY}) AS quantiles"
    zipped_expr = f"arrays_zip(array({', '.join(map(str, percentiles))}), quantiles)"
    return (
        star.describe(star.fact.filter("sales IS NOT NULL"), "segment", "category")
        .groupBy("segment", "category")
        .agg(line_count(), expr(quantiles_expr))
        .selectExpr("*", f"inline({zipped_expr}) AS (quantile_pct, sales_quantile)")
        .select("segment", "category", "quantile_pct", "line_count", "sales_quantile")
    )
