"""Product sales and profit reports. Products with the same name are aggregated together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tillhouse.functions.measures import profit_margin, total_profit, total_sales
from tillhouse.operators.joins import lookup_all
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.ranking import filter_above_average, top_n, top_n_per_group
from tillhouse.runtime import materialize
from tillhouse.schemas import DIM_PRODUCT, MONEY_TOTAL
from tillhouse.star import Star

PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")


def top_by_profit(star: Star, n: int, category: str | None = None) -> DataFrame:
    """Return the top ``n`` products by profit, optionally filtered by ``category``."""
    products_df = _product_totals(star)
    if category is not None:
        products_df = products_df.filter(col("category") == category)
    return top_n(products_df, _profit_sort_order(), n, "profit_rank")


def top_by_profit_for_requests(star: Star, requests_df: DataFrame) -> DataFrame:
    """Compute :func:`top_by_profit` for a batch of ``(request_id, top_n, category)`` rows.

    Products are ranked once overall and once per category, up to the largest ``top_n``. The range
    join bins ranks by powers of two, so a small request is not compared against the full ranking.
    """
    request_tiers_df = requests_df.filter("top_n > 0").selectExpr(
        "request_id",
        "top_n",
        "category AS asked_for",
        "explode(sequence(1, length(bin(top_n)))) AS tier",
    )
    max_top_n = requests_df.selectExpr("greatest(max(top_n), 0)").first()[0]
    scope_expr = "explode(array_distinct(array(NULL, category))) AS scope"
    ranked_df = top_n_per_group(
        _product_totals(star).selectExpr("*", scope_expr),
        ["scope"],
        _profit_sort_order(),
        max_top_n,
        "profit_rank",
    )
    join_condition = "asked_for <=> scope AND tier = length(bin(profit_rank)) AND profit_rank <= top_n"
    return request_tiers_df.join(ranked_df, expr(join_condition)).select(
        "request_id", "profit_rank", *PRODUCT_ATTRIBUTES, "total_profit", "total_sales"
    )


def above_average_sales(star: Star) -> DataFrame:
    """Return product names whose combined sales exceed the average per individual product."""
    products_df = star.by(DIM_PRODUCT).select("product_name", "sales")
    sales_by_name_df = products_df.groupBy("product_name").agg(total_sales())
    above_average_df = filter_above_average(
        sales_by_name_df, "total_sales", products_df.selectExpr("sales AS total_sales")
    )
    return above_average_df.orderBy(desc("total_sales"), "product_name")


def best_sellers_per_category(star: Star, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by sales in each category."""
    sales_df = (
        star.by(DIM_PRODUCT).groupBy("category", "product_name").agg(total_sales())
    )
    sort_order = [desc("total_sales"), "product_name"]
    top_products_df = top_n_per_group(
        sales_df, ["category"], sort_order, n, "sales_rank"
    )
    return top_products_df.orderBy("category", "sales_rank")


def best_margin_per_category(star: Star) -> DataFrame:
    """Return the top product in each category, ranked by margin rounded to six decimal places."""
    totals_df = (
        star.by(DIM_PRODUCT)
        .groupBy("category", "product_name")
        .agg(total_profit(), total_sales())
        .withColumn("compared", expr("round(try_divide(total_profit, total_sales), 6)"))
    )
    return (
        top_n_per_group(
            totals_df, ["category"], [desc("compared"), "product_name"], 1, "rank"
        )
        .drop("compared", "rank")
        .withColumn("profit_margin", profit_margin())
        .orderBy(desc("profit_margin"), "category")
    )


def frequent_product_pairs(star: Star, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with lift and profit.

    Lift is the ratio of observed co-occurrence to that expected if purchases were independent.
    """
    basket_items_df = materialize(
        star.fact.groupBy(expr("order_id AS basket"), expr("product_key AS item")).agg(
            F.sum("profit").alias("value")
        )
    )
    item_counts_df = basket_items_df.groupBy("item").count()
    total_orders = basket_items_df.selectExpr("count(DISTINCT basket)").scalar()
    pairs_df = lookup_all(
        materialize(frequent_pairs(basket_items_df, min_orders)),
        [
            (item_counts_df.toDF(f"item_{side}", f"orders_{side}"), [f"item_{side}"])
            for side in "ab"
        ],
        "inner",
    )
    return pairs_df.withColumn("all_orders", total_orders).selectExpr(
        "item_a AS product_key_a",
        "item_b AS product_key_b",
        "baskets AS pair_orders",
        "double(baskets) * all_orders / (double(orders_a) * orders_b) AS lift",
        f"CAST(value AS {MONEY_TOTAL}) AS pair_profit",
    )


def _product_totals(star: Star) -> DataFrame:
    return (
        star.by(DIM_PRODUCT)
        .groupBy(*PRODUCT_ATTRIBUTES)
        .agg(total_profit(), total_sales())
    )


def _profit_sort_order() -> list[Column | str]:
    return [desc("total_profit"), *PRODUCT_ATTRIBUTES]
