"""Linear regression of margin on discount, with the break-even discount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.schemas import DIM_PRODUCT
from tillhouse.star import Star

# Slopes at or above this threshold are treated as flat and have no break-even point.
FLAT_SLOPE = -1e-6

# Terms summed to get the least-squares sufficient statistics (x = discount, y = margin).
_MOMENT_EXPRESSIONS = {
    "n": "1",
    "x": "discount",
    "xx": "discount * discount",
    "y": "margin",
    "xy": "discount * margin",
}


def fit_discount_margins(star: Star) -> DataFrame:
    """Regress margin on discount for each sub-category and compute the break-even discount.

    The least-squares sums are additive, so they are pre-aggregated by product before the join.
    """
    product_moments_df = (
        star.fact.filter("sales > 0 AND discount IS NOT NULL AND profit IS NOT NULL")
        .withColumn("margin", expr("double(profit) / double(sales)"))
        .groupBy("product_key")
        .agg(
            *(
                expr(f"sum({term}) AS {name}")
                for name, term in _MOMENT_EXPRESSIONS.items()
            )
        )
    )
    # The denominator uses exact arithmetic, so it is zero if and only if all discounts are equal.
    slope_sql = "try_divide(n * xy - x * y, double(n * xx - x * x))"
    return (
        product_moments_df.join(star[DIM_PRODUCT], "product_key")
        .groupBy("sub_category")
        .agg(*(F.sum(name).alias(name) for name in _MOMENT_EXPRESSIONS))
        .withColumn("slope", expr(slope_sql))
        .selectExpr(
            "sub_category",
            "n AS line_count",
            "(y - slope * x) / n AS intercept",
            "slope",
        )
        .selectExpr(
            "*",
            f"if(slope < {FLAT_SLOPE}, -intercept / slope, NULL) AS break_even_discount",
        )
    )
