"""Business measures. Money is summed as exact decimals; only ratios are floating point."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_distinct, expr, when

from tillhouse.schemas import MONEY_TOTAL


def sum_money(amount: str, alias: str) -> Column:
    """Return the exact decimal sum of ``amount`` as a column named ``alias``."""
    return expr(f"CAST(sum({amount}) AS {MONEY_TOTAL}) AS {alias}")


def total_sales() -> Column:
    return sum_money("sales", "total_sales")


def total_profit() -> Column:
    return sum_money("profit", "total_profit")


def line_count() -> Column:
    return count("*").alias("line_count")


def order_count() -> Column:
    """Count distinct orders exactly. Spark shuffles by order ID, so large groups cause no skew."""
    return count_distinct("order_id").alias("order_count")


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide as doubles, returning null if either operand is null or the divisor is zero."""
    return expr(f"try_divide(double({dividend}), double({divisor}))")


def profit_margin() -> Column:
    return safe_divide("total_profit", "total_sales")


def growth_pct(current: str, prior: str) -> Column:
    """Compute percent change from ``prior`` to ``current``; null if ``prior`` is null or zero."""
    return safe_divide(f"({current} - {prior}) * 100", prior)


@dataclass(frozen=True)
class DiscountBands:
    """Labels for discount ranges. Upper bounds are inclusive."""

    none: str = "No discount"
    up_to: tuple[tuple[Decimal, str], ...] = (
        (Decimal("0.20"), "Light (up to 20%)"),
        (Decimal("0.50"), "Moderate (21-50%)"),
    )
    beyond: str = "Heavy (over 50%)"

    def label(self, column: str = "discount") -> Column:
        """Return the band label for a discount. Null discounts fall into the last band."""
        discount = col(column)
        band = when(discount == 0, self.none)
        for upper_bound, band_name in self.up_to:
            band = band.when(discount <= upper_bound, band_name)
        return band.otherwise(self.beyond)


STANDARD_BANDS = DiscountBands()
