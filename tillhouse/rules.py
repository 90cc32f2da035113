"""Business rules that determine whether a typed order line is loaded into the star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.schemas import LOCATION_FIELDS

# Maps each rule name to the SQL condition that identifies a violation.
BUSINESS_RULES = {
    "bad_quantity": "quantity <= 0",
    "bad_discount": "discount NOT BETWEEN 0 AND 1",
    "negative_sales": "sales < 0",
    "early_ship": "ship_date < order_date",
}

# Fields that a fact row requires, keyed by the rejection reason reported when one is null.
REQUIRED_FIELDS = {
    "missing_order_id": ("order_id",),
    "missing_order_date": ("order_date",),
    "missing_customer": ("customer_id",),
    "missing_product": ("product_id",),
    "missing_location": LOCATION_FIELDS,
    "missing_ship_mode": ("ship_mode",),
}

INVALID = "invalid_value"
SUPERSEDED = "superseded_row_id"
LOADED = "loaded"


@dataclass(frozen=True)
class Cleaning:
    """Settings for casting and validating raw rows.

    ``date_formats`` are Spark date patterns to accept in addition to the defaults. ``rules`` maps
    each rule name to the SQL condition under which a typed line violates it. With ``ignore_case``,
    text that differs only in case or trailing spaces is equal in every layer, including row IDs.
    """

    date_formats: Sequence[str] = ()
    rules: Mapping[str, str] = field(default_factory=BUSINESS_RULES.copy)
    ignore_case: bool = False


DEFAULT_CLEANING_CONFIG = Cleaning()


def has_invalid_value(rules: Mapping[str, str] = BUSINESS_RULES) -> Column:
    """Return whether a line violates any rule. A null condition passes, so this is never null."""
    any_violation = (
        " OR ".join(f"({condition})" for condition in rules.values()) or "false"
    )
    return expr(f"({any_violation}) IS TRUE")


def with_invalid_flag(lines_df: DataFrame) -> DataFrame:
    """Add ``has_invalid_value`` using the default rules, unless the column already exists.

    This lets gold follow whichever rules silver was built with by reading a single flag.
    """
    if "has_invalid_value" in lines_df.columns:
        return lines_df
    return lines_df.withColumn("has_invalid_value", has_invalid_value())


def filter_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that pass every rule."""
    return with_invalid_flag(lines_df).filter("NOT has_invalid_value")


def with_load_outcome(lines_df: DataFrame) -> DataFrame:
    """Add ``outcome``: ``'loaded'`` for a loadable line, otherwise the first rejection reason."""
    missing_field_cases = " ".join(
        f"WHEN {' OR '.join(f'{name} IS NULL' for name in fields)} THEN '{reason}'"
        for reason, fields in REQUIRED_FIELDS.items()
    )
    outcome = f"CASE WHEN has_invalid_value THEN '{INVALID}' {missing_field_cases} ELSE '{LOADED}' END"
    return with_invalid_flag(lines_df).withColumn("outcome", expr(outcome))


def filter_loadable_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that pass every rule and have every field the fact table requires."""
    return with_load_outcome(lines_df).filter(f"outcome = '{LOADED}'")
