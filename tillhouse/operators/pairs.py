"""Exact mining of item pairs that share at least ``n`` baskets, for baskets of any size.

Pair generation is quadratic in basket size, which is too expensive for wholesale orders. Prefix
filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006) avoids this: a pair
with support ``n`` still co-occurs at least once after each item's ``n - 1`` largest baskets are
deferred. Deferred entries generate no candidate pairs. They are only probed to complete the
totals of candidates found in other baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from tillhouse.operators.joins import lookup, lookup_all
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.runtime import materialize

# Maximum number of items paired with one entry in one task. Larger baskets are deferred or split.
BLOCK_SIZE = 256


def frequent_pairs(
    entries_df: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with their shared ``baskets`` count and ``value`` in those.

    ``entries_df`` has one row per ``basket`` and ``item``, with a ``value``, and is read several
    times. Items in fewer than ``min_support`` baskets are pruned before pair generation.
    """
    frequent_items_df = (
        entries_df.groupBy("item")
        .count()
        .filter(f"count >= {min_support}")
        .select("item")
    )
    entries_df = materialize(
        lookup(entries_df, frequent_items_df, ["item"], "left_semi")
    )
    basket_sizes_df = entries_df.groupBy("basket").agg(count("*").alias("size"))
    large_baskets_df = materialize(basket_sizes_df.filter(f"size > {block_size}"))
    if large_baskets_df.isEmpty():
        pairs_df = _count_pairs(entries_df.selectExpr("*", "1 AS blocks"))
    else:
        large_basket_entries_df = lookup(
            entries_df, large_baskets_df, ["basket"], "inner"
        )
        largest_first = [desc("size"), "basket"]
        deferred_df = materialize(
            top_n_per_group(
                large_basket_entries_df,
                ["item"],
                largest_first,
                min_support - 1,
                "size_rank",
            )
        )
        candidates_df = materialize(
            _count_pairs(
                _select_non_deferred_entries(
                    entries_df, large_baskets_df, deferred_df, block_size
                )
            )
        )
        pairs_df = _add_deferred_baskets(
            candidates_df, deferred_df, large_basket_entries_df, min_support
        )
    return pairs_df.filter(f"baskets >= {min_support}")


def _select_non_deferred_entries(
    entries_df: DataFrame,
    large_baskets_df: DataFrame,
    deferred_df: DataFrame,
    block_size: int,
) -> DataFrame:
    """Return the non-deferred entries, with the number of ``blocks`` their basket needs."""
    block_counts_df = large_baskets_df.join(
        deferred_df.groupBy("basket").count(), "basket", "left"
    ).selectExpr(
        "basket", f"int(ceil((size - coalesce(count, 0)) / {block_size})) AS blocks"
    )
    non_deferred_df = entries_df.join(deferred_df, ["basket", "item"], "left_anti")
    return lookup(non_deferred_df, block_counts_df, ["basket"]).fillna(1, ["blocks"])


def _count_pairs(entries_df: DataFrame) -> DataFrame:
    """Count pairs with a blocked self-join, so no single task processes a whole large basket."""
    left_df = entries_df.selectExpr(
        "basket",
        "explode(sequence(0, blocks - 1)) AS block",
        "item AS item_a",
        "value AS value_a",
    )
    right_df = entries_df.selectExpr(
        "basket",
        "pmod(hash(item), blocks) AS block",
        "item AS item_b",
        "value AS value_b",
    )
    return (
        left_df.join(right_df, ["basket", "block"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(
            count("*").alias("baskets"),
            expr(f"sum({_null_safe_add_sql('value_a', 'value_b')}) AS value"),
        )
    )


def _add_deferred_baskets(
    candidates_df: DataFrame,
    deferred_df: DataFrame,
    entries_df: DataFrame,
    min_support: int,
) -> DataFrame:
    """Update each candidate pair's totals with the deferred baskets that contain both items."""
    deferred_by_item_df = deferred_df.groupBy("item").agg(
        expr("collect_list(struct(basket, value)) AS aside")
    )
    with_deferred_df = lookup_all(
        candidates_df,
        [
            (
                deferred_by_item_df.toDF(f"item_{side}", f"aside_{side}"),
                [f"item_{side}"],
            )
            for side in "ab"
        ],
    )
    probes_sql = """
        concat(
            transform(coalesce(aside_a, array()), own -> struct(own AS own, item_b AS other)),
            transform(
                filter(
                    coalesce(aside_b, array()),
                    own -> array_contains(aside_a.basket, own.basket) IS NOT TRUE
                ),
                own -> struct(own AS own, item_a AS other)
            )
        )
    """
    probes_df = (
        with_deferred_df.selectExpr(*candidates_df.columns, f"{probes_sql} AS probes")
        .filter(f"baskets + size(probes) >= {min_support}")
        .selectExpr(*candidates_df.columns, "inline_outer(probes)")
        .selectExpr(
            *candidates_df.columns,
            "own.basket",
            "own.value AS own_value",
            "other AS item",
        )
    )
    membership_df = entries_df.selectExpr(
        "basket", "item", "value AS other_value", "true AS found"
    )
    matched_value_sql = (
        f"sum({_null_safe_add_sql('own_value', 'other_value')}) FILTER (WHERE found)"
    )
    return (
        lookup(probes_df, membership_df, ["basket", "item"])
        .groupBy("item_a", "item_b")
        .agg(
            expr("max(baskets) + count(found) AS baskets"),
            expr(f"{_null_safe_add_sql('max(value)', matched_value_sql)} AS value"),
        )
    )


def _null_safe_add_sql(left: str, right: str) -> str:
    """Build SQL that adds two expressions and ignores nulls, like the ``sum`` aggregate."""
    return f"coalesce({left} + {right}, {left}, {right})"
