"""Tests for the generic operators against brute-force Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, product
from random import Random

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from tests.builders import create_df, sort_rows, values
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    lookup,
    lookup_all,
    prefilter,
    filter_by_keys,
    salted_join,
)
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.periods import totals_by_period
from tillhouse.operators.ranking import (
    filter_above_average,
    number_rows,
    top_n,
    top_n_per_group,
)
from tillhouse.operators.rollups import crossed_rollup
from tillhouse.operators.sets import anti_join_null_safe


def total(amounts):
    """Sum with SQL semantics: ignore nulls and return None if no values remain."""
    non_null = [amount for amount in amounts if amount is not None]
    return sum(non_null) if non_null else None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_at_scale_matches_plain_join(spark_at_scale, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 50 END AS key"
    df = spark_at_scale.range(0, 900, 1, 6).selectExpr("id", key_expr)
    lookup_df = create_df(
        spark_at_scale, "key bigint, label int", [(k, k) for k in [None, *range(30)]]
    )
    assert values(lookup(df, lookup_df, ["key"], how)) == values(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_at_scale_handles_mismatched_key_types_and_special_column_names(
    spark_at_scale, how
):
    df = spark_at_scale.range(0, 900, 1, 6).selectExpr(
        "id AS `Row ID`",
        "if(id % 2 = 0, 7, id % 50) AS `the key`",
        "1 AS _salt",
        "2 AS `a.b`",
    )
    lookup_df = spark_at_scale.range(30).selectExpr(
        "int(id) AS `the key`", "id AS _bucket"
    )
    joined_df = lookup(df, lookup_df, ["the key"], how)
    expected_df = df.join(lookup_df, "the key", how)
    assert joined_df.columns == expected_df.columns
    assert sorted(joined_df.collect()) == sorted(expected_df.collect())


def test_lookup_all_salts_hot_keys_per_table(spark_at_scale):
    df = spark_at_scale.range(900).selectExpr(
        "id", "least(id, 3) AS a", "greatest(id, 800) AS b"
    )
    lookup_a_df = spark_at_scale.range(4).selectExpr("id AS a", "-id AS x")
    lookup_b_df = spark_at_scale.range(850).selectExpr("int(id) AS b", "-id AS y")
    joined_df = lookup_all(df, [(lookup_a_df, ["a"]), (lookup_b_df, ["b"])], "inner")
    assert values(joined_df) == values(df.join(lookup_a_df, "a").join(lookup_b_df, "b"))


@pytest.mark.parametrize(
    ("hot_key", "row_id", "input_tasks"),
    [("7", "0", 32), ("NULL", "0", 32), ("7", "id", 1)],
)
def test_salting_spreads_skewed_key_across_partitions(
    spark, hot_key, row_id, input_tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(0, 32_000, 1, input_tasks).selectExpr(
        f"{row_id} AS row_id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    joined_df = salted_join(df, session.range(32_000).toDF("key"), ["key"], "left")
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 32_000 / 4


def test_key_filters_do_not_duplicate_rows(spark):
    df = create_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    keys_df = create_df(spark, "key int", [(1,), (1,), (3,), (None,)])
    assert values(filter_by_keys(df, keys_df, ["key"]), "key") == [1, 1]
    assert values(prefilter(df, keys_df, ["key"]), "key") == [1, 1]
    assert values(anti_join_null_safe(df, keys_df, ["key"]), "key") == [2]


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, None),
        ("b", None, 5, "x"),
        ("b", None, 6, "y"),
    ]
    rows += [
        ("c", None, 9, "undated"),
        ("c", 0, None, "dated"),
        (None, None, None, "alone"),
    ]
    latest_df = latest_per_key(
        create_df(spark, "key string, day int, tie int, value string", rows),
        ["key"],
        ["day", "tie"],
    )
    assert dict(values(latest_df, "key", "value")) == {
        None: "alone",
        "a": None,
        "b": "y",
        "c": "dated",
    }


@pytest.mark.parametrize(("n", "expected"), [(-1, []), (0, []), (2, [(1, 2), (2, 1)])])
def test_top_n(spark, n, expected):
    assert values(top_n(spark.range(3), [desc("id")], n, "rank")) == expected


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_group_for_small_and_large_n(spark, n):
    df = spark.range(2200).selectExpr("if(id < 2000, NULL, id % 2) AS team", "id")
    teams = {None: range(2000), 0: range(2000, 2200, 2), 1: range(2001, 2200, 2)}
    expected = [
        (team, member, rank)
        for team, members in teams.items()
        for rank, member in enumerate(members[::-1][:n], start=1)
    ]
    assert values(top_n_per_group(df, ["team"], [desc("id")], n, "rank")) == sort_rows(
        expected
    )


def test_row_numbers_and_running_sums_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(key, None if key % 7 == 0 else key % 11 - 5) for key in range(500)]
    shuffled_df = create_df(
        session, "key int, amount int", Random(1).sample(rows, len(rows))
    )
    numbered_df = number_rows(
        shuffled_df, ["key"], "position", running={"so_far": "amount"}
    )
    running_sums = accumulate(amount or 0 for _, amount in rows)
    assert values(numbered_df) == [
        (*row, row[0] + 1, running_sum) for row, running_sum in zip(rows, running_sums)
    ]


def test_running_sums_of_large_decimals_preserve_precision(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    amount = Decimal("-99999999999999.9999")
    df = create_df(
        session, "key int, amount decimal(18,4)", [(key, amount) for key in range(50)]
    )
    numbered_df = number_rows(df, ["key"], "position", running={"so_far": "amount"})
    assert values(numbered_df, "position", "so_far") == [
        (n, n * amount) for n in range(1, 51)
    ]


def test_filter_above_average_excludes_values_equal_to_mean(spark):
    df = create_df(
        spark, "value decimal(18,4)", [("0.0001",), ("0.0002",), ("0.0003",), (None,)]
    )
    result = filter_above_average(df, "value", mean="mean")
    assert values(result, "string(value)", "mean") == [
        ("0.0003", pytest.approx(0.0002))
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = Random(2).sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:399]
    isolated = nodes[399]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (isolated, isolated),
    ]
    roots_df = connected_components(
        create_df(spark, "a int, b int", edges * 2), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert values(roots_df) == sorted(expected)


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 100), (3, 4), (1, 4), (5, 2)]
)
def test_frequent_pairs_for_small_and_oversized_baskets(spark, min_baskets, block_size):
    rng = Random(3)
    baskets = [
        {item: rng.choice([None, None, 1, -4]) for item in rng.sample(range(25), size)}
        for size in [1, 2, 2, 3, 4] * 8 + [5, 9, 9, 14, 20, 25]
    ]
    pair_values = defaultdict(list)
    for basket in baskets:
        for a, b in combinations(sorted(basket), 2):
            pair_values[a, b].append(total([basket[a], basket[b]]))
    expected = [
        (*pair, len(v), total(v))
        for pair, v in pair_values.items()
        if len(v) >= min_baskets
    ]

    rows = [
        (basket_id, *entry)
        for basket_id, basket in enumerate(baskets)
        for entry in basket.items()
    ]
    items_df = create_df(spark, "basket int, item int, value int", rows)
    assert values(frequent_pairs(items_df, min_baskets, block_size)) == sort_rows(
        expected
    )


def test_frequent_pairs_avoids_pair_explosion_on_huge_baskets(spark):
    huge_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    small_basket_df = create_df(spark, "basket bigint, item bigint", [(2, 5), (2, 6)])
    items_df = huge_baskets_df.union(small_basket_df).withColumn("value", lit(1))
    assert values(frequent_pairs(items_df, 3)) == [(5, 6, 3, 6)]


@pytest.mark.parametrize("longest_period", [None, 40])
def test_totals_of_overlapping_periods(spark, longest_period):
    rng = Random(4)
    days = [date(1969, 11, 15) + timedelta(offset) for offset in range(90)]
    events = [
        (rng.choice(days), rng.choice([None, *range(25)]), rng.choice([None, 1, 5]))
        for _ in range(200)
    ]
    periods = [(day, day + timedelta(rng.randrange(-3, 40))) for day in days]
    periods += [(None, days[5]), (days[5], None), (date(2030, 1, 1), date(2030, 1, 2))]

    def expected_totals(start, end):
        period_events = [
            event for event in events if start and end and start <= event[0] <= end
        ]
        buyers = {buyer for _, buyer, _ in period_events} - {None}
        return start, end, total(amount for *_, amount in period_events), len(buyers)

    totals_df = totals_by_period(
        create_df(spark, "day date, buyer int, amount int", events),
        "day",
        create_df(spark, "first_day date, last_day date", periods),
        sums={"spent": "amount"},
        distinct={"buyers": "buyer"},
        longest_period=longest_period,
    )
    assert values(totals_df) == sort_rows(
        expected_totals(*period) for period in periods
    )


def test_crossed_rollup_counts_each_entity_once_per_group(spark):
    rng = Random(5)
    rows = [(rng.randrange(12), *rng.choices([None, 1, 2], k=4)) for _ in range(150)]
    groups = defaultdict(Counter)
    for (order, a, b, c, d), x, y, z in product(rows, range(3), range(2), range(2)):
        group_keys = (
            a if x else None,
            b if x > 1 else None,
            c if y else None,
            d if z else None,
        )
        groups[(x, y, z, *group_keys)][order] += 1

    totals_df = crossed_rollup(
        create_df(spark, "order_no int, a int, b int, c int, d int", rows),
        {"x": ["a", "b"], "y": ["c"], "z": ["d"]},
        sums={"lines": "1"},
        entity="order_no",
        entity_count="orders",
    )
    expected = [
        (*group, orders.total(), len(orders)) for group, orders in groups.items()
    ]
    assert values(totals_df, *"xyzabcd", "lines", "orders") == sort_rows(expected)
