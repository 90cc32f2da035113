"""Tests for the physical plan properties and scratch storage behavior required on large clusters."""

from __future__ import annotations

import re
from datetime import date
from threading import Barrier
from types import SimpleNamespace

import pytest

from tests.builders import create_df, values
from tillhouse.analytics.kpis import period_kpis
from tillhouse.catalog import QUERIES
from tillhouse.operators import sizes
from tillhouse.operators.joins import lookup, lookup_all, lookup_with_partial_broadcast
from tillhouse.runtime import (
    SCRATCH_DIR_CONFIG_KEY,
    materialize,
    run_concurrently,
    new_scratch_path,
    short_lived_steps,
)
from tillhouse.schemas import FACT_SALES
from tillhouse.sources.files import Folder
from tillhouse.star import Star

REPORTS_AND_CHECKS = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in ("tillhouse.analytics.queries", "tillhouse.quality.queries")
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", REPORTS_AND_CHECKS)
def test_plan_has_no_cross_joins_or_python_udfs(spark, odd_tables, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(QUERIES[name](spark, odd_tables))
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("top_customers_by_profit", "TakeOrderedAndProject"),
        ("top_products_per_category", "WindowGroupLimit"),
        ("top_products_by_profit", "EqualTo(category,Technology)"),
        ("heavy_discount_loss", "GreaterThanOrEqual(discount,0.50)"),
        ("weakest_sub_categories", "struct<product_key:bigint,profit:decimal(18,4)>"),
        (
            "segments_above_average_profit",
            "struct<customer_key:bigint,profit:decimal(18,4)>",
        ),
    ],
)
def test_limits_filters_and_projections_are_pushed_down(
    spark, odd_tables, plan_of, name, expected
):
    assert expected in plan_of(QUERIES[name](spark, odd_tables))


def test_period_filter_is_pushed_down_to_fact_scan(spark, odd_tables, plan_of):
    totals_df = period_kpis(
        Star.in_folder(spark, odd_tables), date(2016, 3, 1), date(2016, 3, 1)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_key", plan_of(totals_df)
    )


@pytest.mark.parametrize(
    "name", ["customer_profitability", "top_products_per_category"]
)
def test_dimensions_are_not_broadcast_unconditionally(
    spark_at_scale, odd_tables, plan_of, name
):
    assert "Broadcast" not in plan_of(QUERIES[name](spark_at_scale, odd_tables))


def test_small_aggregate_of_large_table_is_broadcast(spark, sample_tables, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    fact_df = Star.in_folder(session, sample_tables).fact
    joined_df = lookup(
        fact_df, fact_df.groupBy("ship_mode_key").count(), ["ship_mode_key"]
    )
    assert count_shuffles(plan_of(joined_df)) == 0


@pytest.mark.parametrize("how", ["left", "inner"])
def test_rows_with_hot_keys_skip_second_shuffle(spark, plan_of, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")
    skewed_key_expr = (
        "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE id % 20 END AS b"
    )
    df = materialize(
        session.range(9000).selectExpr("id", "id % 5000 AS a", skewed_key_expr)
    )
    dim_df = session.range(0, 4000, 1, 1).selectExpr("id", "md5(string(id))")
    dim_a_df, dim_b_df = (materialize(dim_df.toDF(key, f"{key}_name")) for key in "ab")
    joined_df = lookup_with_partial_broadcast(
        df, [(dim_a_df, ["a"]), (dim_b_df, ["b"])], how
    )
    assert values(joined_df) == values(
        df.join(dim_a_df, "a", how).join(dim_b_df, "b", how)
    )
    for join_type in ("LeftSemi", "LeftAnti"):
        assert f"BroadcastHashJoin {join_type}" in plan_of(joined_df)


def test_columns_used_only_for_salting_are_not_shuffled(spark_at_scale, plan_of):
    df = materialize(
        spark_at_scale.range(9).selectExpr("id AS a", "id AS b", "id AS unwanted")
    )
    lookups = [(spark_at_scale.range(9).toDF(key), [key]) for key in "ab"]
    plan = plan_of(lookup_all(df, lookups, "inner").select("a", "b"))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert shuffle_inputs and "unwanted" not in "".join(shuffle_inputs)


def test_join_partition_count_scales_with_input_size(spark_at_scale, monkeypatch):
    monkeypatch.setattr(sizes, "TASK_INPUT_BYTES", 1000)
    df = materialize(spark_at_scale.range(0, 5000, 1, 1))
    joined_df = lookup_with_partial_broadcast(df, [(spark_at_scale.range(9), ["id"])])
    assert joined_df.rdd.getNumPartitions() > 2 * sizes.get_shuffle_partitions(df)
    assert values(joined_df, "id") == list(range(5000))


def test_merged_table_is_read_without_shuffle(spark, warehouse, odd_tables, plan_of):
    warehouse.replace(FACT_SALES, Star.in_folder(spark, odd_tables).fact)
    source_df = create_df(spark, FACT_SALES, [(1,)])
    warehouse.merge(FACT_SALES, source_df.selectExpr("*", "'inserted' AS merge_action"))
    assert "Join" not in plan_of(warehouse.read(FACT_SALES))
    warehouse.merge(FACT_SALES, source_df.selectExpr("*", "'replaced' AS merge_action"))
    assert count_shuffles(plan_of(warehouse.read(FACT_SALES))) == 0


def test_cluster_requires_configured_scratch_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONFIG_KEY):
        new_scratch_path(mock_session, "step")
    mock_session.conf[SCRATCH_DIR_CONFIG_KEY] = "hdfs:///scratch/"
    assert new_scratch_path(mock_session, "step").startswith("hdfs:///scratch/step-")


def test_cleanup_removes_only_batch_scoped_intermediates(spark):
    retained_df = materialize(spark.range(1))
    with short_lived_steps():
        [temp_df] = run_concurrently(spark, lambda: materialize(spark.range(2)))
        assert temp_df.count() == 2
    assert retained_df.count() == 1
    assert Folder(spark, temp_df.inputFiles()[0].rpartition("/")[0]).names() == []


def test_concurrent_jobs_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=30)

    def run_job(name):
        spark.sparkContext.setLocalProperty("owner", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(spark, lambda: run_job("a"), lambda: run_job("b")) == [
        "a",
        "b",
    ]


def test_job_failure_is_raised_after_other_jobs_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
