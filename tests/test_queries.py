"""Compare every job that has reference SQL against DuckDB on the same tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, get_reference_sql
from tillhouse.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
# These jobs are iterative or have partly unspecified output. Their module tests check invariants.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_kpis",
    "approx_sale_size_quantiles",
    "bronze_incremental_append",
    "checked_star_loads",
    "customer_value_clusters",
    "loss_line_classifier",
    "monthly_sales_forecast",
    "warehouse_compaction",
    "warehouse_stored_settings",
}

# Spark session and dataset fixture names for each test scenario.
SETTINGS = {
    "sample": ("spark", "sample_tables"),
    "odd_at_scale": ("spark_at_scale", "odd_tables"),
    "empty": ("spark", "empty_tables"),
}


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single small job leaves cores idle."""
    selected = [
        (item.callspec.params["setting"], item.callspec.params["name"])
        for item in request.session.items
        if getattr(item, "function", None) is test_matches_sql
    ]

    def compare(name, spark, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
        )

    def create_isolated_session(base_session):
        """Create a separate session for a job, since jobs register views under fixed names."""
        session = base_session.newSession()
        for key in ("autoBroadcastJoinThreshold", "files.maxPartitionBytes"):
            session.conf.set(
                f"spark.sql.{key}", base_session.conf.get(f"spark.sql.{key}")
            )
        return session

    pool = ThreadPoolExecutor(6)
    futures = {}
    for setting, name in selected:
        spark, data_dir = map(request.getfixturevalue, SETTINGS[setting])
        futures[setting, name] = pool.submit(
            compare, name, create_isolated_session(spark), data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("setting", SETTINGS)
def test_matches_sql(comparisons, setting, name):
    comparisons[setting, name].result()


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_jobs_without_sql_return_no_rows_for_empty_tables(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []


def test_every_job_has_reference_sql_or_is_explicitly_exempt():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == QUERIES_WITHOUT_SQL
