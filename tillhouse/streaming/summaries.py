"""Streaming aggregations that use no watermark, so late-arriving rows are never dropped.

Without a watermark, state must be retained indefinitely. State that grows with the data is stored
in warehouse tables, which are committed together with the aggregates, rather than in the
executors' state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import (
    line_count,
    profit_margin,
    total_profit,
    total_sales,
)
from tillhouse.functions.text import is_blank
from tillhouse.operators.joins import prefilter
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.sets import union_all, anti_join_null_safe
from tillhouse.runtime import materialize
from tillhouse.schemas import FIELDS, MONEY_TOTAL, Table, get_field_types
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star
from tillhouse.streaming.sink import start_stream

DAILY_LOADS = Table(
    "audit",
    "daily_loads",
    {
        "load_date": "date",
        "row_count": "bigint",
        "last_load": "timestamp_ntz",
        "missing_id_rows": "bigint",
        "incomplete_rows": "bigint",
        "incomplete_share": "double",
    },
    key=("load_date",),
)

CANONICAL_NAMES = Table(
    "silver",
    "canonical_names",
    {
        "product_id": "string",
        "canonical_product_name": "string",
        "named_on": "date",
        "source_row_id": "bigint",
        "line_count": "bigint",
        "name_count": "bigint",
    },
    key=("product_id",),
)
NAMES_SEEN = Table(
    "state",
    "names_seen",
    get_field_types("product_id", "product_name"),
    sought=("product_id",),
)

_KPI_GROUP = {"year_number": "int", "month_number": "int", "category": "string"}
_KPI_SUMS = {
    "line_count": "bigint",
    "order_count": "bigint",
    "total_sales": MONEY_TOTAL,
    "total_profit": MONEY_TOTAL,
}
CATEGORY_KPIS = Table(
    "gold",
    "monthly_category_kpis",
    {**_KPI_GROUP, **_KPI_SUMS, "profit_margin": "double"},
)
ORDERS_SEEN = Table(
    "state", "orders_seen", {**_KPI_GROUP, "order_id": "string"}, sought=("order_id",)
)


def start_load_monitor_stream(
    bronze_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track the volume and completeness of raw rows by load date. State holds one row per day."""
    daily_metrics_df = (
        bronze_df.groupBy(window("load_timestamp", "1 day"))
        .agg(
            count("*").alias("row_count"),
            F.max("load_timestamp").alias("last_load"),
            count_if(is_blank("row_id")).alias("missing_id_rows"),
            count_if(is_blank(*FIELDS)).alias("incomplete_rows"),
        )
        .selectExpr(
            "*",
            "date(window.start) AS load_date",
            "incomplete_rows / row_count AS incomplete_share",
            "'updated' AS merge_action",
        )
    )
    return start_stream(
        daily_metrics_df,
        warehouse,
        "load_monitor",
        _update_daily_loads,
        trigger_interval,
    )


def start_canonical_names_stream(
    lines: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each product's canonical name, upserting the affected products per micro-batch."""
    return start_stream(
        lines, warehouse, "canonical_names", _update_canonical_names, trigger_interval
    )


def start_monthly_kpi_stream(
    fact_df: DataFrame,
    dimensions: Star,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update KPIs by month and category as fact rows arrive."""

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        _update_kpis(batch_warehouse, dimensions.describe(batch_df, *_KPI_GROUP))

    return start_stream(
        fact_df, warehouse, "category_kpis", process_batch, trigger_interval
    )


def _update_daily_loads(warehouse: Warehouse, days: DataFrame) -> None:
    warehouse.merge(DAILY_LOADS, days)


def _update_canonical_names(warehouse: Warehouse, lines: DataFrame) -> None:
    lines = lines.filter("product_id IS NOT NULL")
    new_names_df = _register_new_keys(
        warehouse, NAMES_SEEN, lines.filter("product_name IS NOT NULL")
    )
    combined_df = union_all(
        [
            prefilter(warehouse.read(CANONICAL_NAMES), lines, ["product_id"]),
            new_names_df.selectExpr("product_id", "1L AS name_count"),
            lines.selectExpr(
                "product_id",
                "product_name AS canonical_product_name",
                "order_date AS named_on",
                "row_id AS source_row_id",
                "1L AS line_count",
                "true AS in_batch",
            ),
        ]
    )
    products_df = latest_per_key(
        combined_df,
        ["product_id"],
        ["named_on", "source_row_id"],
        F.sum("line_count").alias("lines"),
        expr("coalesce(sum(name_count), 0) AS names"),
        bool_or("in_batch").alias("changed"),
    )
    totals = {"line_count": col("lines"), "name_count": col("names")}
    updates_df = products_df.filter("changed").withColumns(
        {**totals, "merge_action": lit("updated")}
    )
    warehouse.merge(CANONICAL_NAMES, updates_df)


def _update_kpis(warehouse: Warehouse, lines: DataFrame) -> None:
    orders_df = materialize(
        lines.groupBy(*ORDERS_SEEN.columns).agg(
            line_count(), total_sales(), total_profit()
        )
    )
    new_orders_df = _register_new_keys(
        warehouse, ORDERS_SEEN, orders_df, among=_build_month_filter(orders_df)
    )
    combined_df = union_all(
        [
            warehouse.read(CATEGORY_KPIS),
            new_orders_df.selectExpr("*", "1L AS order_count"),
            orders_df,
        ]
    )
    sum_exprs = (F.sum(name).alias(name) for name in _KPI_SUMS)
    totals_df = combined_df.groupBy(*_KPI_GROUP).agg(*sum_exprs)
    warehouse.replace(
        CATEGORY_KPIS, totals_df.withColumn("profit_margin", profit_margin())
    )


def _build_month_filter(df: DataFrame) -> str:
    """Build a SQL predicate matching the months in ``df``, so scans can skip all other months."""
    months_by_year = (
        df.groupBy("year_number").agg(collect_set("month_number")).collect()
    )
    conditions = (
        f"(year_number = {year} AND month_number IN ({', '.join(map(str, months))}))"
        for year, months in months_by_year
    )
    return " OR ".join(conditions) or "false"


def _register_new_keys(
    warehouse: Warehouse, state_table: Table, df: DataFrame, among: str = "true"
) -> DataFrame:
    """Append and return the distinct keys in ``df`` that are not yet in ``state_table``.

    ``among`` is an optional SQL predicate that limits which stored keys are compared. Keys are
    written in sorted order so that the predicate can skip entire files.
    """
    key_columns = list(state_table.columns)
    existing_keys_df = prefilter(
        warehouse.read(state_table).filter(among), df, state_table.sought
    )
    new_keys_df = anti_join_null_safe(
        df.select(*key_columns).distinct(), existing_keys_df, key_columns
    )
    return warehouse.append(state_table, new_keys_df.orderBy(*key_columns))
