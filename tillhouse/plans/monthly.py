"""Monthly KPIs without a rebuild: computed from bronze, or restated for late-arriving lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from tillhouse.analytics.kpis import sales_kpis
from tillhouse.functions.dates import calendar_month
from tillhouse.functions.measures import order_count, total_profit, total_sales
from tillhouse.layers.silver import cast_fields
from tillhouse.operators.latest import latest_per_key
from tillhouse.rules import LOADED, filter_loadable_lines, with_load_outcome
from tillhouse.runtime import materialize
from tillhouse.schemas import MEASURE_FIELDS, MONEY_TOTAL, Table
from tillhouse.sources.warehouse import DELETED, Warehouse
from tillhouse.star import Star

MONTH_COLUMNS = ("year_number", "month_number")
KPI_COLUMNS = {
    "order_count": "bigint",
    "total_sales": MONEY_TOTAL,
    "total_profit": MONEY_TOTAL,
}

MONTHLY_FIGURES = Table(
    "gold",
    "monthly_figures",
    {**dict.fromkeys(MONTH_COLUMNS, "int"), **KPI_COLUMNS},
    key=MONTH_COLUMNS,
)
LAST_RESTATEMENT = Table(
    "audit",
    "last_restatement",
    {
        **dict.fromkeys(MONTH_COLUMNS, "int"),
        **{
            f"{prefix}_{name}": KPI_COLUMNS[name]
            for name in KPI_COLUMNS
            for prefix in ("old", "new")
        },
    },
)


def kpis_from_history(bronze_df: DataFrame) -> DataFrame:
    """Compute the same monthly KPIs as a full build, without writing any layer.

    Rows are cast and validated first, so only a few typed columns are shuffled, not the raw text.
    """
    validated_df = (
        with_load_outcome(
            cast_fields(bronze_df.selectExpr("*", "row_id AS source_row_id"))
        )
        .filter("row_id IS NOT NULL")
        .selectExpr(
            "source_row_id",
            "row_id",
            "bronze_id",
            f"outcome = '{LOADED}' AS loadable",
            "order_id",
            "order_date",
            *MEASURE_FIELDS,
        )
    )
    latest_df = latest_per_key(validated_df, ["source_row_id"], ["bronze_id"]).filter(
        "loadable"
    )
    fact_df = latest_per_key(
        latest_df.drop("source_row_id", "loadable"), ["row_id"], ["bronze_id"]
    )
    return sales_kpis(fact_df.withColumns(calendar_month("order_date")), *MONTH_COLUMNS)


def store_monthly_figures(warehouse: Warehouse, star: Star) -> None:
    """Compute and store the KPIs for every month in the star schema."""
    warehouse.replace(
        MONTHLY_FIGURES,
        _aggregate_monthly_kpis(
            _with_month_columns(star.lines("full_date"), "full_date")
        ),
    )


def restate_months(warehouse: Warehouse, star: Star, lines: DataFrame) -> DataFrame:
    """Update the stored KPIs for the months affected by ``lines``; return old and new values.

    A line replaces the fact row with the same ID, or removes it if the line is not loadable.
    Distinct order counts are not additive, so affected months are recomputed in full. The old
    values come from the star schema, so a retry reports the same ones.
    """
    incoming_df = _with_month_columns(filter_loadable_lines(lines), "order_date")
    removed_df = _with_month_columns(star.lines("full_date"), "full_date").join(
        lines, "row_id", "left_semi"
    )
    affected_months_df = materialize(
        incoming_df.unionByName(removed_df).select(*MONTH_COLUMNS).distinct()
    )

    month_starts_df = affected_months_df.selectExpr(
        "make_date(year_number, month_number, 1)"
    )
    in_affected_month = trunc("full_date", "month").isin(month_starts_df)
    existing_df = _with_month_columns(star.lines_on(in_affected_month), "full_date")
    updated_df = existing_df.join(lines, "row_id", "left_anti").unionByName(incoming_df)

    with warehouse.update():
        comparison_df = (
            affected_months_df.join(
                _prefix_kpi_columns(_aggregate_monthly_kpis(existing_df), "old"),
                list(MONTH_COLUMNS),
                "left",
            )
            .join(
                _prefix_kpi_columns(_aggregate_monthly_kpis(updated_df), "new"),
                list(MONTH_COLUMNS),
                "left",
            )
            .fillna(0, ["old_order_count", "new_order_count"])
        )
        restated_df = warehouse.replace(LAST_RESTATEMENT, comparison_df)
        action = f"if(new_order_count = 0, '{DELETED}', 'restated') AS merge_action"
        kpi_exprs = [f"new_{name} AS {name}" for name in KPI_COLUMNS]
        warehouse.merge(
            MONTHLY_FIGURES, restated_df.selectExpr(*MONTH_COLUMNS, *kpi_exprs, action)
        )
    return restated_df


def _with_month_columns(lines: DataFrame, date_column: str) -> DataFrame:
    dated_df = lines.withColumns(calendar_month(date_column))
    return dated_df.select(*MONTH_COLUMNS, "row_id", "order_id", "sales", "profit")


def _aggregate_monthly_kpis(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*MONTH_COLUMNS).agg(
        order_count(), total_sales(), total_profit()
    )


def _prefix_kpi_columns(kpis_df: DataFrame, prefix: str) -> DataFrame:
    return kpis_df.withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in KPI_COLUMNS}
    )
