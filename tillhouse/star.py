"""A single interface to the star schema for reports and data quality checks."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, grouping, when

from tillhouse.operators.joins import lookup, lookup_with_partial_broadcast
from tillhouse.runtime import materialize, run_concurrently
from tillhouse.schemas import DIM_DATE, DIMENSION_TABLES, FACT_SALES, Table
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

# Fact table aggregates computed per key. All measures are additive, and Spark prunes
# those that a report does not use.
SUBTOTALS = (
    "count(*) AS lines",
    "sum(sales) AS sales",
    "count(sales) AS lines_with_sales",
    "sum(profit) AS profit",
    "sum(discount) AS discount_sum",
    "count(discount) AS lines_with_discount",
)
# Distinct order counts are non-additive and expensive, so compute them only where reports need them.
EXTRA_SUBTOTALS = {"customer_key": ("count(DISTINCT order_id) AS order_count",)}


class Star:
    """The order-line fact table and its five dimensions.

    Foreign keys are not enforced. A report includes a fact row only if its keys exist in the
    dimensions that the report uses.
    """

    def __init__(self, read_fn: Callable[[Table], DataFrame]):
        self._read = cache(read_fn)
        self._stored_subtotals: dict[str, DataFrame] = {}
        self._fact_between: Callable[[date, date], DataFrame] = (
            lambda start, end: self.fact
        )

    @classmethod
    def of(cls, tables: Mapping[Table, DataFrame]) -> Star:
        """Create a star schema from DataFrames. Tables that no report uses may be omitted."""
        return cls(tables.__getitem__)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Star:
        """Create a star schema from the tables stored in ``data_dir`` as ``NAME.parquet``."""
        return cls(lambda table: read_table(spark, data_dir, table))

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> Star:
        """Create a star schema from a snapshot of the warehouse, isolated from later updates."""
        snapshot = warehouse.snapshot()
        star = cls(snapshot.read)
        # Rows that were undated when the fact table was partitioned may now have a matching date.
        include_undated = snapshot.written_since_months(DIM_DATE, FACT_SALES)
        star._fact_between = partial(
            snapshot.read_months, FACT_SALES, undated=include_undated
        )
        return star

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    @property
    def fact(self) -> DataFrame:
        return self[FACT_SALES]

    def subtotals(self, key: str) -> DataFrame:
        """Return the :data:`SUBTOTALS` of all fact rows, grouped by the ``key`` column."""
        if key in self._stored_subtotals:
            return self._stored_subtotals[key]
        return self.fact.groupBy(key).agg(
            *map(expr, SUBTOTALS + EXTRA_SUBTOTALS.get(key, ()))
        )

    def with_stored_subtotals(self, *key_groups: Sequence[str]) -> Star:
        """Return a copy with subtotals materialized for the given keys, for reuse across reports.

        The keys in each of the ``key_groups`` share one scan of the fact table.
        """
        jobs = [partial(self._store_subtotals, keys) for keys in key_groups]
        star = copy(self)
        star._stored_subtotals = dict(
            ChainMap(*run_concurrently(self.fact.sparkSession, *jobs))
        )
        return star

    def _store_subtotals(self, keys: Sequence[str]) -> dict[str, DataFrame]:
        if len(keys) == 1:
            return {keys[0]: materialize(self.subtotals(*keys))}
        grouped_by = coalesce(*(when(grouping(key) == 0, key) for key in keys))
        grouped = self.fact.groupingSets([[key] for key in keys], *keys)
        totals = materialize(
            grouped.agg(grouped_by.alias("grouped_by"), *map(expr, SUBTOTALS))
        )
        measures = totals.columns[len(keys) + 1 :]
        return {
            key: totals.filter(col("grouped_by") == key).select(key, *measures)
            for key in keys
        }

    def by(self, dimension: Table) -> DataFrame:
        """Return the :data:`SUBTOTALS` and attributes of each dimension member that has fact rows.

        Aggregating before the join leaves one row per member, which avoids join skew.
        """
        return self.subtotals(*dimension.key).join(self[dimension], list(dimension.key))

    def lines(self, *attributes: str, how: str = "inner") -> DataFrame:
        """Return fact rows with dimension attributes; ``how='left'`` keeps unmatched keys."""
        return self.describe(self.fact, *attributes, how=how)

    def describe(
        self, df: DataFrame, *attributes: str, how: str = "inner"
    ) -> DataFrame:
        """Join the named dimension attributes to any DataFrame with the fact's foreign keys."""
        lookups = []
        unknown = set(attributes)
        for dimension in DIMENSION_TABLES:
            if columns := [name for name in attributes if name in dimension.columns]:
                lookups.append(
                    (self[dimension].select(*dimension.key, *columns), dimension.key)
                )
                unknown.difference_update(columns)
        if unknown:
            raise ValueError(f"No dimension has the attributes {sorted(unknown)}")
        return lookup_with_partial_broadcast(df, lookups, how)

    def lines_on(self, date_filter: Column) -> DataFrame:
        """Return the fact rows whose date matches ``date_filter``, with their ``full_date``.

        The minimum and maximum matching date keys are collected first and pushed down to the fact
        table scan as literals, so files and row groups outside that range are skipped.
        """
        dates = self[DIM_DATE].filter(date_filter).select("date_key", "full_date")
        bound_exprs = (
            f"{agg}({name})" for name in dates.columns for agg in ("min", "max")
        )
        min_key, max_key, min_date, max_date = dates.selectExpr(*bound_exprs).first()
        fact = self._fact_between(min_date, max_date) if min_date else self.fact
        in_range = fact.filter(col("date_key").between(min_key, max_key))
        return lookup(in_range, dates, ["date_key"], "inner")
