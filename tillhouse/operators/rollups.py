"""Subtotals with an exact distinct count for every combination of hierarchy levels.

Grouping sets with ``count(DISTINCT ...)`` shuffle a copy of every row for every combination. This
module instead flags one row per entity and group, which turns the distinct count into a sum.
Rows can then be pre-aggregated to the finest grain before the grouping sets expand them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def crossed_rollup(
    df: DataFrame,
    hierarchies: Mapping[str, Sequence[str]],
    sums: Mapping[str, str],
    entity: str,
    entity_count: str,
) -> DataFrame:
    """Roll up ``df`` over every combination of hierarchy levels.

    ``hierarchies`` maps the name of each level column, which holds the grouping depth, to columns
    ordered from coarse to fine. ``sums`` maps output names to the expressions to sum.
    ``entity_count`` names the distinct count of ``entity``, a column that must not contain nulls.
    """
    dimension_cols = [
        column for hierarchy in hierarchies.values() for column in hierarchy
    ]
    prefixes = (
        [hierarchy[:depth] for depth in range(len(hierarchy) + 1)]
        for hierarchy in hierarchies.values()
    )
    grouping_sets = [
        [column for prefix in combination for column in prefix]
        for combination in product(*prefixes)
    ]
    grouping_sets_by_id = {
        _grouping_id(group_cols, dimension_cols): group_cols
        for group_cols in grouping_sets
    }

    innermost_hierarchy = list(hierarchies.values())[-1]
    flagged_df = (
        df.groupBy(entity, *dimension_cols)
        .agg(*(expr(f"sum({value_sql}) AS {name}") for name, value_sql in sums.items()))
        .withColumns(
            {
                f"_mark_{set_id}": expr(
                    _first_in_group_sql(group_cols, entity, innermost_hierarchy)
                )
                for set_id, group_cols in grouping_sets_by_id.items()
            }
        )
    )
    measure_cols = [*sums, *(f"_mark_{set_id}" for set_id in grouping_sets_by_id)]
    finest_grain_df = flagged_df.groupBy(*dimension_cols).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )

    count_cases_sql = " ".join(
        f"WHEN {set_id} THEN sum(_mark_{set_id})" for set_id in grouping_sets_by_id
    )
    return finest_grain_df.groupingSets(grouping_sets, *dimension_cols).agg(
        *(
            expr(
                f"{' + '.join(f'1 - grouping({column})' for column in hierarchy)} AS {level_col}"
            )
            for level_col, hierarchy in hierarchies.items()
        ),
        *(F.sum(name).alias(name) for name in sums),
        expr(f"CASE grouping_id() {count_cases_sql} END AS {entity_count}"),
    )


def _first_in_group_sql(
    group_cols: Sequence[str], entity: str, innermost_hierarchy: Sequence[str]
) -> str:
    """Build SQL that returns 1 for an entity's first row in a group and 0 otherwise.

    A window partition holds one entity's distinct dimension combinations, so it is never larger
    than the result. Ordering by the whole innermost hierarchy lets all its levels share one sort.
    """
    order_by_sql = ", ".join(dict.fromkeys([*group_cols, *innermost_hierarchy]))
    window_sql = f"OVER (PARTITION BY {entity} ORDER BY {order_by_sql})"
    change_conditions = (
        f"{column} IS DISTINCT FROM lag({column}) {window_sql}"
        for column in (entity, *group_cols)
    )
    return f"int({' OR '.join(change_conditions)})"


def _grouping_id(group_cols: Sequence[str], dimension_cols: Sequence[str]) -> int:
    """Compute Spark's ``grouping_id``: one bit set per omitted column, most significant first."""
    return sum(
        1 << bit
        for bit, column in enumerate(reversed(dimension_cols))
        if column not in group_cols
    )
