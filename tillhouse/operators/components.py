"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter, and
the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize


def connected_components(
    edges_df: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    current_edges_df = materialize(
        edges_df.filter(f"{source_col} <> {target_col}")
        .selectExpr(
            f"greatest({source_col}, {target_col}) AS high",
            f"least({source_col}, {target_col}) AS low",
        )
        .distinct()
    )
    while not _has_converged(current_edges_df):
        current_edges_df = materialize(
            _small_star(materialize(_large_star(current_edges_df)))
        )
    return current_edges_df.selectExpr("high AS node", "low AS root")


def _find_min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(expr(f"high AS {node_col}")).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(edges_df, _find_min_neighbours(edges_df, "low"), ["low"])
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(
        edges_df, _find_min_neighbours(edges_df, "high"), ["high"], "inner"
    )
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether all components are stars: a node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, links_down)"
    )
    is_unconverged = expr("bool_or(links_down) AND count(*) > 1 AS unsettled")
    return (
        endpoints_df.groupBy("node").agg(is_unconverged).filter("unsettled").isEmpty()
    )
