"""Customer segmentation by recency, frequency and monetary value (RFM).

Uses k-means initialized from equal-sized spend quantiles. This is the baseline segmentation a
marketing team would otherwise use; each iteration can only improve on it, and the result does not
depend on a random seed or on partitioning. MLlib's ``KMeans`` estimator does not accept initial
centroids, so the iterations are implemented as aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit

from tillhouse.functions.measures import sum_money, order_count
from tillhouse.operators.ranking import number_rows
from tillhouse.runtime import materialize
from tillhouse.schemas import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star

Point = Sequence[float]

FEATURES = ("recency_days", "order_count", "total_sales")
SCALED_FEATURES = tuple(f"scaled_{feature}" for feature in FEATURES)
CLUSTER_MODEL = Table(
    "models",
    "customer_clusters",
    {
        "means": "array<double>",
        "deviations": "array<double>",
        "centers": "array<array<double>>",
    },
)

# Squared distances below this are floating-point error from averaging identical points.
_SQUARED_DISTANCE_TOLERANCE = 1e-20


@dataclass(frozen=True)
class ClusterModel:
    """Scaling parameters for the log-transformed features, and cluster centers in scaled units."""

    means: Point
    deviations: Point
    centers: Sequence[Point] = ()

    @classmethod
    def load(cls, warehouse: Warehouse) -> ClusterModel:
        return cls(*warehouse.read(CLUSTER_MODEL).first())

    def store(self, warehouse: Warehouse) -> None:
        model_cols = {
            name: lit(list(getattr(self, name))) for name in CLUSTER_MODEL.columns
        }
        warehouse.replace(
            CLUSTER_MODEL, warehouse.spark.range(0, 1, 1, 1).withColumns(model_cols)
        )

    def scale(self, customers: DataFrame) -> DataFrame:
        """Add the standardized feature columns. Zero-variance features are set to 0."""
        scaled_cols = {
            name: (_log_transform(feature) - mean) / stddev if stddev else lit(0.0)
            for name, feature, mean, stddev in zip(
                SCALED_FEATURES, FEATURES, self.means, self.deviations
            )
        }
        return customers.withColumns(scaled_cols)

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add ``cluster_no``, the 1-based index of the nearest center."""
        return (
            self.scale(customers)
            .withColumn("cluster_no", _assign_nearest_center(self.centers))
            .drop(*SCALED_FEATURES)
        )


def customer_features(star: Star) -> DataFrame:
    """Compute days since last purchase, order count and total sales for each customer."""
    customers = materialize(
        star.lines("full_date")
        .groupBy("customer_key")
        .agg(
            F.max("full_date").alias("last_purchase"),
            order_count(),
            sum_money("coalesce(sales, 0)", "total_sales"),
        )
    )
    last_trading_day = customers.selectExpr("max(last_purchase)").scalar()
    recency = datediff(last_trading_day, "last_purchase")
    return customers.withColumn("recency_days", recency).select(
        "customer_key", *FEATURES
    )


def fit_clusters(
    customers: DataFrame,
    k: int = 5,
    min_stable_ratio: float = 0.98,
    max_steps: int | None = None,
) -> ClusterModel:
    """Fit ``k`` centers, iterating until ``min_stable_ratio`` of customers keep their cluster.

    Iterations are unlimited by default. Raises ``RuntimeError`` if ``max_steps`` is set and is
    reached without convergence.
    """
    scaler, num_customers = _fit_scaling(customers)
    if not num_customers:
        return scaler
    ranked_df = number_rows(customers, ["total_sales", "customer_key"], "spend_rank")
    points = scaler.scale(ranked_df).select("spend_rank", *SCALED_FEATURES).persist()
    try:
        initial_cluster = _assign_quantile_groups(num_customers, k)
        centers = _reseed_empty_clusters(
            points, _compute_centroids(points, initial_cluster, initial_cluster)[0], k
        )
        means, _ = _compute_centroids(
            points, _assign_nearest_center(centers), initial_cluster
        )
        for _ in islice(count(), max_steps):
            next_centers = _reseed_empty_clusters(points, means, k)
            next_means, num_stable = _compute_centroids(
                points,
                _assign_nearest_center(next_centers),
                _assign_nearest_center(centers),
            )
            if num_stable >= min_stable_ratio * num_customers and len(centers) == len(
                means
            ) == len(next_centers):
                break
            centers, means = next_centers, next_means
        else:
            raise RuntimeError(
                f"The customer clusters had not settled after {max_steps} steps"
            )
    finally:
        points.unpersist()
    return ClusterModel(scaler.means, scaler.deviations, centers)


def _log_transform(feature: str) -> Column:
    return expr(f"log1p(greatest(double({feature}), 0))")


def _fit_scaling(customers: DataFrame) -> tuple[ClusterModel, int]:
    log_features_df = customers.select(
        *(_log_transform(feature).alias(feature) for feature in FEATURES)
    )
    means_sql = ", ".join(f"coalesce(avg({f}), 0)" for f in FEATURES)
    stddevs_sql = ", ".join(
        f"if(min({f}) < max({f}), stddev_pop({f}), 0)" for f in FEATURES
    )
    stats_df = log_features_df.selectExpr(
        f"array({means_sql})", f"array({stddevs_sql})", "count(*)"
    )
    *scaling_params, num_customers = stats_df.first()
    return ClusterModel(*scaling_params), num_customers


def _assign_quantile_groups(num_customers: int, k: int) -> Column:
    """Assign buckets 1 to ``k`` by ``spend_rank``, spreading the remainder over the first ones."""
    bucket_size, remainder = divmod(num_customers, k)
    upper_bounds = (
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, k)
    )
    return expr(
        " + ".join(["1", *(f"int(spend_rank > {bound})" for bound in upper_bounds)])
    )


def _squared_distances_sql(centers: Sequence[Point]) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(SCALED_FEATURES, center)
        )
        for center in centers
    )
    return f"array({', '.join(distance_exprs)})"


def _assign_nearest_center(centers: Sequence[Point]) -> Column:
    if not centers:
        return lit(1)
    distances_sql = _squared_distances_sql(centers)
    return expr(f"int(array_position({distances_sql}, array_min({distances_sql})))")


def _compute_centroids(
    points: DataFrame, cluster: Column, prev_cluster: Column
) -> tuple[list[Point], int]:
    """Return the centroids of non-empty clusters and the number of points not reassigned."""
    means_sql = ", ".join(f"avg({feature})" for feature in SCALED_FEATURES)
    cluster_rows = (
        points.withColumns({"cluster_no": cluster, "previous_no": prev_cluster})
        .groupBy("cluster_no")
        .agg(
            expr(f"array({means_sql}) AS mean"),
            expr("count_if(cluster_no = previous_no) AS same"),
        )
        .collect()
    )
    return [row.mean for row in sorted(cluster_rows)], sum(
        row.same for row in cluster_rows
    )


def _reseed_empty_clusters(
    points: DataFrame, centers: Sequence[Point], k: int
) -> list[Point]:
    """Reseed empty clusters with the points farthest from the remaining centers."""
    centers = list(centers)
    while len(centers) < k:
        candidate_sql = f"struct(array_min({_squared_distances_sql(centers)}), array({', '.join(SCALED_FEATURES)}))"
        squared_distance, point = points.selectExpr(f"max({candidate_sql})").first()[0]
        if squared_distance < _SQUARED_DISTANCE_TOLERANCE:
            break
        centers.append(point)
    return centers
