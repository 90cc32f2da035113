"""Entry points that run the models with default parameters on a directory of tables.

Model artifacts are saved to the warehouse at ``root``, which defaults to a new temporary one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import clusters, forecast, losses, margins
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star


def customer_value_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit and save a five-cluster model, and return each customer's features and cluster."""
    features_df = clusters.customer_features(Star.in_folder(spark, data_dir))
    model = clusters.fit_clusters(features_df)
    model.store(Warehouse(spark, root))
    return model.assign(features_df)


def discount_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression of margin on discount and the break-even discount per sub-category."""
    return margins.fit_discount_margins(Star.in_folder(spark, data_dir))


def loss_line_classifier(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = date(2016, 1, 1),
) -> DataFrame:
    """Train on order lines before ``cutoff`` and predict loss probabilities from that date on."""
    return losses.train_and_score(
        Warehouse(spark, root), Star.in_folder(spark, data_dir), cutoff
    )


def monthly_sales_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None, year: int = 2016
) -> DataFrame:
    """Return forecast and actual monthly sales per category for ``year``."""
    return forecast.publish_forecast(
        Warehouse(spark, root), Star.in_folder(spark, data_dir), year
    )
