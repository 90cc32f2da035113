"""Predict the probability that an order line makes a loss, using features known at order entry."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from tillhouse.functions.dates import date_literal
from tillhouse.operators.ranking import number_rows
from tillhouse.runtime import materialize
from tillhouse.schemas import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star

log = logging.getLogger(__name__)

LOSS_SCORES = Table(
    "models",
    "loss_scores",
    {"row_id": "bigint", "is_loss": "boolean", "loss_probability": "double"},
)
MODEL_NOTE = "models.loss_model"

CATEGORICAL = ("category", "sub_category", "region")
NUMERIC = {
    "discount_rate": "double(coalesce(discount, 0))",
    "discount_unknown": "double(discount IS NULL)",
    "given_away": "double((sales <= 0) IS TRUE)",
}
PREDICTORS = (*CATEGORICAL, *NUMERIC)

# Feature hashing keeps the model size fixed regardless of category and region cardinality.
FEATURE_SLOTS = 2**13


def labelled_lines(star: Star, date_filter: Column) -> DataFrame:
    """Return ``row_id``, ``is_loss`` and the predictors for order lines with a non-null profit.

    ``date_filter`` is a predicate on ``full_date``.
    """
    lines_df = star.lines_on(date_filter).filter("profit IS NOT NULL")
    return star.describe(lines_df, *CATEGORICAL, how="left").selectExpr(
        "row_id",
        "profit < 0 AS is_loss",
        *CATEGORICAL,
        *(f"{sql_expr} AS {name}" for name, sql_expr in NUMERIC.items()),
    )


def train(lines_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the output of :func:`labelled_lines`.

    Lines with identical predictors and label are first aggregated into one weighted row. The fit is
    unchanged, and the optimizer iterates over a table that does not grow with the line count.
    """
    # A pseudo-count of 0.5 per class keeps the fit defined for empty or single-class input.
    prior_df = lines_df.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 0.5D AS weight"
    )
    weighted_df = (
        lines_df.groupBy(*PREDICTORS, expr("double(is_loss) AS label"))
        .agg(expr("double(count(*)) AS weight"))
        .unionByName(prior_df, allowMissingColumns=True)
        .hint("rebalance")
    )
    stages = [
        FeatureHasher(
            inputCols=list(PREDICTORS), outputCol="features", numFeatures=FEATURE_SLOTS
        ),
        LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(materialize(weighted_df))


def score(model: PipelineModel, lines_df: DataFrame) -> DataFrame:
    """Score :func:`labelled_lines`, returning ``row_id``, ``is_loss`` and ``loss_probability``."""
    probability = vector_to_array("probability")[1].alias("loss_probability")
    return model.transform(lines_df).select("row_id", "is_loss", probability)


def train_and_score(warehouse: Warehouse, star: Star, cutoff: date) -> DataFrame:
    """Train on order lines before ``cutoff``, save the model, and score lines on or after it.

    The scores are published together with metadata holding the model path and holdout metrics.
    """
    is_before_cutoff = col("full_date") < date_literal(cutoff)
    model_path = f"{warehouse.root}/models/loss_model/{uuid.uuid4().hex}"
    train(labelled_lines(star, is_before_cutoff)).save(model_path)
    with warehouse.update():
        holdout_df = labelled_lines(star, ~is_before_cutoff)
        scored_df = warehouse.replace(
            LOSS_SCORES, score(PipelineModel.load(model_path), holdout_df)
        )
        metrics = score_quality(scored_df).first().asDict()
        warehouse.set_note(MODEL_NOTE, {"folder": model_path, **metrics})
    log.info("Loss model on the scored lines: %s", metrics)
    return scored_df


def score_quality(scored_df: DataFrame) -> DataFrame:
    """Return one row with the scored line count, ROC AUC and mean squared error."""
    histogram_df = scored_df.groupBy("loss_probability").agg(
        count_if("is_loss").alias("losses"),
        expr("count_if(NOT is_loss) AS gains"),
        expr("sum(pow(loss_probability - int(is_loss), 2)) AS squared_error"),
    )
    ranked_df = number_rows(
        histogram_df, ["loss_probability"], "position", running={"so_far": "gains"}
    )
    return ranked_df.withColumn("gains_below", expr("so_far - gains / 2")).selectExpr(
        "coalesce(sum(losses + gains), 0) AS line_count",
        "try_divide(sum(losses * gains_below), double(sum(losses)) * sum(gains)) AS roc_auc",
        "sum(squared_error) / sum(losses + gains) AS mean_squared_error",
    )
