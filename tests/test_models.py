"""Tests for model invariants and accuracy on a held-out year."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.builders import create_df, values
from tests.comparison import assert_matches_sql
from tillhouse.models import clusters, forecast, losses, queries
from tillhouse.schemas import DIM_PRODUCT, FACT_SALES, STAR_TABLES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import Star

CUSTOMERS_SCHEMA = "customer_key bigint, recency_days int, order_count bigint, total_sales decimal(18,4)"
CUTOFF = date(2016, 1, 1)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == k].var(axis=0).sum() * np.sum(labels == k) for k in set(labels)
    )


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    mean_rank = scores.rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def with_later_lines_changed(star: Star, column: str, value: str) -> Star:
    fact_df = star.fact.withColumn(
        column, expr(f"if(date_key >= 20160101, {value}, {column})")
    )
    return Star.of(
        {**{table: star[table] for table in STAR_TABLES}, FACT_SALES: fact_df}
    )


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_clusters_converge_and_beat_spend_quintile_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = queries.customer_value_clusters(spark, data_dir)
    features_sql = """
        SELECT customer_key, (max(max(full_date)) OVER () - max(full_date))::INT AS recency_days,
            count(DISTINCT order_id) AS order_count, sum(coalesce(sales, 0)) AS total_sales
        FROM fact_sales JOIN dim_date USING (date_key) GROUP BY customer_key
    """
    assert_matches_sql(result.drop("cluster_no"), data_dir, features_sql)

    customers = result.orderBy("total_sales", "customer_key").toPandas()
    points = np.log1p(customers[list(clusters.FEATURES)].to_numpy(float).clip(0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = customers.cluster_no.to_numpy()
    assert set(labels) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    nearest = 1 + ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.95
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= within_cluster_sum_of_squares(
        points, np.arange(len(labels)) * 5 // len(labels)
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_outliers_among_duplicate_points_get_separate_clusters(
    spark, warehouse, distinct_points
):
    rows = [(key, key if key < distinct_points else 0, 1, 10) for key in range(40)]
    customers_df = create_df(spark, CUSTOMERS_SCHEMA, rows)
    clusters.fit_clusters(customers_df).store(warehouse)
    assigned_df = clusters.ClusterModel.load(warehouse).assign(customers_df)
    assert len(set(values(assigned_df, "cluster_no"))) == distinct_points


def test_clustering_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        clusters.fit_clusters(
            create_df(spark, CUSTOMERS_SCHEMA, [(1, 1, 1, 1)]), max_steps=0
        )


def test_loss_model_beats_discount_baseline_on_holdout(spark, sample_tables, tmp_path):
    result = queries.loss_line_classifier(spark, sample_tables, str(tmp_path))
    labeled_df = (
        Star.in_folder(spark, sample_tables)
        .lines("full_date")
        .where("profit IS NOT NULL")
    )
    lines = labeled_df.toPandas()
    train = lines[lines.full_date < CUTOFF]
    scored = result.toPandas().merge(
        lines[lines.full_date >= CUTOFF], on="row_id", how="outer"
    )

    assert scored.loss_probability.between(0, 1).all()
    assert (scored.is_loss == (scored.profit < 0)).all()
    auc = roc_auc(scored.loss_probability, scored.is_loss)
    brier_score = ((scored.loss_probability - scored.is_loss) ** 2).mean()
    assert auc > roc_auc(scored.discount.astype(float).fillna(0), scored.is_loss)
    assert brier_score < (((train.profit < 0).mean() - scored.is_loss) ** 2).mean()
    _, *metrics = Warehouse(spark, str(tmp_path)).note(losses.MODEL_NOTE).values()
    assert metrics == pytest.approx([len(scored), auc, brier_score], rel=1e-4)


def test_holdout_profits_do_not_leak_into_loss_model(spark, odd_tables, warehouse):
    star = Star.in_folder(spark, odd_tables)
    flipped_star = with_later_lines_changed(star, "profit", "-profit")
    first, second = (
        losses.train_and_score(warehouse, version, CUTOFF).drop("is_loss")
        for version in (star, flipped_star)
    )
    assert dict(values(first)) == pytest.approx(dict(values(second)))


def test_forecast_beats_prior_year_baseline(spark, larger_tables):
    result = queries.monthly_sales_forecast(spark, larger_tables)
    months = result.toPandas().astype(
        {"actual_sales": float, "prior_year_sales": float}
    )
    error = (months.forecast_sales - months.actual_sales).abs().sum()
    prior_year_error = (months.prior_year_sales - months.actual_sales).abs().sum()

    assert (months.groupby("category", dropna=False).month_number.nunique() == 12).all()
    assert error < prior_year_error
    assert forecast.backtest_errors(result).first() == pytest.approx(
        (error, prior_year_error)
    )


@pytest.mark.parametrize(
    "idle", ["< 20150101", "< 20150701", ">= 20150101", ">= 20150701"]
)
def test_forecast_beats_baseline_for_new_or_discontinued_category(
    spark, larger_tables, idle
):
    star = Star.in_folder(spark, larger_tables)
    lines_df = star.fact.join(
        star[DIM_PRODUCT].select("product_key", "category"), "product_key"
    )
    fact_df = lines_df.where(
        f"NOT (category <=> 'Technology' AND date_key {idle})"
    ).drop("category")
    filtered_star = Star.of(
        {**{table: star[table] for table in STAR_TABLES}, FACT_SALES: fact_df}
    )
    error, prior_year_error = forecast.backtest_errors(
        forecast.backtest(filtered_star, 2016)
    ).first()
    assert error < 0.9 * prior_year_error


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_forecast_on_sparse_data_reports_actuals_and_stays_near_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result = queries.monthly_sales_forecast(spark, data_dir)
    sales_sql = """
        SELECT category, n::INT AS month_number,
            coalesce(sum(sales) FILTER (month = make_date(2016, n, 1)), 0) AS actual_sales,
            coalesce(sum(sales) FILTER (month = make_date(2015, n, 1)), 0) AS prior_year_sales
        FROM range(1, 13) AS months(n), (
            SELECT category, sales, date_trunc('month', full_date) AS month
            FROM fact_sales NATURAL JOIN dim_date NATURAL JOIN dim_product)
        GROUP BY category, n HAVING min(month) < '2016-01-01'
    """
    assert_matches_sql(result.drop("forecast_sales"), data_dir, sales_sql)
    error, prior_year_error = forecast.backtest_errors(result).first()
    assert error <= 1.5 * prior_year_error


def test_holdout_sales_do_not_leak_into_forecast(spark, odd_tables):
    star = Star.in_folder(spark, odd_tables)
    first, second = (
        values(forecast.backtest(version, 2016), "forecast_sales")
        for version in (star, with_later_lines_changed(star, "sales", "1000000"))
    )
    assert first == pytest.approx(second)
    assert np.isfinite(first).all() and min(first) >= 0


@pytest.mark.parametrize("misdated", [[], [("a", 1, 1, 5, 1), ("a", 2009, 6, 5, 1)]])
@pytest.mark.parametrize("growth", [1.5, 3, 0.25])
def test_forecast_extrapolates_trend_and_seasonality(spark, misdated, growth):
    rows = [
        ("a", 2013 + n, m, m * growth**n, 90) for n in range(3) for m in range(1, 13)
    ]
    schema = (
        "category string, year_number int, month_number int, sales double, lines bigint"
    )
    result = forecast.forecast_year(create_df(spark, schema, rows + misdated), 2016)
    assert values(result, "forecast_sales") == pytest.approx(
        [m * growth**3 for m in range(1, 13)]
    )
