"""Test the models against NumPy reference fits, on held-out data and on degenerate inputs."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from stallbook import Tables
from stallbook.functions.orders import APPROVED, DELIVERED, SHIPPED
from stallbook.models.clusters import customer_clusters
from stallbook.models.delivery_days import delivery_days_model
from stallbook.models.one_star import one_star_drivers
from stallbook.plain_sql import load_exact_sql
from tests.compare import assert_same_rows, collect_by_key, run_query
from tests.market import DAY


def distances_to_means(points, labels):
    """Return each point's squared distance to every centroid and its assigned cluster index."""
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2), assignments


def converged_kmeans_cost(points, seed):
    rng = np.random.default_rng(seed)
    distances = ((points - rng.choice(points)) ** 2).sum(axis=1, keepdims=True)
    while distances.shape[1] < 6:
        min_distances = distances.min(axis=1)
        centroid = rng.choice(points, p=min_distances / min_distances.sum())
        distances = np.column_stack([distances, ((points - centroid) ** 2).sum(axis=1)])
    while True:
        distances, assignments = distances_to_means(points, distances.argmin(axis=1))
        if (distances.argmin(axis=1) == assignments).all():
            return distances.min(axis=1).sum()


@pytest.mark.parametrize("data", ["sample_data", "messy_data"])
def test_clusters_converge_with_cost_near_best_of_ten_kmeans_runs(spark, request, data):
    data_dir = request.getfixturevalue(data)
    customers = customer_clusters(spark, data_dir).collect()

    assert_same_rows(
        [row[:4] for row in customers],
        run_query(data_dir, load_exact_sql("dated_buyers")),
    )
    labels = np.array([row.cluster for row in customers])
    points = np.array(
        [(row[1], math.log(row[2]), math.log1p(max(row[3], 0))) for row in customers]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances, assignments = distances_to_means(points, labels)
    assert set(labels) == set(range(6))
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
    best_cost = min(converged_kmeans_cost(points, seed) for seed in range(10))
    assert distances[np.arange(len(assignments)), assignments].sum() <= 1.15 * best_cost


def test_similar_customers_with_outlier_produce_six_clusters(spark, market):
    for i, amount in enumerate(
        [*(round(100 + cent / 100, 2) for cent in range(250)), 10**7]
    ):
        market.order(f"o{i}", payments=(amount,))
    customers = customer_clusters(spark, market.write()).collect()
    assert {row.cluster for row in customers} == set(range(6))


@pytest.mark.parametrize(
    "amounts", [(), (7,), (0.1,) * 7, (5, 5, 5, 900), (1, 900, 901, 902)]
)
def test_fewer_distinct_points_than_k_get_one_cluster_each(spark, market, amounts):
    for i, amount in enumerate(amounts):
        market.order(f"o{i}", payments=(amount,))

    customers = customer_clusters(spark, market.write()).collect()

    assert len(customers) == len(amounts)
    spend_cluster_pairs = {(row.monetary, row.cluster) for row in customers}
    assert (
        len(spend_cluster_pairs)
        == len({row.cluster for row in customers})
        == len(set(amounts))
    )


@pytest.mark.parametrize("data", ["sample_data", "messy_data"])
def test_odds_ratios_match_newton_raphson_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = run_query(data_dir, load_exact_sql("one_star_training_rows"))
    training_data = np.array(rows, dtype=float)
    labels = training_data[:, 0]
    features = training_data[:, 1:]
    coefficients = np.zeros(5)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        coefficients += np.linalg.solve(hessian, features.T @ (labels - probabilities))

    result = collect_by_key(one_star_drivers(spark, data_dir), "term")

    assert list(result) == [
        "intercept",
        "late",
        "very_late",
        "delivery_days",
        "item_count",
    ]
    assert [row.odds_ratio for row in result.values()] == pytest.approx(
        np.exp(coefficients)
    )
    assert {row.training_rows for row in result.values()} == {len(rows)}


def test_constant_features_have_null_odds_ratio(spark, market, empty_data):
    market.order("small", items=[(1, 1)], scores=(1, 5, 5))
    market.order("large", items=[(1, 1)] * 2, scores=(1, 1, 5))

    result = collect_by_key(one_star_drivers(spark, market.write()), "term")

    assert result["item_count"].odds_ratio == pytest.approx(4)
    assert result["late"][1:] == result["delivery_days"][1:] == (None, 6)
    assert [row[1:] for row in one_star_drivers(spark, empty_data).collect()] == [
        (None, 0)
    ] * 5


def test_fit_handles_perfect_separation_and_collinearity(spark, market):
    market.order("early", scores=(5, 5))
    market.order("late", delay=31 * DAY, scores=(1,))
    assert {
        row.training_rows for row in one_star_drivers(spark, market.write()).collect()
    } == {3}


def test_delivery_predictions_beat_median_baseline_without_target_leakage(
    spark, sample_data
):
    _, _, median = run_query(sample_data, load_exact_sql("new_order_delivery_days"))[0]
    predictions = delivery_days_model(spark, sample_data).collect()
    actual, predicted = np.array(
        [row[1:] for row in predictions if row.actual_days is not None]
    ).T
    assert np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - median).mean()

    tables = Tables.from_folder(spark, sample_data)
    is_before_cutoff = col("order_purchase_timestamp") < expr(
        "TIMESTAMP_NTZ '2018-06-01'"
    )
    outcome_columns = ("order_status", APPROVED, SHIPPED, DELIVERED)
    masked_columns = {
        name: when(is_before_cutoff, col(name)) for name in outcome_columns
    }
    masked_orders_df = tables.order_headers.withColumns(masked_columns)
    masked_predictions = delivery_days_model(
        spark, tables.replace(order_headers=masked_orders_df)
    ).collect()
    assert_same_rows(
        masked_predictions,
        [(row.order_id, None, row.predicted_days) for row in predictions],
    )


def test_every_new_order_gets_a_prediction(spark, messy_data):
    predictions = delivery_days_model(spark, messy_data).collect()
    expected = run_query(messy_data, load_exact_sql("new_order_delivery_days"))
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in expected])
    assert all(0 <= row.predicted_days < 100 for row in predictions)


def test_predictions_with_zero_or_one_training_order(spark, market):
    market.order("new", purchased=datetime(2018, 6, 1))
    assert delivery_days_model(spark, market.write()).collect() == [("new", 9, None)]
    market.order("old")
    assert_same_rows(
        delivery_days_model(spark, market.write()).collect(), [("new", 9.0, 9.0)]
    )
