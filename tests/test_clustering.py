"""Test that customer tiers and product clusters converge, cover all rows and are independent of row order."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import aggregate_by_key
from tests.compare import assert_rows_equal, sql_rows
from tests.shop import ShopDataset, item
from tests.work import measured
from tillcast.operators.product_clusters import cluster_products
from tillcast.operators.tiers import fit_tier_cuts
from tillcast.plans import customers, intake, steps, tastes
from tillcast.plans.defaults_sql import PAST_PURCHASES, purchases
from tillcast.sources.tables import Tables

VALUE_TIERS = ["Low-Value", "Mid-Value", "High-Value"]


def assert_converged(points, clusters, k):
    """Assert that there are min(k, distinct points) clusters and each point is assigned to its nearest centroid."""
    points, clusters = np.array(points, dtype=float).reshape(len(points), -1), np.array(
        clusters
    )
    num_clusters = min(k, len(np.unique(points, axis=0)))
    assert sorted(set(clusters)) == list(range(num_clusters))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters]
    assert (assigned_distances <= distances.min(axis=1) * (1 + 1e-9) + 1e-12).all()
    return assigned_distances


def fit_tiers(spark, **columns):
    cuts = fit_tier_cuts(
        spark.createDataFrame(pd.DataFrame(columns, dtype=float)), list(columns)
    )
    return {
        name: np.searchsorted(cuts[name], values) for name, values in columns.items()
    }


def test_tiers_converge_on_many_distinct_values(spark):
    rng = np.random.default_rng(3)
    columns = {
        "even": rng.uniform(-50, 1000, 20_000).round(4),
        "long_tail": rng.lognormal(4, 1.2, 20_000).round(2),
        "outlier": np.append(rng.exponential(40, 19_999).round(), 1e12),
        "far_from_zero": 1e6 + rng.normal(0, 1, 20_000).round(4),
    }
    for name, tiers in fit_tiers(spark, **columns).items():
        assert_converged(columns[name], tiers, 3)


def test_tiers_converge_on_few_or_nearly_equal_values(spark):
    columns = {
        "one": [5, 5, 5, 5],
        "two": [0, 0, 9, 9],
        "close": [0, 1e6 + 0.0001, 1e6 + 0.0002, 1e6 + 0.0002],
        "huge": [1, 2, 30, 1e30],
    }
    for name, tiers in fit_tiers(spark, **columns).items():
        assert_converged(columns[name], tiers, 3)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.integers(-50, 50), min_size=12, max_size=12), min_size=8, max_size=8
    )
)
def test_tiers_minimize_within_cluster_sum_of_squares(spark, samples):
    columns = {
        f"sample_{index}": sorted(values) for index, values in enumerate(samples)
    }
    for name, tiers in fit_tiers(spark, **columns).items():
        splits = (
            np.split(np.array(columns[name]), cuts)
            for cuts in combinations(range(1, 12), 2)
        )
        min_cost = min(
            sum(part.var() * len(part) for part in parts) for parts in splits
        )
        assert assert_converged(columns[name], tiers, 3).sum() == pytest.approx(
            min_cost
        )


@pytest.fixture(scope="module")
def segments(spark, shop_dir):
    return {
        row.customer_id: row
        for row in customers.customer_value_segments(spark, shop_dir).collect()
    }


def test_tiers_are_monotonic_and_their_sum_determines_segment(segments):
    for metric, direction in [("recency", -1), ("frequency", 1), ("revenue", 1)]:
        values, tiers = zip(
            *sorted(
                (direction * row[metric], row[f"{metric}_tier"])
                for row in segments.values()
            )
        )
        assert_converged(values, tiers, 3)
        assert list(tiers) == sorted(tiers)
    for row in segments.values():
        assert (
            row.overall_score
            == row.recency_tier + row.frequency_tier + row.revenue_tier
        )
        assert (
            row.segment
            == VALUE_TIERS[(row.overall_score > 2) + (row.overall_score > 4)]
        )


def test_tier_profiles(spark, shop_dir, segments):
    metrics = ("recency", "frequency", "revenue")
    values = (
        ((name, row[f"{name}_tier"]), float(row[name]))
        for row in segments.values()
        for name in metrics
    )
    tiers = aggregate_by_key(
        values, lambda tier: (len(tier), min(tier), max(tier), sum(tier) / len(tier))
    )
    assert_rows_equal(
        customers.rfm_tier_profiles(spark, shop_dir),
        [key + profile for key, profile in tiers.items()],
    )


def test_feature_matrix_uses_tiers_fitted_on_all_customers(spark, shop_dir, segments):
    expected_rows = []
    for customer, _, _, *gaps in sql_rows(
        shop_dir, f"WITH {PAST_PURCHASES} SELECT * FROM rhythms"
    ):
        row = segments[customer]
        values = [
            row[name + suffix]
            for name in ("recency", "revenue", "frequency")
            for suffix in ("", "_tier")
        ]
        segment_flags = [
            int(row.segment == name)
            for name in ("High-Value", "Low-Value", "Mid-Value")
        ]
        expected_rows.append(
            (customer, *values, row.overall_score, *gaps, *segment_flags)
        )
    assert 0 < len(expected_rows) < len(segments)
    assert_rows_equal(customers.timing_feature_matrix(spark, shop_dir), expected_rows)


def test_segment_migration(spark, shop_dir, segments):
    through_june_cte = purchases("order_date <= DATE '2022-06-30'")
    customer_ids, *values = zip(
        *sql_rows(
            shop_dir, f"WITH {through_june_cte} SELECT * EXCLUDE last_date FROM rfm"
        )
    )
    tiers = fit_tiers(spark, **dict(zip(("recency", "frequency", "revenue"), values)))
    scores = 2 - tiers["recency"] + tiers["frequency"] + tiers["revenue"]
    snapshot = dict(
        zip(
            customer_ids,
            zip(
                *values,
                [VALUE_TIERS[int(score > 2) + int(score > 4)] for score in scores],
            ),
        )
    )
    expected_rows = []
    for customer, curr in segments.items():
        prev = snapshot.get(customer, (None,) * 4)
        movement = "new"
        if customer in snapshot:
            movement = ["same", "up", "down"][
                np.sign(VALUE_TIERS.index(curr.segment) - VALUE_TIERS.index(prev[3]))
            ]
        expected_rows.append(
            (
                customer,
                *prev,
                curr.recency,
                curr.frequency,
                curr.revenue,
                curr.segment,
                movement,
            )
        )
    assert_rows_equal(customers.segment_migration(spark, shop_dir), expected_rows)


def assert_products_converged(products_df):
    rows = products_df.collect()
    distances = assert_converged(
        [row.traits for row in rows], [row.cluster_id for row in rows], 10
    )
    assert [row.squared_distance for row in rows] == pytest.approx(distances.tolist())
    return np.array([row.traits for row in rows], dtype=float), distances.sum()


def best_reference_cost(points):
    costs = []
    for seed in range(20):
        centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[
            :10
        ]
        for _ in range(50):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_product_cluster_cost_is_close_to_reference_kmeans(shop_fit):
    points, cost = assert_products_converged(shop_fit.products)
    assert cost <= 1.1 * best_reference_cost(points)


def test_large_input_clustering_uses_all_vectors_regardless_of_row_order(spark):
    rng = np.random.default_rng(0)
    inliers = rng.uniform(0, 30, (9, 3))[rng.integers(9, size=2500)] + rng.normal(
        0, 0.2, (2500, 3)
    )
    rows = [
        (str(index), *point)
        for index, point in enumerate([*inliers.tolist() * 2, [900.0, 0.0, 0.0]])
    ]
    traits_df = spark.createDataFrame(
        rows, "item_id string, a double, b double, c double"
    )
    products_df = cluster_products(traits_df, runs=2)
    points, cost = assert_products_converged(products_df)
    assert cost <= 1.5 * best_reference_cost(points)
    assert products_df.where("item_id = '5000'").first().squared_distance == 0
    assert_rows_equal(
        cluster_products(traits_df.repartition(3).sortWithinPartitions("b"), runs=2),
        products_df,
    )


def test_centroid_initialization_job_count_is_bounded_regardless_of_k(
    spark, shop_tables
):
    for k in 10, 25:
        with measured(spark) as metrics:
            products_df = cluster_products(shop_tables.traits, k)
        assert (
            metrics.jobs <= 16
            and products_df.select("cluster_id").distinct().count() == k
        )


def test_product_clusters_ignore_row_order_and_duplicates(shop_tables, shop_clusters):
    reordered_df = (
        shop_tables.traits.union(shop_tables.traits.limit(30))
        .repartition(3)
        .orderBy(F.hash("item_id"))
    )
    assert (
        dict(cluster_products(reordered_df).select("item_id", "cluster_id").collect())
        == shop_clusters
    )


def test_cluster_report_with_fewer_vectors_than_clusters(spark, tmp_path):
    traits = [
        item("b", "food"),
        item("a,1", "food"),
        item("c", "egg"),
        item("c", food=None, beef=1),
        item(None),
    ]
    report_df = tastes.product_cluster_report(
        spark, ShopDataset(traits=traits).write(tmp_path)
    )
    assert_rows_equal(
        report_df.select("food", "egg", "beef", "cluster_size", "items"),
        [(1.0, 0.0, 0.0, 2, ["a,1", "b"]), (0.0, 1.0, 1.0, 1, ["c"])],
    )


def test_empty_input_returns_no_clusters(spark, tmp_path):
    assert (
        cluster_products(
            Tables.in_folder(spark, ShopDataset().write(tmp_path)).traits
        ).count()
        == 0
    )


def test_intermediate_steps_return_distinct_menu_lines(
    spark, shop_dir, shop_fit, shop_clusters
):
    columns = ("item_id", "customer_id", "order_id", "order_date")
    menu_df = intake.weighted_menu_lines(spark, shop_dir)
    expected_rows = [
        (*row, shop_clusters[row.item_id]) for row in menu_df.select(*columns).collect()
    ]
    assert_rows_equal(
        steps.clustered_lines(spark, shop_dir).select(*columns, "cluster_id"),
        expected_rows,
    )
    in_universe = F.col("item_id").isin(shop_fit.model.menu.items)
    for step, predicate in (steps.daypart_lines, "daypart = 'Breakfast'"), (
        steps.universe_lines,
        in_universe,
    ):
        assert_rows_equal(
            step(spark, shop_dir).select(*columns),
            menu_df.where(predicate).select(*columns),
        )
