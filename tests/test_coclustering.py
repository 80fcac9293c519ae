"""Test the co-clustering queries against the brute-force reference implementation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.brute_force import CoClustering, clip, draw
from tests.compare import assert_rows_equal
from tests.work import measured
from tillcast.operators.coclustering import fit_coclustering
from tillcast.operators.ratings import customer_item_rates
from tillcast.plans import collaborative
from tillcast.runtime import materialize


def test_cluster_assignments_match_reference(spark, shop_dir, expected):
    model = expected.model
    sides = [
        (
            "customer",
            model.customer_mean,
            model.customer_cluster,
            model.customer_cluster_mean,
        ),
        ("item", model.item_mean, model.item_cluster, model.item_cluster_mean),
    ]
    rows = []
    for position, (side, means, clusters, cluster_means) in enumerate(sides):
        counts = Counter(pair[position] for pair in expected.rates)
        rows += [
            (
                side,
                key,
                counts[key],
                means[key],
                clusters[key],
                cluster_means[clusters[key]],
            )
            for key in means
        ]
    assert_rows_equal(collaborative.fit_coclusters(spark, shop_dir), rows)


def test_estimates_match_reference(spark, shop_dir, expected):
    model = expected.model
    assert_rows_equal(
        collaborative.cocluster_estimates(spark, shop_dir),
        [
            (
                u,
                i,
                model.customer_cluster[u],
                model.item_cluster[i],
                customer_mean,
                item_mean,
                model.estimate(u, i),
            )
            for u, customer_mean in model.customer_mean.items()
            for i, item_mean in model.item_mean.items()
            if (u, i) not in expected.rates
        ],
    )


def test_holdout_model_is_fitted_on_training_rates_only(spark, shop_dir, expected):
    train = {
        pair: rate
        for pair, rate in expected.rates.items()
        if draw(collaborative.HOLDOUT_SEED, *pair) >= 0.2
    }
    model = CoClustering(train, expected.universe)
    rows = []
    for (customer, item), rate in expected.rates.items():
        estimate = baseline = model.overall
        if customer in model.customer_mean and item in model.item_mean:
            estimate = model.estimate(customer, item)
            baseline = clip(
                model.customer_mean[customer] + model.item_mean[item] - model.overall
            )
        split = "train" if (customer, item) in train else "test"
        rows.append(
            (customer, item, rate, split, estimate, baseline, (estimate - rate) ** 2)
        )
    assert_rows_equal(collaborative.cocluster_holdout_error(spark, shop_dir), rows)


def test_model_is_identical_after_repartitioning(
    shop_fit, monkeypatch: pytest.MonkeyPatch
):
    monkeypatch.setattr("tillcast.operators.coclustering.MIN_CUSTOMERS_PER_TASK", 25)
    shuffled_df = materialize(
        shop_fit.profiles.repartition(3).sortWithinPartitions(F.hash("customer_id"))
    )
    assert (
        fit_coclustering(
            shuffled_df, customer_item_rates(), len(shop_fit.model.menu.items)
        )
        == shop_fit.model.coclusters
    )


def test_each_epoch_adds_one_job_and_no_shuffle(spark, shop_fit):
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    run_metrics = []
    for epochs in (0, 2):
        with measured(spark) as metrics:
            fit_coclustering(
                shop_fit.profiles,
                customer_item_rates(),
                len(shop_fit.model.menu.items),
                epochs=epochs,
            )
        run_metrics.append(metrics)
    assert run_metrics[1].shuffled == run_metrics[0].shuffled
    assert run_metrics[1].jobs - run_metrics[0].jobs == 2
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before


def test_model_is_independent_of_block_and_merge_sizes(shop_fit, monkeypatch):
    def fit_model():
        return fit_coclustering(
            shop_fit.profiles,
            customer_item_rates(),
            len(shop_fit.model.menu.items),
            epochs=2,
        )

    single_block_model = fit_model()
    for name, value in {
        "BLOCK_CUSTOMERS": 3,
        "MIN_CUSTOMERS_PER_TASK": 1,
        "MAX_SUMS_PER_MERGE": 3,
    }.items():
        monkeypatch.setattr(f"tillcast.operators.coclustering.{name}", value)
    assert fit_model() == single_block_model
