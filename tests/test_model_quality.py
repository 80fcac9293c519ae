"""Test that each model outperforms its baseline on the generated dataset."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.brute_force import clip, aggregate_by_key
from tests.compare import sql_rows
from tillcast.plans import (
    backtests,
    backtests_sql,
    collaborative,
    customers,
    customers_sql,
    tastes_sql,
    timing,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def labels(data_dir):
    return dict(
        sql_rows(
            data_dir,
            f"SELECT customer_id, label FROM ({customers_sql.NEXT_PURCHASE_LABELS})",
        )
    )


@pytest.mark.parametrize(
    "query", [timing.score_purchase_timing, timing.timing_cross_validation]
)
def test_timing_predictions_beat_majority_class_baseline(
    spark, data_dir, labels, query
):
    rows = query(spark, data_dir).collect()
    num_correct = sum(row.predicted_class == labels[row.customer_id] for row in rows)
    assert num_correct >= max(
        Counter(labels[row.customer_id] for row in rows).values()
    ) + 0.15 * len(rows)


def test_train_test_split_is_proportional_within_each_label(spark, data_dir, labels):
    rows = customers.split_training_customers(spark, data_dir).collect()
    for label_set in {0}, {1}, {2}, {0, 1, 2}:
        splits = [split for customer, split in rows if labels[customer] in label_set]
        assert abs(splits.count("test") - 0.2 * len(splits)) <= 1 + 1.6 * math.sqrt(
            len(splits)
        )


def test_coclustering_fits_rates_better_than_single_cluster_baseline(spark, data_dir):
    members = {
        (row.side, row.member_id): row
        for row in collaborative.fit_coclusters(spark, data_dir).collect()
    }
    rates = sql_rows(
        data_dir,
        f"SELECT customer_id, item_id, rate FROM ({tastes_sql.INCLUSION_RATES})",
    )
    pairs = [
        (members["customer", customer_id], members["item", item_id], rate)
        for customer_id, item_id, rate in rates
    ]
    block_rates = [
        ((customer.cocluster, item.cocluster), rate) for customer, item, rate in pairs
    ]
    block_means = aggregate_by_key(block_rates, lambda block: sum(block) / len(block))
    global_mean = sum(rate for *_, rate in pairs) / len(pairs)
    model_sse = baseline_sse = 0.0
    for customer, item, rate in pairs:
        sum_of_means = customer.mean_rate + item.mean_rate
        offset = (
            block_means[customer.cocluster, item.cocluster]
            - customer.cluster_mean
            - item.cluster_mean
        )
        model_sse += (clip(sum_of_means + offset) - rate) ** 2
        baseline_sse += (clip(sum_of_means - global_mean) - rate) ** 2
    assert math.sqrt(model_sse) <= 0.99 * math.sqrt(baseline_sse)


def test_coclustering_beats_global_mean_on_holdout(spark, data_dir):
    rows = collaborative.cocluster_holdout_error(spark, data_dir).collect()
    train, test = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    train_mean = sum(row.rate for row in train) / len(train)
    assert sum(row.squared_error for row in train) < sum(
        (row.baseline - row.rate) ** 2 for row in train
    )
    assert sum(row.squared_error for row in test) < sum(
        (train_mean - row.rate) ** 2 for row in test
    )


def test_top_recommendation_beats_best_seller_baseline(spark, data_dir):
    baseline_sql = f"SELECT hit_rate FROM ({backtests_sql.BASELINE_HIT_RATES}) WHERE strategy = 'best_sellers'"
    ((baseline_hit_rate,),) = sql_rows(data_dir, f"{baseline_sql} AND basket_size = 1")
    report_df = backtests.backtest_recommendations(spark, data_dir)
    assert (
        report_df.filter(F.col("basket_size") == 1).first().hit_rate > baseline_hit_rate
    )
