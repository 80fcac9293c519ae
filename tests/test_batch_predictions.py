"""Tests that models with many boosting rounds are scored in Arrow batches and match expression-based scoring."""

import numpy as np
from pyspark.sql import functions as F

from tests.plans import get_physical_plan
from tillcast.operators.boosting import Boosting, Forest, Node
from tillcast.operators.classifier import TuningResult, predict_horizon
from tillcast.operators.features import FEATURES


def test_batch_predictions_match_expression_predictions(spark, monkeypatch):
    rng = np.random.default_rng(0)

    def make_tree(num_splits: int) -> list[Node]:
        splits = zip(
            rng.integers(len(FEATURES), size=num_splits).tolist(),
            rng.choice([-1.0, 0.0], num_splits).tolist(),
        )
        internal_nodes = [
            Node(2 * i + 1, 2 * i + 2, 0.0, *split) for i, split in enumerate(splits)
        ]
        return internal_nodes + [
            Node(i, i, rng.normal()) for i in range(num_splits, 2 * num_splits + 1)
        ]

    model = Forest(
        [0.1, 0.2, 0.3],
        8,
        [
            [make_tree(0), make_tree(5), make_tree(200 if round_index == 0 else 31)]
            for round_index in range(40)
        ],
    )
    values = rng.choice(
        [-1.0, 0.0, 0.5, None, np.nan, np.inf, -np.inf], (200, len(FEATURES))
    ).tolist()
    features_df = spark.createDataFrame(
        values, ", ".join(f"{name} double" for name in FEATURES)
    )
    batch_df = (
        predict_horizon(model, features_df)
        .drop(*FEATURES)
        .filter("predicted_class >= 0")
    )
    assert (
        get_physical_plan(batch_df).partition("\n\n")[0].count("ArrowEvalPython") == 1
    )
    assert predict_horizon(model, features_df.filter("recency = 7")).collect() == []

    monkeypatch.setattr("tillcast.operators.classifier.MAX_ROUNDS_AS_EXPRESSION", 40)
    assert (
        batch_df.collect()
        == predict_horizon(model, features_df).drop(*FEATURES).collect()
    )


def test_batch_trial_losses_match_expression_losses(spark, monkeypatch):
    rng = np.random.default_rng(1)

    def make_stump() -> list[Node]:
        return [
            Node(1, 2, 0.0, int(rng.integers(len(FEATURES)))),
            *[Node(i, i, rng.normal()) for i in (1, 2)],
        ]

    trial_model = Forest(
        [0.1, 0.2, 0.3],
        1,
        [[make_stump(), make_stump(), make_stump()] for _ in range(30)],
    )
    tuning = TuningResult(trial_model, 30, [], trial_model, Boosting(trees=32))
    values = rng.choice([-1.0, 0.0, 0.5, None, np.nan], (200, len(FEATURES))).tolist()
    schema = "customer_id string, label int, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    customers_df = spark.createDataFrame(
        [(str(i), i % 3, *features) for i, features in enumerate(values)], schema
    ).coalesce(1)
    train_df, test_df = (
        customers_df.withColumn("split", F.lit(split)) for split in ("train", "test")
    )
    batch_df = tuning.with_trial(train_df).drop(*FEATURES)
    assert (
        get_physical_plan(batch_df).partition("\n\n")[0].count("ArrowEvalPython") == 1
    )
    assert {row.trial_losses for row in tuning.with_trial(test_df).collect()} == {None}

    monkeypatch.setattr("tillcast.operators.classifier.MAX_ROUNDS_AS_EXPRESSION", 30)
    rows = batch_df.collect()
    assert rows == tuning.with_trial(train_df).drop(*FEATURES).collect()
    assert {(row.is_validation, len(row.trial_losses or [])) for row in rows} == {
        (True, 32),
        (False, 0),
    }
