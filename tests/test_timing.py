"""Tests for the timing model: learning synthetic purchase intervals, reproducibility and persistence."""

import math
import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.shop import EDGE_CASE_STRINGS, RUN_DATE, ShopDataset, make_order_line, run
from tillcast.operators.boosting import Boosting
from tillcast.operators.classifier import (
    fit_horizon_classifier,
    fit_on_train_split,
    predict_horizon,
    tune_horizon_classifier,
    tune_on_train_split,
)
from tillcast.operators.features import timing_features
from tillcast.operators.lines import project_purchases
from tillcast.operators.timing_metrics import cross_validate
from tillcast.plans import timing
from tillcast.runtime import materialize
from tillcast.sources.tables import Tables
from tillcast.sources.versions import Versions

SMALL_BOOSTING_CONFIG = Boosting(trees=2)


@pytest.fixture(scope="module")
def regulars():
    """Return order lines for synthetic customers who purchase about every 10, 35 or 70 days."""
    rng, lines = random.Random(7), []
    for index, customer_id in enumerate(
        [*EDGE_CASE_STRINGS, *(f"{number:05d}" for number in range(226))]
    ):
        interval_days = (10, 35, 70)[index % 3]
        for day in range(rng.randrange(30), 365, interval_days):
            lines.append(
                make_order_line(
                    customer_id,
                    len(lines),
                    date(2022, 1, 1) + timedelta(day + rng.randrange(4)),
                )
            )
    return lines


@pytest.fixture(scope="module")
def regulars_dir(regulars, tmp_path_factory):
    return ShopDataset(regulars).write(tmp_path_factory.mktemp("regulars"))


@pytest.fixture(scope="module")
def tables(spark, regulars_dir):
    return Tables.in_folder(spark, regulars_dir)


@pytest.fixture(scope="module")
def features(tables):
    return materialize(timing_features(project_purchases(tables.lines), RUN_DATE))


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


def test_boosting_stops_early_only_on_validation_loss(features):
    noisy_df = features.withColumn("label", F.pmod(F.hash("customer_id"), F.lit(2)) + 1)
    no_penalty_config = Boosting(trees=12, max_depth=1, split_penalty=0)
    assert (
        len(fit_horizon_classifier(noisy_df, no_penalty_config).rounds) < 12
        and Boosting().trees == 100
    )
    no_validation_tuning = tune_horizon_classifier(
        noisy_df, replace(no_penalty_config, validation_share=0)
    )
    assert len(no_validation_tuning.model.rounds) == no_validation_tuning.rounds == 12


def test_validation_set_is_excluded_from_trial_but_included_in_final_model(features):
    tuning = tune_on_train_split(features, SMALL_BOOSTING_CONFIG)
    trial_df = tuning.with_trial(features)
    no_validation_config = replace(SMALL_BOOSTING_CONFIG, validation_share=0)
    assert tuning.model == fit_on_train_split(
        features, replace(no_validation_config, trees=tuning.rounds)
    )
    flipped_tuning = tune_on_train_split(
        flip_labels(trial_df, F.col("is_validation")), SMALL_BOOSTING_CONFIG
    )
    assert flipped_tuning.trial == tuning.trial and flipped_tuning.model != tuning.model
    for num_rounds in 1, 2:
        truncated_model = replace(tuning.trial, rounds=tuning.trial.rounds[:num_rounds])
        rows = (
            predict_horizon(truncated_model, trial_df).filter("is_validation").collect()
        )
        losses = [-math.log(row[f"p{row.label}"]) for row in rows]
        assert rows and [
            row.trial_losses[num_rounds - 1] for row in rows
        ] == pytest.approx(losses)


def test_selected_rounds_and_losses_are_saved_with_model(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(timing, "work_folder", lambda *_: str(tmp_path))
    rows = timing.tune_timing_model(spark, str(data_root / "sf0.01")).collect()
    train_rows, test_rows = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    assert all(
        (row.trial_losses is not None) == row.is_validation <= (row.split == "train")
        for row in rows
    )
    loss_curve = np.mean(
        [row.trial_losses for row in train_rows if row.is_validation], axis=0
    ).round(9)
    assert len(loss_curve) == 100 and {row.rounds for row in rows} == {
        loss_curve.argmin() + 1
    }

    def summarize_split(split_rows):
        loss = np.mean([-math.log(row[f"p{row.label}"]) for row in split_rows])
        return (
            split_rows[0].split,
            len(split_rows),
            loss,
            np.mean([row.label == row.predicted_class for row in split_rows]),
        )

    def read_saved_report(name):
        return spark.read.csv(
            f"{Versions(spark, str(tmp_path)).current_path()}/{name}",
            header=True,
            inferSchema=True,
        )

    label_counts = Counter(row.label for row in train_rows)
    assert (
        summarize_split(test_rows)[2]
        <= np.mean(
            [-math.log(label_counts[row.label] / len(train_rows)) for row in test_rows]
        )
        - 0.25
    )
    assert_rows_equal(
        read_saved_report("loss"),
        [summarize_split(train_rows), summarize_split(test_rows)],
    )
    assert_rows_equal(
        read_saved_report("validation_curve"),
        [(n, loss, n == rows[0].rounds) for n, loss in enumerate(loss_curve, 1)],
    )


def flip_labels(features_df, condition):
    return features_df.withColumn(
        "label", F.when(condition, (F.col("label") + 1) % 3).otherwise(F.col("label"))
    )


def test_fold_labels_affect_only_predictions_of_other_folds(features):
    def predict_by_fold(labeled_df):
        rows = (
            cross_validate(labeled_df, 2, SMALL_BOOSTING_CONFIG)
            .select("fold", "customer_id", F.round("p2", 9))
            .collect()
        )
        return [{row for row in rows if row.fold == fold} for fold in range(2)]

    fold_0, fold_1 = predict_by_fold(features)
    new_fold_0, new_fold_1 = predict_by_fold(
        flip_labels(
            features, F.col("customer_id").isin([row.customer_id for row in fold_0])
        )
    )
    assert new_fold_0 == fold_0 and new_fold_1 != fold_1


def test_accuracy_report_covers_every_split_and_class(spark, monkeypatch):
    outcomes = [
        ("train", 2, 2),
        ("train", 2, 1),
        ("train", 1, 1),
        ("train", 0, 2),
        ("test", 2, 0),
    ]
    expected_rows = []
    for split, class_name in product(("train", "test"), ("0", "1", "2", "all")):
        class_rows = [row for row in outcomes if class_name in (str(row[1]), "all")]
        split_rows = [row for row in class_rows if row[0] == split]
        num_predicted = sum(
            row[0] == split and class_name in (str(row[2]), "all") for row in outcomes
        )
        num_correct = sum(row[1] == row[2] for row in split_rows)
        expected_rows.append(
            (
                split,
                class_name,
                len(class_rows),
                len(split_rows),
                num_predicted,
                num_correct,
                num_correct / len(split_rows) if split_rows else None,
            )
        )
    predictions_df = spark.createDataFrame(
        outcomes, "split string, label int, predicted_class int"
    )
    monkeypatch.setattr(timing, "predictions_in", lambda *_: predictions_df)
    assert_rows_equal(timing.timing_accuracy_report(spark, "unused"), expected_rows)


def test_calibration_compares_held_out_probabilities_with_outcomes(spark, monkeypatch):
    outcomes = [
        ("test", 2, 0.0, 0.0, 1.0),
        ("test", 1, 0.02, 0.04, 0.94),
        ("train", 0, 0.5, 0.25, 0.25),
    ]
    predictions_df = spark.createDataFrame(
        outcomes, "split string, label int, p0 double, p1 double, p2 double"
    )
    monkeypatch.setattr(timing, "predictions_in", lambda *_: predictions_df)
    calibration_df = timing.timing_calibration(spark, "unused")
    assert_rows_equal(
        calibration_df,
        [(0, 0, 2, 0.01, 0.0), (1, 0, 2, 0.02, 0.5), (2, 9, 2, 0.97, 0.5)],
    )


def test_cross_validation_returns_one_prediction_per_customer(
    spark, regulars_dir, features
):
    rows = timing.timing_cross_validation(spark, regulars_dir).collect()
    assert len({row.customer_id for row in rows}) == len(rows) == features.count()
    assert (
        min(Counter(row.fold for row in rows)[fold] for fold in range(5))
        > 0.6 * len(rows) / 5
    )
    for row in rows:
        probabilities = [row.p0, row.p1, row.p2]
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)
        assert row.predicted_class == probabilities.index(max(probabilities))
    assert sum(row.label == row.predicted_class for row in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize(("label", "examples"), [(2, 1000), (1, 1)])
def test_model_trained_on_single_class_always_predicts_it(features, label, examples):
    model = fit_horizon_classifier(
        features.filter(F.col("label") == label).limit(examples), SMALL_BOOSTING_CONFIG
    )
    assert_rows_equal(
        predict_horizon(model, features).select("predicted_class").distinct(),
        [(label,)],
    )


def test_no_predictions_when_no_customer_has_four_purchase_days(spark, tmp_path):
    assert (
        timing.score_purchase_timing(
            spark, ShopDataset([make_order_line("u1", 1, "01-01")]).write(tmp_path)
        ).count()
        == 0
    )


def test_held_out_accuracy_beats_majority_class_baseline(spark, data_root):
    rows = timing.train_timing_model(spark, str(data_root / "sf0.01")).collect()
    majority_class = Counter(
        row.label for row in rows if row.split == "train"
    ).most_common(1)[0][0]
    gains = [
        (row.label == row.predicted_class) - (row.label == majority_class)
        for row in rows
        if row.split == "test"
    ]
    assert sum(gains) / len(gains) >= 0.15


def test_out_of_time_backtest_beats_majority_class_baseline(spark, data_root):
    confusion_matrix = timing.timing_out_of_time_backtest(
        spark, str(data_root / "sf0.01")
    ).collect()
    num_customers = sum(cell.customers for cell in confusion_matrix)
    num_correct = sum(
        cell.customers
        for cell in confusion_matrix
        if cell.label == cell.predicted_class
    )
    assert len(confusion_matrix) == 9
    assert (
        num_correct / num_customers
        >= max(cell.label_total for cell in confusion_matrix) / num_customers + 0.15
    )


def test_run_labels_only_customers_known_at_training_cutoff(spark, tmp_path):
    purchase_months = {"old": range(1, 13), "new": range(5, 13)}
    lines = [
        make_order_line(customer_id, month, f"{month:02d}-15")
        for customer_id in purchase_months
        for month in purchase_months[customer_id]
    ]
    shop = ShopDataset(
        lines, settings=run("half_year", date_training_cutoff="6/30/2022")
    )
    result_df = timing.timing_from_settings(spark, shop.write(tmp_path)).drop(
        "day_diff_mean", "next_purchase"
    )
    dates = date(2022, 6, 30), RUN_DATE
    assert_rows_equal(
        result_df,
        [
            ("half_year", "old", *dates, 0, 9, 9.0, 1, 1),
            ("half_year", "new", *dates, 0, 5, 5.0, None, 1),
        ],
    )
