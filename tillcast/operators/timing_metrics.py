"""Evaluation metrics, feature drift and feature importance for the timing model."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.classes import TIMING_CLASSES
from tillcast.functions.hashing import assign_random_group, uniform_hash
from tillcast.functions.literals import array_literal, date_literal, create_literal_df
from tillcast.operators.boosting import Boosting, Forest
from tillcast.operators.classifier import (
    fit_horizon_classifier,
    log_loss,
    predict_horizon,
)
from tillcast.operators.features import FEATURES
from tillcast.operators.frames import count_cells
from tillcast.runtime import run_concurrently

SPLITS = ("train", "test")
CALIBRATION_BANDS = 10
MIN_BIN_SHARE = 0.0001
FOLDS = 5
FOLD_SEED = 5
SHUFFLE_SEED = 15
SHUFFLE_GROUP_ROWS = 1000


def confusion_matrix(
    predictions: DataFrame, prediction_col: str = "predicted_class"
) -> DataFrame:
    """Count ``customers`` for all nine combinations of ``label`` and predicted class, and add ``label_total``."""
    pairs = [
        {"label": label, prediction_col: predicted}
        for label, predicted in product(TIMING_CLASSES, repeat=2)
    ]
    cells = create_literal_df(
        predictions.sparkSession, pairs, f"label int, {prediction_col} int"
    )
    counts = count_cells(predictions, cells, "customers")
    return counts.withColumn(
        "label_total", F.sum("customers").over(Window.partitionBy("label"))
    )


def classifier_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute actual, predicted and correct counts and accuracy per ``split`` and class, with an ``"all"`` rollup."""
    grid = [
        {"split": split, "truth": actual, "guess": predicted}
        for split, actual, predicted in product(SPLITS, TIMING_CLASSES, TIMING_CLASSES)
    ]
    cells = count_cells(
        predictions.withColumnsRenamed({"label": "truth", "predicted_class": "guess"}),
        create_literal_df(
            predictions.sparkSession, grid, "split string, truth int, guess int"
        ),
        "cell",
    )
    labels = [
        {"label": str(timing_class), "classes": [timing_class]}
        for timing_class in TIMING_CLASSES
    ]
    labels.append({"label": "all", "classes": TIMING_CLASSES})
    is_actual, is_predicted = (
        F.array_contains("classes", F.col(name)) for name in ("truth", "guess")
    )
    masks = {
        "customers": is_actual,
        "predicted": is_predicted,
        "correct": is_actual & (F.col("truth") == F.col("guess")),
    }
    report = (
        cells.select(
            "*",
            F.inline(
                array_literal(labels, "array<struct<label string, classes array<int>>>")
            ),
        )
        .groupBy("split", "label")
        .agg(
            *[
                F.sum(F.when(mask, F.col("cell"))).alias(name)
                for name, mask in masks.items()
            ]
        )
    )
    return report.select(
        "split",
        "label",
        F.sum("customers").over(Window.partitionBy("label")).alias("label_total"),
        *masks,
        F.try_divide("correct", "customers").alias("accuracy"),
    )


def loss_and_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the customer count, mean log loss and accuracy for each non-empty ``split``."""
    return predictions.groupBy("split").agg(
        F.count("*").alias("customers"),
        F.avg(log_loss([F.col("p0"), F.col("p1"), F.col("p2")])).alias("log_loss"),
        F.avg((F.col("label") == F.col("predicted_class")).cast("int")).alias(
            "accuracy"
        ),
    )


def calibration(predictions: DataFrame, bands: int = CALIBRATION_BANDS) -> DataFrame:
    """Compare mean predicted probability with observed frequency for each class and probability ``band``.

    Bands are equal-width and zero-indexed. Empty bands are omitted.
    """
    class_probs = predictions.select(
        "label", F.posexplode(F.array("p0", "p1", "p2")).alias("timing_class", "chance")
    )
    band = F.least(F.floor(F.col("chance") * bands), F.lit(bands - 1)).cast("int")
    return class_probs.groupBy("timing_class", band.alias("band")).agg(
        F.count("*").alias("customers"),
        F.avg("chance").alias("mean_probability"),
        F.avg((F.col("label") == F.col("timing_class")).cast("int")).alias(
            "observed_share"
        ),
    )


def feature_drift(
    snapshots: DataFrame, features: Sequence[str], baseline: date
) -> DataFrame:
    """Compute each feature's means and population stability index (PSI) between ``baseline`` and one other cutoff.

    Values are binned by powers of two, which avoids an extra pass to find bin edges and is robust to outliers.
    A PSI above 0.25 is a common threshold for retraining.
    """
    value = F.col("value")
    is_baseline = F.col("cutoff") == date_literal(baseline)
    periods = {"old": is_baseline, "new": ~is_baseline}
    bins = (
        snapshots.unpivot("cutoff", list(features), "feature", "value")
        .groupBy("feature", F.length(F.bin(F.floor(F.greatest(value, F.lit(0))))))
        .agg(
            *[
                F.count_if(in_period).alias(period)
                for period, in_period in periods.items()
            ],
            *[
                F.sum(F.when(in_period, value)).alias(f"{period}_sum")
                for period, in_period in periods.items()
            ],
        )
    )
    old_share, new_share = (
        F.greatest(
            F.try_divide(period, F.sum(period).over(Window.partitionBy("feature"))),
            F.lit(MIN_BIN_SHARE),
        )
        for period in periods
    )
    psi_terms = bins.withColumn(
        "part", (new_share - old_share) * F.log(new_share / old_share)
    )
    return psi_terms.groupBy("feature").agg(
        *[
            F.try_divide(F.sum(f"{period}_sum"), F.sum(period)).alias(f"{period}_mean")
            for period in periods
        ],
        F.sum("part").alias("stability_index"),
    )


def cross_validate(
    features: DataFrame, folds: int = FOLDS, boosting: Boosting = Boosting()
) -> DataFrame:
    """Run k-fold cross-validation, adding each customer's ``fold`` and out-of-fold prediction."""
    with_folds = features.withColumn(
        "fold", assign_random_group(folds, FOLD_SEED, "customer_id")
    )

    def predict_fold(fold: int) -> DataFrame:
        model = fit_horizon_classifier(
            with_folds.filter(F.col("fold") != fold), boosting
        )
        return predict_horizon(model, with_folds.filter(F.col("fold") == fold))

    fold_predictions = run_concurrently(
        features.sparkSession, *[partial(predict_fold, fold) for fold in range(folds)]
    )
    return reduce(DataFrame.unionByName, fold_predictions)


def permutation_importance(model: Forest, features: DataFrame) -> DataFrame:
    """Rank features by how much the predictions change when each feature is permuted across customers.

    ``probability_shift`` is the mean probability mass that moves to other classes, ``changed_share`` is the share
    of customers whose predicted class changes, and ``accuracy_drop`` is the accuracy lost on the test ``split``.
    Values are permuted within random groups of about 1,000 customers, which keeps window partitions small.
    """
    num_groups = max(1, math.ceil(features.count() / SHUFFLE_GROUP_ROWS))
    window = Window.partitionBy(
        assign_random_group(num_groups, SHUFFLE_SEED, "customer_id")
    ).orderBy(uniform_hash(SHUFFLE_SEED, "customer_id"), "customer_id")
    feature_struct = F.struct(*FEATURES)
    prediction_cols = ("p0", "p1", "p2", "predicted_class")
    paired = predict_horizon(model, features).select(
        *FEATURES,
        "label",
        "split",
        F.struct(*prediction_cols).alias("before"),
        F.coalesce(
            F.lead(feature_struct).over(window), F.first(feature_struct).over(window)
        ).alias("other"),
    )
    permuted = paired.withColumn(
        "feature", F.explode(array_literal(FEATURES, "array<string>"))
    ).withColumns(
        {
            name: F.when(F.col("feature") == name, F.col(f"other.{name}")).otherwise(
                F.col(name)
            )
            for name in FEATURES
        }
    )
    correct_before, correct_after = (
        (F.col(name) == F.col("label")).cast("int")
        for name in ("before.predicted_class", "predicted_class")
    )
    probability_shift = (
        sum(F.abs(F.col(name) - F.col(f"before.{name}")) for name in ("p0", "p1", "p2"))
        / 2
    )
    importances = (
        predict_horizon(model, permuted)
        .groupBy("feature")
        .agg(
            F.round(F.avg(probability_shift), 9).alias("probability_shift"),
            F.avg(
                (F.col("predicted_class") != F.col("before.predicted_class")).cast(
                    "int"
                )
            ).alias("changed_share"),
            F.avg(
                F.when(F.col("split") == "test", correct_before - correct_after)
            ).alias("accuracy_drop"),
        )
    )
    return importances.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("probability_shift"), "feature")),
    )
