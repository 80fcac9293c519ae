"""Next-purchase timing plans: training, scoring and evaluating the timing model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.classes import horizon_class
from tillcast.jobs.timing import (
    load_model,
    publish_model,
    score_next_purchase,
    train_next_purchase,
)
from tillcast.jobs.timing_runs import TimingRuns
from tillcast.operators.classifier import fit_on_train_split, predict_horizon
from tillcast.operators.customers import (
    add_gap_features,
    customer_history,
    next_purchase_gap,
    filter_scorable_customers,
)
from tillcast.operators.features import (
    UNTIERED_FEATURES,
    feature_snapshots,
    timing_features,
)
from tillcast.operators.timing_metrics import (
    calibration,
    classifier_accuracy,
    confusion_matrix,
    cross_validate,
    feature_drift,
    permutation_importance,
)
from tillcast.plans.defaults import (
    PREVIOUS_QUARTER_END,
    RUN_DATE,
    load_timing_features,
    load_past_purchases,
    predictions_in,
    load_purchases,
)
from tillcast.runtime import run_concurrently, work_folder
from tillcast.sources.tables import Tables


def train_timing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the timing model, and return each customer's true and predicted class."""
    predictions_df = train_next_purchase(
        Tables.in_folder(spark, data_dir), RUN_DATE, work_folder(spark, "timing-model")
    )
    return predictions_df.select("customer_id", "label", "split", "predicted_class")


def tune_timing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the timing model, and return its probabilities and the losses used to tune the round count."""
    predictions_df = train_next_purchase(
        Tables.in_folder(spark, data_dir), RUN_DATE, work_folder(spark, "timing-model")
    )
    tuning_cols = ("is_validation", "trial_losses", "rounds")
    return predictions_df.select(
        "customer_id",
        "label",
        "split",
        *tuning_cols,
        "predicted_class",
        "p0",
        "p1",
        "p2",
    )


def score_purchase_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's next-purchase window with a saved model, and return the written predictions."""
    work_dir = work_folder(spark, "timing")
    return score_next_purchase(
        Tables.in_folder(spark, data_dir),
        RUN_DATE,
        f"{work_dir}/model",
        f"{work_dir}/predictions",
    )


def timing_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score every run with a valid training cutoff and run date, and return the written predictions."""
    runs = TimingRuns(
        Tables.in_folder(spark, data_dir), work_folder(spark, "timing-runs")
    )
    runs.train()
    runs.score()
    value_cols = (
        "recency",
        "frequency",
        "revenue",
        "day_diff_mean",
        "training_label",
        "predicted_class",
        "next_purchase",
    )
    return runs.predictions().select(
        "run_name", "customer_id", "cutoff", "run_date", *value_cols
    )


def timing_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and overall accuracy on the train and test splits."""
    return classifier_accuracy(predictions_in(spark, data_dir))


def timing_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the calibration of class probabilities on the test split, so they can be used to size campaigns."""
    return calibration(predictions_in(spark, data_dir).filter(F.col("split") == "test"))


def timing_out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run-date confusion matrix of a model trained at the previous quarter end, without later-than-run-date data."""
    model_dir = work_folder(spark, "timing-model")

    def train() -> None:
        publish_model(
            timing_features(load_past_purchases(spark, data_dir), PREVIOUS_QUARTER_END),
            model_dir,
        )

    _, features_df = run_concurrently(
        spark, train, lambda: load_timing_features(spark, data_dir)
    )
    return confusion_matrix(predict_horizon(load_model(spark, model_dir), features_df))


def timing_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's out-of-fold class probabilities from five-fold cross-validation."""
    predictions_df = cross_validate(load_timing_features(spark, data_dir))
    return predictions_df.select(
        "customer_id", "label", "fold", "predicted_class", "p0", "p1", "p2"
    )


def timing_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance: how much the predictions change when each is permuted."""
    features_df = load_timing_features(spark, data_dir)
    return permutation_importance(fit_on_train_split(features_df), features_df)


def timing_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the non-tier features over the last quarter, to detect when a model needs retraining."""
    snapshots_df = feature_snapshots(
        load_past_purchases(spark, data_dir), (PREVIOUS_QUARTER_END, RUN_DATE)
    )
    return feature_drift(snapshots_df, UNTIERED_FEATURES, PREVIOUS_QUARTER_END)


def cadence_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the baseline that predicts customers return after their mean purchase gap."""
    history_df = customer_history(load_purchases(spark, data_dir), RUN_DATE)
    customers_df = next_purchase_gap(
        filter_scorable_customers(add_gap_features(history_df))
    )
    confusion_df = confusion_matrix(
        customers_df.withColumn("rule_class", horizon_class(F.col("day_diff_mean"))),
        "rule_class",
    )
    return confusion_df.withColumn(
        "label_share", F.try_divide("customers", "label_total")
    ).drop("label_total")
