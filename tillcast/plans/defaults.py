"""Default settings and shared loading and fitting helpers for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.classifier import fit_on_train_split, predict_horizon
from tillcast.operators.features import timing_features
from tillcast.operators.lines import is_history, menu_lines, project_purchases
from tillcast.operators.recommender import RecommenderFit, fit_recommender
from tillcast.operators.timing_metrics import cross_validate
from tillcast.runtime import run_concurrently
from tillcast.settings import Settings
from tillcast.sources.tables import Tables

RUN_DATE = date(2022, 9, 30)
PREVIOUS_QUARTER_END = date(2022, 6, 30)
NEXT_MONTH_END = date(2022, 10, 31)
FEED_END = date(2023, 1, 31)
MONTHLY_DECAY = 0.05
EXAMPLE_DAYPART = "Breakfast"
SETTINGS = Settings(RUN_DATE)


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all purchases."""
    return project_purchases(Tables.in_folder(spark, data_dir).lines)


def load_past_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchases on or before the run date."""
    return load_purchases(spark, data_dir).filter(is_history(RUN_DATE))


def load_timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the timing features and labels as of the run date."""
    return timing_features(load_purchases(spark, data_dir), RUN_DATE)


def predictions_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the timing model on the training split and return the run date's features with its predictions."""
    features = load_timing_features(spark, data_dir)
    return predict_horizon(fit_on_train_split(features), features)


def load_menu_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all menu lines."""
    tables = Tables.in_folder(spark, data_dir)
    return menu_lines(tables.lines, tables.traits)


def load_menu_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load menu lines on or before the run date."""
    return load_menu_lines(spark, data_dir).filter(is_history(RUN_DATE))


def fit_default_recommender(spark: SparkSession, data_dir: str) -> RecommenderFit:
    """Fit the recommender with the default settings."""
    tables = Tables.in_folder(spark, data_dir)
    return fit_recommender(tables.lines, tables.traits, SETTINGS)


def fit_recommender_and_predict_timing(
    spark: SparkSession, data_dir: str, out_of_fold: bool = False
) -> tuple[RecommenderFit, DataFrame]:
    """Fit the recommender and compute timing predictions concurrently.

    With ``out_of_fold``, no customer is scored by a model trained on their future purchases, which prevents
    label leakage in backtests.
    """

    def predict() -> DataFrame:
        return (
            cross_validate(load_timing_features(spark, data_dir))
            if out_of_fold
            else predictions_in(spark, data_dir)
        )

    fit, predictions = run_concurrently(
        spark, lambda: fit_default_recommender(spark, data_dir), predict
    )
    return fit, predictions
