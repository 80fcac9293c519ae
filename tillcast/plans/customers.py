"""Customer queries: RFM metrics, purchase gaps, value segments, and the features and labels derived from them."""

from calendar import monthrange
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.classes import SEGMENTS
from tillcast.functions.literals import array_literal
from tillcast.operators import customers
from tillcast.operators.features import FEATURES, feature_snapshots, train_test_split
from tillcast.operators.tiers import MEASURES, tier_profiles, value_segments
from tillcast.plans.defaults import (
    PREVIOUS_QUARTER_END,
    RUN_DATE,
    load_timing_features,
    load_past_purchases,
    load_purchases,
)
from tillcast.runtime import run_concurrently, materialize

SNAPSHOT_DATES = [
    date(2022, month, monthrange(2022, month)[1]) for month in range(4, 10)
]


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and revenue as of the run date."""
    totals = materialize(
        customers.customer_totals(load_past_purchases(spark, data_dir))
    )
    return customers.recency(totals).select(*customers.RFM_COLUMNS)


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer and purchase date, compute the days since each of the three previous purchase dates."""
    return customers.purchase_gaps(load_past_purchases(spark, data_dir))


def customer_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase gap features for customers with at least four purchase days."""
    history = customers.span_totals(
        customers.purchase_spans(load_past_purchases(spark, data_dir))
    )
    return customers.filter_scorable_customers(
        customers.add_gap_features(history)
    ).select(*customers.RHYTHM_COLUMNS)


def next_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each customer's last purchase as of the run date to their next, and the class label."""
    labelled = customers.next_purchase_gap(
        customers.customer_history(load_purchases(spark, data_dir), RUN_DATE)
    )
    return labelled.select(
        "customer_id", "last_date", "next_date", "next_purchase_days", "label"
    )


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer recency, frequency and revenue tiers, and a value segment based on their sum."""
    return value_segments(customer_rfm(spark, data_dir)).drop("last_date")


def rfm_tier_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, bounds and mean of each RFM tier."""
    return tier_profiles(customer_value_segments(spark, data_dir))


def timing_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 timing model features for every scorable customer."""
    return load_timing_features(spark, data_dir).select("customer_id", *FEATURES)


def split_training_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to an 80/20 train/test split for the timing model."""
    return train_test_split(
        customer_gap_features(spark, data_dir).select("customer_id")
    )


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM metrics, gap features and label as of six month ends, in a single scan."""
    return feature_snapshots(load_purchases(spark, data_dir), SNAPSHOT_DATES)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's value segment change over the last quarter. Tiers are fitted separately per date."""
    cutoffs = (PREVIOUS_QUARTER_END, RUN_DATE)
    histories = materialize(
        customers.customer_histories(
            load_past_purchases(spark, data_dir), cutoffs
        ).drop("dates")
    )
    compared_cols = (*MEASURES, "segment")

    def segments_as_of(cutoff: date) -> DataFrame:
        history = histories.filter(F.col("cutoff") == cutoff)
        return value_segments(customers.recency(history)).select(
            "customer_id", *compared_cols
        )

    def segment_rank(segment_col: str) -> Column:
        return F.array_position(
            array_literal(SEGMENTS, "array<string>"), F.col(segment_col)
        )

    previous, current = run_concurrently(
        spark, *[partial(segments_as_of, cutoff) for cutoff in cutoffs]
    )
    rank_delta = segment_rank("segment") - segment_rank("old_segment")
    movement = (
        F.when(rank_delta.isNull(), "new")
        .when(rank_delta > 0, "up")
        .when(rank_delta < 0, "down")
        .otherwise("same")
    )
    rename_map = {name: f"old_{name}" for name in compared_cols}
    joined = current.join(
        previous.withColumnsRenamed(rename_map), "customer_id", "left"
    )
    return joined.select(
        "customer_id", *rename_map.values(), *compared_cols, movement.alias("movement")
    )
