"""Feature engineering for the timing model, shared by training, scoring and streaming."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.classes import HIGH_VALUE, LOW_VALUE, MID_VALUE
from tillcast.functions.hashing import random_split
from tillcast.operators.customers import (
    GAP_COLUMNS,
    add_gap_features,
    customer_histories,
    customer_history,
    next_purchase_gap,
    recency,
    recency_per_cutoff,
    filter_scorable_customers,
)
from tillcast.operators.tiers import MEASURES, value_segments
from tillcast.runtime import materialize

VALUE_COLUMNS = (
    "recency",
    "recency_tier",
    "revenue",
    "revenue_tier",
    "frequency",
    "frequency_tier",
    "overall_score",
)
SEGMENT_FLAGS = {
    "segment_high": HIGH_VALUE,
    "segment_low": LOW_VALUE,
    "segment_mid": MID_VALUE,
}
FEATURES = (*VALUE_COLUMNS, *GAP_COLUMNS, *SEGMENT_FLAGS)
UNTIERED_FEATURES = (*MEASURES, *GAP_COLUMNS)

TEST_FRACTION = 0.2
SPLIT_SEED = 44


def encode_features(customers: DataFrame) -> DataFrame:
    """One-hot encode ``segment``. All three flags are always added, so the schema is the same for any input."""
    return customers.withColumns(
        {
            flag: (F.col("segment") == segment).cast("int")
            for flag, segment in SEGMENT_FLAGS.items()
        }
    )


def assemble_features(customers: DataFrame) -> DataFrame:
    """Add all ``FEATURES`` to customers with totals and gap features, and keep only scorable customers.

    Tiers are fitted on all customers before filtering. ``customers`` is read several times, so it should be
    materialized or cached.
    """
    return encode_features(
        filter_scorable_customers(value_segments(recency(customers)))
    )


def train_test_split(
    customers: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``split`` column by hashing the customer ID, so assignments are stable across runs."""
    return customers.withColumn(
        "split", random_split(test_fraction, seed, "customer_id")
    )


def feature_snapshots(purchases: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute the ``UNTIERED_FEATURES`` and ``label`` as of each ``cutoff`` in a single scan."""
    snapshots = recency_per_cutoff(
        materialize(add_gap_features(customer_histories(purchases, cutoffs)))
    )
    labelled = next_purchase_gap(filter_scorable_customers(snapshots))
    return labelled.select("cutoff", "customer_id", *UNTIERED_FEATURES, "label")


def timing_features(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Compute each customer's features as of ``cutoff``, with their ``label`` and ``split``, in a single scan."""
    customers = materialize(add_gap_features(customer_history(purchases, cutoff)))
    return train_test_split(next_purchase_gap(assemble_features(customers)))
