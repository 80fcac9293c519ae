"""Vectorised menu ranking over Arrow batches of customers, avoiding Spark's interpreted higher-order functions."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.scores import RANK_DECIMALS, SLOT_BITS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_STEP = 100_000
EXCLUDED_SORT_KEY = np.iinfo(np.int64).max


def _sort_keys(slots: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Compute the same integer sort keys as ``rank_slots``."""
    return slots - (
        np.floor(scores * 10.0**RANK_DECIMALS + 0.5).astype(np.int64) << SLOT_BITS
    )


@dataclass(frozen=True)
class BatchRanker:
    """Vectorised ``Recommender`` ranking. It performs the same operations, so scores and ties are bit-identical.

    Attributes:
        shifts: Co-cluster offsets, indexed by customer cluster and slot.
        product_clusters: Trait cluster of the item in each slot.
        rated_slots: Slots eligible to be recommended as new items.
        content_ratio: Weight of the affinity in a new item's score.
        new_items: Maximum number of new items, or ``None`` for no limit.
        new_only: Whether to exclude previously purchased items.
        size: Maximum total number of items, or ``None`` for no limit.
    """

    shifts: list[list[float]]
    product_clusters: list[int]
    rated_slots: list[int]
    content_ratio: float
    new_items: int | None
    new_only: bool
    size: int | None

    def slots(self) -> Column:
        """Return each cluster-assigned customer's recommended slots, highest score first."""
        chunk_size = max(1, PAIRS_PER_STEP // max(1, len(self.product_clusters)))

        @F.arrow_udf("array<int>")
        def best_slots(*columns: pa.Array) -> pa.Array:
            starts = range(0, len(columns[0]), chunk_size)
            return pa.concat_arrays(
                [
                    self._rank(*[column.slice(start, chunk_size) for column in columns])
                    for start in starts
                ]
            )

        return best_slots(
            "customer_mean",
            "customer_cluster",
            "affinities",
            "rates.slot",
            "rates.rate",
        )

    def _rank(
        self,
        means: pa.Array,
        clusters: pa.Array,
        affinities: pa.Array,
        purchased_slots: pa.Array,
        rates: pa.Array,
    ) -> pa.Array:
        num_customers = len(means)
        rated_slots = np.array(self.rated_slots, int)
        predicted_rates = (
            means.to_numpy(zero_copy_only=False)[:, None]
            + np.array(self.shifts)[:, rated_slots][clusters.to_numpy()]
        )
        item_affinities = (
            affinities.flatten()
            .to_numpy()
            .reshape(num_customers, -1)[
                :, np.array(self.product_clusters, int)[rated_slots]
            ]
        )
        scores = (
            np.fmin(np.fmax(predicted_rates, 0.0), 1.0) * (1.0 - self.content_ratio)
            + item_affinities * self.content_ratio
        )
        purchased_indices = (
            np.arange(num_customers).repeat(purchased_slots.value_lengths().to_numpy()),
            purchased_slots.flatten().to_numpy(),
        )

        new_keys, purchased_keys = np.full(
            (2, num_customers, len(self.product_clusters)), EXCLUDED_SORT_KEY
        )
        new_keys[:, rated_slots] = _sort_keys(rated_slots, scores)
        new_keys[purchased_indices] = EXCLUDED_SORT_KEY
        if not self.new_only:
            purchased_keys[purchased_indices] = _sort_keys(
                purchased_indices[1], rates.flatten().to_numpy()
            )
        top_keys = np.sort(
            np.hstack([np.sort(new_keys)[:, : self.new_items], purchased_keys])
        )[:, : self.size]
        is_included = top_keys != EXCLUDED_SORT_KEY
        offsets = np.append(0, is_included.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, (top_keys[is_included] & (2**SLOT_BITS - 1)).astype(np.int32)
        )
