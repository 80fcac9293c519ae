"""Collaborative filtering for the recommender: co-clustering of customers and items (George and Merugu, 2005).

The estimate for a customer-item pair is the mean rate of its co-cluster, plus the customer's and the item's offsets
from their cluster means. Every term except the customer's mean depends only on the customer's cluster and the item;
this module calls the sum of those terms the *shift*.

A customer's best cluster can be computed from their own row and the shift matrix, so assignments are never stored or
joined. Rates are cached on the executors in blocks. Each epoch is one pass over the blocks and returns three sums per
customer cluster and item, which are sufficient to reassign the items and compute the next shifts.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillcast.functions.hashing import assign_random_group
from tillcast.functions.literals import array_literal
from tillcast.functions.numbers import HIGH_PART_SCALE, LOW_PART_SCALE, clip_to_unit
from tillcast.operators.frames import evaluate_once
from tillcast.runtime import cache_and_checkpoint, compute_iterative_task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CUSTOMER_CLUSTERS = 3
ITEM_CLUSTERS = 3
EPOCHS = 20
MIN_CUSTOMERS_PER_TASK = 10_000
BLOCK_CUSTOMERS = 20_000
# Maximum fan-in of the tree aggregation. With more tasks, partial sums are merged on the executors first.
MAX_SUMS_PER_MERGE = 32

MATRIX_TYPE = "array<array<double>>"


@dataclass(frozen=True)
class CoClusters:
    """A fitted co-clustering model. Item lists are indexed by menu slot, and shifts by customer cluster and slot.

    ``placing_shifts`` are the shifts used to assign customers in the last epoch; ``shifts`` are recomputed from
    the resulting clusters.
    """

    customers: int
    overall_mean: float
    item_ratings: list[int]
    item_means: list[float]
    item_clusters: list[int]
    item_cluster_means: list[float]
    customer_cluster_means: list[float]
    placing_shifts: list[list[float]]
    shifts: list[list[float]]

    @property
    def rated_slots(self) -> list[int]:
        """The slots of items rated by at least one customer."""
        return [
            slot for slot, num_ratings in enumerate(self.item_ratings) if num_ratings
        ]

    def place(self, customers: DataFrame, rates: Column) -> DataFrame:
        """Add ``customer_mean`` and ``customer_cluster``. Also works for customers not seen during training."""
        with_means = _with_customer_mean(customers, rates)
        return evaluate_once(
            with_means,
            customer_cluster=_best_cluster(
                array_literal(self.placing_shifts, MATRIX_TYPE)
            ),
        )

    def estimate(self, slot: Column) -> Column:
        """Estimate the rate of the item in ``slot``, clipped to [0, 1]. Requires the columns added by ``place``."""
        return clip_to_unit(
            F.col("customer_mean")
            + array_literal(self.shifts, MATRIX_TYPE)[F.col("customer_cluster")][slot]
        )

    def mean_offset_estimate(self, slot: Column) -> Column:
        """Return the baseline ``estimate`` with one customer cluster and one item cluster. Call ``place`` first."""
        return clip_to_unit(
            F.col("customer_mean") + self.item_mean(slot) - self.overall_mean
        )

    def item_mean(self, slot: Column) -> Column:
        """Return the mean rate of the item in ``slot``."""
        return array_literal(self.item_means, "array<double>")[slot]

    def item_cluster(self, slot: Column) -> Column:
        """Return the cluster of the item in ``slot``."""
        return array_literal(self.item_clusters, "array<int>")[slot]


def _with_customer_mean(customers: DataFrame, rates: Column) -> DataFrame:
    total = F.aggregate("rates", F.lit(0.0), lambda acc, rating: acc + rating["rate"])
    return evaluate_once(
        evaluate_once(customers, rates=rates),
        customer_mean=F.try_divide(total, F.size("rates")),
    )


def _best_cluster(shifts: Column) -> Column:
    """Return the cluster that minimizes the squared error of the customer's ``rates``. Ties go to the lowest index."""

    def score_cluster(cluster_shifts: Column, cluster: Column) -> Column:
        error = F.aggregate(
            "rates",
            F.lit(0.0),
            lambda acc, rating: acc
            + F.pow(
                rating["rate"]
                - F.col("customer_mean")
                - cluster_shifts[rating["slot"]],
                2,
            ),
        )
        return F.struct(error.alias("error"), cluster.alias("cluster"))

    return F.array_min(F.transform(shifts, score_cluster))["cluster"]


class _ClusterStats(NamedTuple):
    """Sufficient statistics per customer cluster and item: rate count, sum of rates and sum of customer means."""

    counts: np.ndarray
    rates: np.ndarray
    customer_means: np.ndarray


# A batch of customers: (rate count per customer, initial cluster per customer, flattened slots, flattened rates).
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _pack_blocks(rows: Iterable[Row]) -> Iterator[_Block]:
    """Pack customer rows of (initial cluster, rated slots, rates) into blocks."""
    for batch in batched(rows, BLOCK_CUSTOMERS):
        initial_clusters, slots, rates = zip(*batch)
        yield (
            np.fromiter(map(len, slots), np.int32),
            np.array(initial_clusters, np.int32),
            np.fromiter(chain.from_iterable(slots), np.int32),
            np.fromiter(chain.from_iterable(rates), float),
        )


def _block_sums(
    shape: tuple[int, int], shifts: np.ndarray | None, block: _Block
) -> np.ndarray:
    """Compute a block's rate count, sum of rates and sum of customer means per customer cluster and item.

    Both sums are split into high and low integer parts, as in ``deterministic_sum``. Each customer's rates are summed
    in array order, so the cluster assignments match ``_best_cluster`` exactly.
    """
    rate_counts, clusters, slots, rates = block
    customer_indices = np.arange(len(rate_counts)).repeat(rate_counts)
    means = (np.bincount(customer_indices, rates) / rate_counts).repeat(rate_counts)
    if shifts is not None:
        clusters = np.argmin(
            [
                np.bincount(
                    customer_indices, (rates - means - cluster_shifts.take(slots)) ** 2
                )
                for cluster_shifts in shifts
            ],
            axis=0,
        )
    parts = [None]
    for scaled in rates * HIGH_PART_SCALE, means * HIGH_PART_SCALE:
        high = np.rint(scaled)
        parts += [high, np.rint((scaled - high) * LOW_PART_SCALE)]
    flat_indices = np.ravel_multi_index((clusters.repeat(rate_counts), slots), shape)
    return np.array(
        [
            np.bincount(flat_indices, part, math.prod(shape)).reshape(shape)
            for part in parts
        ]
    )


def _aggregate_cluster_stats(
    blocks: RDD, shape: tuple[int, int], shifts: np.ndarray | None
) -> _ClusterStats:
    """Aggregate statistics in one pass, assigning customers by ``shifts``, or to their initial clusters if None."""
    agg_depth = max(
        1, math.ceil(math.log(max(blocks.getNumPartitions(), 1), MAX_SUMS_PER_MERGE))
    )
    sums = blocks.map(partial(_block_sums, shape, shifts)).treeAggregate(
        np.zeros((5, *shape)), np.add, np.add, agg_depth
    )
    return _ClusterStats(
        sums[0], *(sums[1::2] + sums[2::2] / LOW_PART_SCALE) / HIGH_PART_SCALE
    )


class _ClusterMeans:
    """Mean rates for a given assignment of customers and items. Empty groups fall back to the overall mean."""

    def __init__(self, stats: _ClusterStats, item_clusters: np.ndarray, item_k: int):
        self.overall = stats.rates.sum() / max(stats.counts.sum(), 1)
        membership = np.eye(item_k)[item_clusters]
        cocluster_rates = stats.rates @ membership
        cocluster_counts = stats.counts @ membership
        self.items = self._mean(stats.rates.sum(axis=0), stats.counts.sum(axis=0))
        self.customer_clusters = self._mean(
            cocluster_rates.sum(axis=1), cocluster_counts.sum(axis=1)
        )
        self.item_clusters = self._mean(
            cocluster_rates.sum(axis=0), cocluster_counts.sum(axis=0)
        )
        cocluster_means = self._mean(cocluster_rates, cocluster_counts)
        self.block_offsets = (
            cocluster_means - self.customer_clusters[:, None] - self.item_clusters
        )
        self.shifts = self.items + self.block_offsets[:, item_clusters]

    def _mean(self, rates: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, rates / np.maximum(counts, 1), self.overall)

    def best_item_clusters(self, stats: _ClusterStats) -> np.ndarray:
        """Return the cluster that minimizes each item's squared error, omitting the term common to all clusters."""
        residuals = stats.rates - stats.customer_means - stats.counts * self.items
        return (
            stats.counts.T @ self.block_offsets**2
            - 2 * residuals.T @ self.block_offsets
        ).argmin(axis=1)


def fit_coclustering(
    customers: DataFrame,
    rates: Column,
    num_slots: int,
    customer_k: int = CUSTOMER_CLUSTERS,
    item_k: int = ITEM_CLUSTERS,
    epochs: int = EPOCHS,
    seed: int = 0,
) -> CoClusters:
    """Co-cluster customers and items from a seeded random initialization.

    Each epoch reassigns the customers and then the items, both using the means from before the epoch. With one
    customer cluster and one item cluster, the estimate reduces to customer mean + item mean - overall mean.

    Args:
        customers: One row per ``customer_id``. It is read twice, so it should be materialized.
        rates: Array of (``slot``, ``rate``) structs for the customer's rated items. Unrated items are missing, not 0.
        num_slots: Number of items on the menu.
        customer_k: Number of customer clusters.
        item_k: Number of item clusters.
        epochs: Maximum number of epochs. Training stops early on convergence.
        seed: Random seed for the initial cluster assignments.
    """
    item_clusters = np.random.default_rng(seed).integers(item_k, size=num_slots)
    initial_cluster = assign_random_group(customer_k, seed, "customer_id").alias(
        "start"
    )
    spark = customers.sparkSession
    with_rates = evaluate_once(customers, rates=rates).filter(F.size("rates") > 0)
    num_partitions = compute_iterative_task_count(
        spark, customers.count(), MIN_CUSTOMERS_PER_TASK
    )
    repartitioned = with_rates.select(
        initial_cluster, "rates.slot", "rates.rate"
    ).repartition(num_partitions)
    blocks = cache_and_checkpoint(spark, repartitioned.rdd.mapPartitions(_pack_blocks))
    try:
        customer_count = blocks.map(lambda block: len(block[0])).sum()
        compute_stats = partial(
            _aggregate_cluster_stats, blocks, (customer_k, num_slots)
        )
        stats = compute_stats(None)
        previous_means = means = _ClusterMeans(stats, item_clusters, item_k)
        for _ in range(epochs):
            previous_means = means
            stats = compute_stats(previous_means.shifts)
            previous_clusters, item_clusters = (
                item_clusters,
                previous_means.best_item_clusters(stats),
            )
            means = _ClusterMeans(stats, item_clusters, item_k)
            if np.array_equal(previous_clusters, item_clusters) and np.array_equal(
                previous_means.shifts, means.shifts
            ):
                break
    finally:
        blocks.unpersist()
    return CoClusters(
        customers=customer_count,
        overall_mean=float(means.overall),
        item_ratings=stats.counts.sum(axis=0).astype(int).tolist(),
        item_means=means.items.tolist(),
        item_clusters=item_clusters.tolist(),
        item_cluster_means=means.item_clusters.tolist(),
        customer_cluster_means=means.customer_clusters.tolist(),
        placing_shifts=previous_means.shifts.tolist(),
        shifts=means.shifts.tolist(),
    )
