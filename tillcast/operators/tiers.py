"""Assign ordered tiers using one-dimensional k-means, run to convergence in a few passes over the customers.

In one dimension, a clustering is defined by a list of cut points. Each pass builds a histogram in Spark, with
finer bins near the current cut points, and then runs Lloyd iterations on the bins. The fit has converged when
no bin straddles a cut point, since the binned solution is then exact. The number of bins depends only on the
range of the values, not on the number of customers.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.classes import value_segment
from tillcast.functions.literals import array_literal
from tillcast.functions.numbers import deterministic_sum

TIERS = 3
MAX_PASSES = 50
MAX_LLOYD_STEPS = 1000

# A bin's width is about 1% of its distance from a cut point, down to a distance of FINEST_DISTANCE.
BINS_PER_LOG_UNIT = 100
FINEST_DISTANCE = 1e-6

HIGHER_IS_BETTER = {"recency": False, "frequency": True, "revenue": True}
MEASURES = tuple(HIGHER_IS_BETTER)


class _Histogram(NamedTuple):
    """Non-overlapping bins in ascending order."""

    lowest: np.ndarray
    highest: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


def _histograms(
    df: DataFrame, anchors: dict[str, list[float]]
) -> dict[str, _Histogram]:
    """Build a histogram for each column in ``anchors`` in one job, binning by log distance from its anchor points."""

    def log_distance(anchor: Column) -> Column:
        distance = F.col("value") - anchor
        return F.signum(distance) * F.ceil(
            BINS_PER_LOG_UNIT * F.log1p(F.abs(distance) / FINEST_DISTANCE)
        )

    values = F.array(*[F.col(name).cast("double") for name in anchors])
    measure_anchors = array_literal(list(anchors.values()), "array<array<double>>")[
        F.col("measure")
    ]
    bin_rows = (
        df.select(F.posexplode(values).alias("measure", "value"))
        .filter(F.abs("value") < np.inf)
        .groupBy("measure", F.transform(measure_anchors, log_distance).alias("bin"))
        .agg(
            F.min("value"),
            F.max("value"),
            F.count("*"),
            deterministic_sum(F.col("value")),
        )
        .drop("bin")
        .collect()
    )
    bin_stats = np.array(sorted(bin_rows), dtype=float).reshape(-1, 5)
    return {
        name: _Histogram(*bin_stats[bin_stats[:, 0] == index, 1:].T)
        for index, name in enumerate(anchors)
    }


def _optimal_bin_clusters(bins: _Histogram, k: int) -> np.ndarray:
    """Return the cluster label of each bin that minimizes total squared error, using dynamic programming."""
    num_bins = len(bins.counts)
    cum_counts = np.concatenate([[0.0], np.cumsum(bins.counts)])
    cum_sums = np.concatenate([[0.0], np.cumsum(bins.sums)])
    cum_sums -= cum_counts * (cum_sums[-1] / cum_counts[-1])

    # explained_ss[c, end]: the maximum sum of squares explained by c clusters over the first `end` bins.
    explained_ss = np.full((k + 1, num_bins + 1), -np.inf)
    explained_ss[0, 0] = 0.0
    last_start = np.zeros((k + 1, num_bins + 1), dtype=int)
    for end in range(1, num_bins + 1):
        scores = explained_ss[:-1, :end] + (cum_sums[end] - cum_sums[:end]) ** 2 / (
            cum_counts[end] - cum_counts[:end]
        )
        explained_ss[1:, end], last_start[1:, end] = scores.max(axis=1), scores.argmax(
            axis=1
        )

    labels = np.zeros(num_bins, dtype=int)
    end = num_bins
    for num_clusters in range(min(k, num_bins), 0, -1):
        start = last_start[num_clusters, end]
        labels[start:end], end = num_clusters - 1, start
    return labels


def _refine_clusters(bins: _Histogram, cuts: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd iterations on the bins, reinitializing from the optimal split whenever a cluster is empty."""
    means = np.clip(bins.sums / bins.counts, bins.lowest, bins.highest)
    for _ in range(MAX_LLOYD_STEPS):
        labels = np.searchsorted(cuts, means)
        if len(np.unique(labels)) < k:
            labels = _optimal_bin_clusters(bins, k)
        centroids = np.bincount(labels, means * bins.counts) / np.bincount(
            labels, bins.counts
        )
        previous_cuts = cuts
        cuts = (centroids[:-1] + centroids[1:]) / 2
        if np.array_equal(previous_cuts, cuts):
            break
    return cuts


def fit_tier_cuts(
    df: DataFrame, columns: Sequence[str], k: int = TIERS
) -> dict[str, list[float]]:
    """Cluster each column independently into ``k`` tiers, or fewer if it has fewer than ``k`` distinct values.

    Returns each column's cut points in ascending order; a value equal to a cut point falls in the lower interval.
    ``df`` is scanned once per pass, so it should be materialized.
    """
    cuts = {name: np.array([]) for name in columns}
    anchors = {name: [0.0] for name in columns}
    for _ in range(MAX_PASSES):
        histograms, anchors = _histograms(df, anchors), {}
        for name, bins in histograms.items():
            if len(bins.counts) == 0:
                continue
            cuts[name] = _refine_clusters(bins, cuts[name], k)
            is_splittable = bins.lowest < bins.highest
            if len(bins.counts) < k and is_splittable.any():
                anchors[name] = bins.lowest.tolist()
            elif (
                np.searchsorted(cuts[name], bins.lowest)
                != np.searchsorted(cuts[name], bins.highest)
            ).any():
                anchors[name] = cuts[name].tolist()
        if not anchors:
            return {name: values.tolist() for name, values in cuts.items()}
    raise RuntimeError(
        f"The tiers of {', '.join(anchors)} did not settle in {MAX_PASSES} passes."
    )


def assign_tier(value: Column, cuts: Sequence[float], ascending: bool) -> Column:
    """Return the zero-based tier of ``value``. Tiers are ordered by mean, increasing if ``ascending``."""
    cuts_below = sum(((value > cut).cast("int") for cut in cuts), F.lit(0))
    return cuts_below if ascending else len(cuts) - cuts_below


def value_segments(customers: DataFrame) -> DataFrame:
    """Fit and add recency, frequency and revenue (RFM) tiers, their sum ``overall_score``, and its ``segment``."""
    cuts = fit_tier_cuts(customers, MEASURES)
    tiers = {
        f"{name}_tier": assign_tier(F.col(name), cuts[name], HIGHER_IS_BETTER[name])
        for name in MEASURES
    }
    scored = customers.withColumns(tiers).withColumn(
        "overall_score", sum(map(F.col, tiers))
    )
    return scored.withColumn("segment", value_segment(F.col("overall_score")))


def tier_profiles(segments: DataFrame) -> DataFrame:
    """Compute the customer count and the min, max and mean value for each measure and tier."""
    measures = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"{name}_tier").alias("tier"),
            F.col(name).alias("value"),
        )
        for name in MEASURES
    ]
    return (
        segments.select(F.inline(F.array(*measures)))
        .groupBy("measure", "tier")
        .agg(
            F.count("*").alias("customers"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (deterministic_sum(F.col("value")) / F.count("*")).alias("mean_value"),
        )
    )
