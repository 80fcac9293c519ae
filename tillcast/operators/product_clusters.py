"""K-means clustering of menu items by their traits.

The model is fitted on all distinct trait vectors, each weighted by its item count. Initialization uses k-means||
oversampling (Bahmani et al., 2012): each of a few passes samples several times as many candidates as there are
clusters, favouring vectors far from earlier candidates. The candidates, weighted by the number of items nearest to
them, form a fixed-size summary that k-means++ reduces to initial centres. The best few initializations then run
Lloyd iterations over all vectors, sharing one aggregation per iteration, and the run with the lowest sum of squared
distances is selected.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.hashing import open_unit_hash
from tillcast.functions.literals import array_literal
from tillcast.functions.numbers import deterministic_sum
from tillcast.operators.catalogue import trait_names, trait_vectors
from tillcast.runtime import materialize, compute_task_count

PRODUCT_CLUSTERS = 10
SEEDING_PASSES = 3
CANDIDATES_PER_CLUSTER_AND_PASS = 3
SEEDING_TRIALS = 40
RUNS = 3
MAX_STEPS = 300
MIN_VECTORS_PER_TASK = 500

Centres = list[list[float]]


def _nearest_centre(centres: Column) -> Column:
    """Generate the ``squared_distance`` and ``cluster_id`` of the nearest centre, breaking ties by lowest index."""

    def distance_struct(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(
            "traits", centre, lambda trait, mean: (trait - mean) * (trait - mean)
        )
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(
            squared_distance.alias("squared_distance"), index.alias("cluster_id")
        )

    return F.inline_outer(F.array(F.array_min(F.transform(centres, distance_struct))))


def _explode_runs(vectors: DataFrame, runs: dict[int, Centres]) -> DataFrame:
    rows = [{"run": run, "centres": centres} for run, centres in runs.items()]
    return vectors.select(
        "*",
        F.inline(
            array_literal(rows, "array<struct<run int, centres array<array<double>>>>")
        ),
    )


def _assign_clusters(vectors: DataFrame, centres: Centres) -> DataFrame:
    return vectors.select(
        "*", _nearest_centre(array_literal(centres, "array<array<double>>"))
    )


def _oversample_candidates(
    vectors: DataFrame, samples_per_pass: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate centres and the number of items nearest to each.

    Each pass samples without replacement in proportion to weight times squared distance, by taking the vectors
    with the highest ratio of that product to an exponential variate.
    """
    sampling_weight = F.col("weight") * F.coalesce("squared_distance", F.lit(1.0))
    candidates = []
    for pass_index in range(SEEDING_PASSES):
        priority = sampling_weight / -F.log(
            open_unit_hash(seed, F.lit(pass_index), "traits")
        )
        ranked = (
            _assign_clusters(vectors, candidates)
            .filter(sampling_weight > 0)
            .orderBy(priority.desc(), "traits")
        )
        candidates += [row.traits for row in ranked.limit(samples_per_pass).collect()]
    cluster_ids, weights = zip(
        *sorted(
            _assign_clusters(vectors, candidates)
            .groupBy("cluster_id")
            .sum("weight")
            .collect()
        )
    )
    return np.array(candidates)[list(cluster_ids)], np.array(weights)


def _run_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Centres]:
    """Run weighted k-means++ (Arthur and Vassilvitskii, 2007) once and return the cost and the sorted centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(candidates[:, None] - centres).sum(axis=2)

    selected_indices, sampling_weights = [], weights
    for _ in range(k):
        selected_indices.append(
            (sampling_weights / rng.exponential(size=len(sampling_weights))).argmax()
        )
        sampling_weights = weights * squared_distances(
            candidates[selected_indices]
        ).min(axis=1)
    centres, cost = candidates[selected_indices], np.inf
    while (new_cost := weights @ squared_distances(centres).min(axis=1)) < cost:
        member_weights = weights * (
            squared_distances(centres).argmin(axis=1) == np.arange(k)[:, None]
        )
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        centres, cost = (
            np.divide(
                member_weights @ candidates,
                cluster_weights,
                out=centres,
                where=cluster_weights > 0,
            ),
            new_cost,
        )
    return cost, sorted(centres.tolist())


def _init_centres(
    vectors: DataFrame, k: int, runs: int, seed: int
) -> dict[int, Centres]:
    weighted_candidates = _oversample_candidates(
        vectors, CANDIDATES_PER_CLUSTER_AND_PASS * k, seed
    )
    rng = np.random.default_rng(seed)
    trials = sorted(
        _run_kmeans_plus_plus(*weighted_candidates, k, rng)
        for _ in range(max(SEEDING_TRIALS, runs))
    )
    return {run: centres for run, (_, centres) in enumerate(trials[:runs])}


def _find_farthest_vector(vectors: DataFrame, centres: Centres) -> list[float]:
    return (
        _assign_clusters(vectors, centres)
        .agg(F.max(F.struct("squared_distance", "traits"))["traits"])
        .first()[0]
    )


def _fit_best_centres(vectors: DataFrame, active_runs: dict[int, Centres]) -> Centres:
    """Run Lloyd iterations until every run converges, and return the centres with the lowest cost.

    An empty cluster is reinitialized to the vector farthest from its nearest centre.
    """
    nearest_centre = _nearest_centre(F.col("centres"))
    exploded_traits = F.posexplode("traits")
    weight = F.col("weight")
    aggs = deterministic_sum(weight * F.col("col")) / F.sum(weight), deterministic_sum(
        weight * F.col("squared_distance")
    )
    converged_runs = []
    for _ in range(MAX_STEPS):
        assignments = (
            _explode_runs(vectors, active_runs)
            .select("run", "weight", "traits", nearest_centre)
            .select("*", exploded_traits)
        )
        means, costs = defaultdict(list), defaultdict(dict)
        for run, cluster, _, mean, cost in sorted(
            assignments.groupBy("run", "cluster_id", "pos").agg(*aggs).collect()
        ):
            means[run, cluster].append(mean)
            costs[run][cluster] = cost
        for run, prev_centres in list(active_runs.items()):
            active_runs[run] = [
                means[run, cluster] or _find_farthest_vector(vectors, prev_centres)
                for cluster in range(len(prev_centres))
            ]
            if active_runs[run] == prev_centres:
                converged_runs.append((sum(costs[run].values()), active_runs.pop(run)))
        if not active_runs:
            return min(converged_runs)[1]
    raise RuntimeError(f"The product clusters did not settle in {MAX_STEPS} steps.")


def cluster_products(
    traits: DataFrame, k: int = PRODUCT_CLUSTERS, seed: int = 0, runs: int = RUNS
) -> DataFrame:
    """Return each listed item with its ``traits`` vector, ``squared_distance`` to its centre and ``cluster_id``.

    Every column of the trait sheet after ``item_id`` is a trait. There are ``k`` clusters, or one per distinct
    vector if that is fewer. Row order and duplicate rows in the sheet do not affect the result.
    """
    items = materialize(trait_vectors(traits))
    vectors = materialize(items.groupBy("traits").agg(F.count("*").alias("weight")))
    num_vectors, centres = vectors.count(), []
    if num_vectors:
        num_tasks = compute_task_count(
            traits.sparkSession, num_vectors, MIN_VECTORS_PER_TASK
        )
        vectors = (
            materialize(vectors.repartition(num_tasks))
            if num_tasks > 1
            else vectors.coalesce(1)
        )
        centres = _fit_best_centres(
            vectors, _init_centres(vectors, min(k, num_vectors), runs, seed)
        )
    return _assign_clusters(items, centres)


def cluster_profiles(products: DataFrame) -> DataFrame:
    """Return the mean of each trait, the item count and the item IDs per cluster.

    A trait whose name collides with another output column gets the suffix ``_mean``.
    """
    reserved_names = ("cluster_id", "cluster_size", "items")
    output_names = [
        f"{name}_mean" if name.lower() in reserved_names else name
        for name in trait_names(products)
    ]
    return products.groupBy("cluster_id").agg(
        *[
            F.avg(F.col("traits")[index]).alias(name)
            for index, name in enumerate(output_names)
        ],
        F.count("*").alias("cluster_size"),
        F.sort_array(F.collect_list("item_id")).alias("items"),
    )


def traits_with_cluster_means(products: DataFrame) -> DataFrame:
    """Return one row per item and ``trait``, with its ``trait_value``, ``cluster_id`` and ``cluster_mean``."""
    trait_map = F.map_from_arrays(
        array_literal(trait_names(products), "array<string>"), "traits"
    )
    trait_values = products.select(
        "item_id", F.explode(trait_map).alias("trait", "trait_value"), "cluster_id"
    )
    cluster_means = trait_values.groupBy("cluster_id", "trait").agg(
        F.avg("trait_value").alias("cluster_mean")
    )
    return trait_values.join(
        F.broadcast(cluster_means), ["cluster_id", "trait"]
    ).select(*trait_values.columns, "cluster_mean")
