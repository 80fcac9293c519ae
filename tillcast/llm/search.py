"""Exact top-k inner product search over an impact-ordered index (Anh and Moffat, 2006).

Each vector shard is indexed once. Query blocks are then run against the stored indexes, using the best scores found
so far as pruning thresholds; see ``sharded_search``.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal, create_empty_df
from tillcast.llm.sharded_search import (
    BLOCK_COMPONENTS,
    SHARD_ROWS,
    TopKMatches,
    Shard,
    ShardedVectors,
    deduplicate_vectors,
    iter_query_blocks,
)
from tillcast.llm.vectors import as_matrix, require_int64_range, pad_or_truncate

# Quantization step for impacts, as a fraction of the RMS of the non-zero vector components.
IMPACT_STEP = 0.25
MAX_PRUNING_ATTEMPTS = 8
# Stop scanning postings and rescore exactly once at most this fraction of a shard can still reach the top k.
RESCORE_FRACTION = 0.125
QUERY_BATCH_SIZE = 64
RESULT_COLUMNS = "query_id bigint, rank int, vec_id bigint, score bigint"


def index_shard(ids: np.ndarray, vectors: np.ndarray) -> Shard:
    """Build the arrays of an ``ImpactIndex`` from ascending ``ids`` and one integer vector per id.

    A segment holds the rows that have the same quantized impact in one dimension. It is stored as its scan
    stage, its dimension, and its start and end offsets in ``postings``.
    """
    residuals = vectors.astype(np.float64)
    step = max(
        1.0,
        IMPACT_STEP
        * math.sqrt(np.square(residuals).sum() / max(np.count_nonzero(residuals), 1)),
    )
    impacts = np.rint(residuals / step) * step
    rows, dimensions = np.nonzero(impacts)
    impacts = impacts[rows, dimensions]
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    rows = rows[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    stages = np.arange(len(rows)) * MAX_PRUNING_ATTEMPTS // max(len(rows), 1)
    starts = np.flatnonzero(
        np.diff([stages, dimensions, impacts], prepend=-1).any(axis=0)
    )
    # The margin covers rounding error in the float32 accumulators.
    margin = np.linalg.norm(residuals, axis=1) * (vectors.shape[1] + 8) * 2.0**-21
    residual_norms = []
    for in_stage in stages == np.arange(MAX_PRUNING_ATTEMPTS)[:, None]:
        residuals[rows[in_stage], dimensions[in_stage]] -= impacts[in_stage]
        residual_norms.append(np.linalg.norm(residuals, axis=1) + margin)
    return {
        "ids": ids,
        "vectors": vectors,
        "postings": rows.astype(np.min_scalar_type(len(ids))),
        "segments": np.column_stack(
            [
                stages[starts],
                dimensions[starts],
                starts,
                np.append(starts, len(rows))[1:],
            ]
        ),
        "impacts": impacts[starts],
        "unread": np.array(residual_norms, np.float32),
    }


class ImpactIndex:
    """Inverted index over one shard, built by ``index_shard``, with segments ordered by descending absolute impact.

    Segments are scanned in stages. The index stores each vector's residual norm after every stage, which by the
    Cauchy-Schwarz inequality bounds how much its score can still increase.
    """

    def __init__(self, shard: Shard):
        self._ids = shard["ids"]
        self._vectors = shard["vectors"]
        postings = shard["postings"].astype(np.intp)
        self._stretches: list[tuple[list, np.ndarray]] = [
            ([], residual_norms) for residual_norms in shard["unread"]
        ]
        for (stage, dimension, start, end), impact in zip(
            shard["segments"], shard["impacts"].tolist()
        ):
            self._stretches[stage][0].append((dimension, impact, postings[start:end]))
        self.postings_read = 0

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        skip_own: bool,
        thresholds: np.ndarray | float = -np.inf,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(query id, vector id, score)`` for each query's top ``k`` matches, using score-at-a-time traversal.

        Matches below a query's threshold, a score already reached in other shards, may be omitted.
        """
        partials = np.zeros((len(self._ids), len(ids)), np.float32)
        thresholds = np.broadcast_to(thresholds, len(ids))
        if skip_own:
            partials[self._ids[:, None] == ids] = -np.inf
        for attempt, (segments, residual_norms) in enumerate(self._stretches, 1):
            weights = np.ascontiguousarray(queries.T, np.float32)
            for dimension, impact, rows in segments:
                partials[rows] += impact * weights[dimension]
                self.postings_read += len(rows) * len(ids)

            upper_bounds = partials + np.outer(
                residual_norms, np.linalg.norm(weights, axis=0)
            )
            is_candidate = (
                upper_bounds
                >= np.maximum(thresholds, self._proven_score(partials, queries, k))
            ) & (partials > -np.inf)
            done = (
                is_candidate.sum(axis=0) <= max(k, RESCORE_FRACTION * len(self._ids))
            ) | (attempt == MAX_PRUNING_ATTEMPTS)
            for query_idx in np.flatnonzero(done):
                candidates = np.flatnonzero(is_candidate[:, query_idx])
                scores = self._vectors[candidates] @ queries[query_idx]
                for match_idx in np.argsort(-scores, kind="stable")[:k]:
                    yield ids[query_idx], self._ids[candidates[match_idx]], scores[
                        match_idx
                    ]
            if done.all():
                return
            ids = ids[~done]
            queries = queries[~done]
            thresholds = thresholds[~done]
            partials = partials.compress(~done, axis=1)

    def _proven_score(
        self, partials: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score: the minimum exact score of its top ``k`` by partial score."""
        if len(partials) <= k:
            return np.full(len(queries), -np.inf)
        top_rows = np.argpartition(partials, -k, axis=0)[-k:]
        return (self._vectors[top_rows] * queries).sum(axis=2).min(axis=0)


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), as_matrix(table["vector"])


def _search_block(
    shards: ShardedVectors, block: pa.Table, k: int, skip_own: bool
) -> DataFrame:
    ids, vectors = _ids_and_vectors(block.sort_by("vec_id"))

    def search_shard(shard: Shard, top_k: TopKMatches) -> None:
        index = ImpactIndex(shard)
        queries = pad_or_truncate(vectors, shard["vectors"].shape[1])
        require_int64_range(
            math.prod(
                np.linalg.norm(matrix, axis=1).max()
                for matrix in (queries, shard["vectors"])
            ),
            "scores",
        )
        for start in range(0, len(ids), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            matches = list(
                index.search(
                    ids[batch], queries[batch], k, skip_own, top_k.floors[batch]
                )
            )
            query_ids, vec_ids, scores = np.array(matches, np.int64).reshape(-1, 3).T
            top_k.offer(np.searchsorted(ids, query_ids), vec_ids, scores)

    query_id = array_literal(ids.tolist(), "array<bigint>")[
        F.col("question").cast("int")
    ]
    return (
        shards.best(search_shard, len(ids), k)
        .withColumn("query_id", query_id)
        .drop("question")
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` matches per query by highest inner product, breaking ties by smallest ``vec_id``.

    Rows with a null id, vector or component are ignored. Shorter vectors, including empty ones, are zero-padded.
    Duplicate ids are resolved by keeping the greatest vector. If either input is empty, the result is empty.
    Indexing a shard takes about 100 bytes per component, so high-dimensional vectors need small shards.

    Args:
        vectors: The candidates, with an integer ``vec_id`` and an integer array ``vector``; see ``quantize``.
        queries: A DataFrame with the same two columns.
        k: Number of matches to return per query.
        skip_own: Whether to exclude the candidate that has the same id as the query.
        shard_rows: Approximate number of candidates a task holds in memory at a time.
        block_components: Maximum number of query vector components to broadcast at a time.

    Returns:
        A DataFrame with ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    shards = ShardedVectors(
        deduplicate_vectors(vectors),
        lambda table: index_shard(*_ids_and_vectors(table)),
        shard_rows,
    )
    blocks = iter_query_blocks(deduplicate_vectors(queries), block_components)
    block_results = [_search_block(shards, block, k, skip_own) for block in blocks]
    return reduce(
        DataFrame.unionByName,
        block_results,
        create_empty_df(vectors.sparkSession, RESULT_COLUMNS),
    )
