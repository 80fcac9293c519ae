"""Exact batch search over all vectors, without replicating vectors per query.

The vectors are partitioned into shards once, preprocessed for search and materialized in shared storage. Queries are
broadcast in blocks of bounded size and run against the shards in waves of increasing size. Each wave uses the scores
from earlier waves as thresholds, so its tasks terminate earlier and emit only the few matches that beat them.
"""

import io
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.literals import create_empty_df
from tillcast.llm.texts import limit_batch_bytes
from tillcast.llm.vectors import is_whole
from tillcast.operators.frames import with_global_rank
from tillcast.runtime import materialize, compute_task_count

SHARD_ROWS = 8192
# Maximum number of vector components per query block: 16 MB, or 32,768 vectors of dimension 64.
BLOCK_COMPONENTS = 2**21
WAVE_GROWTH = 8
MATCH_COLUMNS = "question bigint, vec_id bigint, score bigint"
NO_SCORE = np.iinfo(np.int64).min

Shard = dict[str, np.ndarray]


class TopKMatches:
    """Running top ``k`` matches for each query index, ordered by descending score and then ascending id.

    Args:
        scores: Per query, the score of the threshold match that new matches must beat; ``NO_SCORE`` if there is none.
        ids: The ids of the threshold matches.
        k: Number of matches to keep per query.
    """

    def __init__(self, scores: np.ndarray, ids: np.ndarray, k: int):
        self.k = k
        self._to_beat = scores[:, None], ids[:, None]
        self._scores, self._ids = (
            np.repeat(column, k, axis=1) for column in self._to_beat
        )

    @property
    def floors(self) -> np.ndarray:
        """Per query, the minimum score a match needs to enter the top k."""
        return self._scores[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge new matches into the top k. Each match must be offered at most once."""
        thresholds = self.floors[query_indices]
        is_better = (scores > thresholds) | (
            (scores == thresholds) & (ids < self._ids[query_indices, -1])
        )
        updated = np.unique(query_indices[is_better])
        query_indices = np.append(query_indices[is_better], np.repeat(updated, self.k))
        scores = np.append(scores[is_better], self._scores[updated])
        ids = np.append(ids[is_better], self._ids[updated])
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated)[:, None] + np.arange(self.k)
        ]
        self._scores[updated], self._ids[updated] = (
            scores[top_indices],
            ids[top_indices],
        )

    def matches(self) -> pa.RecordBatch:
        """Return the offered matches that are still in the top k, with schema ``MATCH_COLUMNS``."""
        is_new = (self._scores != self._to_beat[0]) | (self._ids != self._to_beat[1])
        columns = [np.nonzero(is_new)[0], self._ids[is_new], self._scores[is_new]]
        return pa.record_batch(columns, ["question", "vec_id", "score"])


def deduplicate_vectors(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop rows with a null id, vector or component, then keep the greatest row per id by vector and ``extra_cols``."""
    max_row = F.max(
        F.struct(F.col("vector").cast("array<bigint>").alias("vector"), *extra_cols)
    ).alias("row")
    valid_df = vectors.filter(F.isnotnull("vec_id") & is_whole("vector"))
    return (
        valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(max_row)
        .select("vec_id", "row.*")
    )


def iter_query_blocks(
    queries: DataFrame, block_components: int = BLOCK_COMPONENTS
) -> Iterator[pa.Table]:
    """Collect queries one block at a time. Ids must be unique, and vectors count as at least 64 components."""
    ranked_df = with_global_rank(materialize(queries), [F.col("vec_id")])
    num_queries, max_dim = ranked_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    block_rows = max(1, block_components // max(max_dim or 0, 64))
    for start in range(0, num_queries, block_rows):
        yield ranked_df.filter(
            F.col("rank").between(start + 1, start + block_rows)
        ).drop("rank").toArrow()


def _serialize_shards(
    batches: Iterator[pa.RecordBatch],
    build_shard: Callable[[pa.Table], Shard],
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    def serialize(table: pa.Table) -> pa.RecordBatch:
        buffer = io.BytesIO()
        np.savez(buffer, **build_shard(table.sort_by("vec_id")))
        return pa.record_batch([pa.array([buffer.getvalue()])], ["shard"])

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) > 1.5 * shard_rows:
            yield serialize(table[:shard_rows])
            table = table[shard_rows:]
        pending = table.to_batches()
    if pending:
        yield serialize(pa.Table.from_batches(pending))


class ShardedVectors:
    """Vectors materialized as searchable shards.

    Args:
        vectors: One row per ``vec_id``.
        build_shard: Builds a shard's arrays from its rows, which are sorted by id. Called once per shard.
        shard_rows: Approximate number of vectors a task holds in memory at a time.
    """

    def __init__(
        self,
        vectors: DataFrame,
        build_shard: Callable[[pa.Table], Shard],
        shard_rows: int = SHARD_ROWS,
    ):
        self._spark = vectors.sparkSession
        limit_batch_bytes(self._spark)
        # Shards are small but compute-heavy, so set the task count explicitly instead of relying on AQE.
        self._tasks = compute_task_count(self._spark, vectors.count(), shard_rows)
        partitioned_df = vectors.repartition(self._tasks, "vec_id")
        shards_df = partitioned_df.mapInArrow(
            lambda batches: _serialize_shards(batches, build_shard, shard_rows),
            "shard binary",
        )
        self._shards = materialize(shards_df.withColumn("task", F.spark_partition_id()))

    def best(
        self, search_fn: Callable[[Shard, TopKMatches], Any], num_queries: int, k: int
    ) -> DataFrame:
        """Return the top ``k`` matches that ``search_fn`` finds for each query, as ``MATCH_COLUMNS`` plus ``rank``.

        ``search_fn`` captures a block of queries and is broadcast. It is called once per shard.
        """
        sc = self._spark.sparkContext
        rank = F.row_number().over(
            Window.partitionBy("question").orderBy(F.desc("score"), "vec_id")
        )
        top_k_df = create_empty_df(self._spark, MATCH_COLUMNS)
        thresholds = np.full((2, num_queries), NO_SCORE)
        # A plain broadcast would pickle the function by reference, and executors may not have its code.
        search_bc = sc.broadcast(cloudpickle.dumps(search_fn))
        start = 0
        end = WAVE_GROWTH
        while True:
            thresholds_bc = sc.broadcast(thresholds)
            matches_df = self._wave(start, end, search_bc, thresholds_bc, k)
            top_k_df = materialize(
                matches_df.union(top_k_df.drop("rank"))
                .withColumn("rank", rank)
                .filter(F.col("rank") <= k)
            )
            thresholds_bc.unpersist()
            if end >= self._tasks:
                search_bc.unpersist()
                return top_k_df
            kth_best = top_k_df.filter(F.col("rank") == k).toArrow()
            thresholds[:, kth_best["question"].to_numpy()] = (
                kth_best["score"].to_numpy(),
                kth_best["vec_id"].to_numpy(),
            )
            start, end = end, end * WAVE_GROWTH

    def _wave(
        self,
        start: int,
        end: int,
        search_bc: Broadcast,
        thresholds_bc: Broadcast,
        k: int,
    ) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            search_shard = cloudpickle.loads(search_bc.value)
            top_k = TopKMatches(*thresholds_bc.value, k)
            for shard in (shard for batch in batches for shard in batch["shard"]):
                search_shard(dict(np.load(io.BytesIO(shard.as_py()))), top_k)
            yield top_k.matches()

        return self._shards.filter(F.col("task").between(start, end - 1)).mapInArrow(
            search_partition, MATCH_COLUMNS
        )
