"""Bin-pack tokenised pieces into as few training sequences as possible, using an island-model genetic algorithm.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so all pools have a similar length
distribution. Several islands, each a Spark group, evolve packings of the same pool. Between epochs, a shuffle
migrates each island's elite to the next island in a ring. The search uses only lengths; tokens are shuffled once,
at the end.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.island import Island
from tillcast.operators.frames import unique_column_name, with_global_rank
from tillcast.runtime import materialize, compute_task_count

# Each island has one row for its own population (elite first) and one for its migrant, with null lengths.
_POPULATION_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "is_migrant": pa.bool_(),
        "lengths": pa.list_(pa.int32()),
        "packings": pa.list_(pa.list_(pa.int32())),
    }
)
MIN_ISLANDS_PER_TASK = 8


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. With any settings, a pool uses no more sequences than best-fit decreasing would.

    Attributes:
        pool_size: Maximum number of pieces packed together. Each pool wastes about half a sequence.
        islands: Number of populations per pool.
        population: Number of packings per island.
        epochs: Number of evolution rounds, with a migration between consecutive rounds.
        generations: Maximum generations per epoch. An epoch stops early once the sequence count is provably optimal.
        seed: Random seed.
    """

    pool_size: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pool_size, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "There must be at least one piece per pool, island, packing and epoch."
            )


def _run_epoch(
    populations_df: DataFrame,
    epoch: int,
    capacity: int,
    config: EvolutionConfig,
    num_tasks: int,
) -> DataFrame:
    """Evolve each island and send a copy of its elite to the next one. Seeding makes task retries deterministic."""

    def evolve_island(group: pa.Table) -> pa.Table:
        group = group.sort_by("is_migrant")
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values
        island = Island(
            lengths.to_numpy(),
            capacity,
            np.random.default_rng([config.seed, pool_id, island_id, epoch]),
        )
        population = [
            packing.values.to_numpy()
            for packings in group["packings"]
            for packing in packings
        ]
        population_size = config.population
        evolved = island.evolve(
            population or island.founders(population_size),
            population_size,
            config.generations,
        )
        next_island_id = (island_id + 1) % config.islands
        columns = [
            [pool_id, pool_id],
            [island_id, next_island_id],
            [False, True],
            [lengths.to_numpy(), None],
            [evolved, evolved[:1]],
        ]
        return pa.table(columns, schema=_POPULATION_SCHEMA)

    # Islands are small but CPU-intensive, so fix the partition count to stop AQE from coalescing them.
    grouped = populations_df.repartition(num_tasks, "pool", "island").groupBy(
        "pool", "island"
    )
    return grouped.applyInArrow(evolve_island, from_arrow_schema(_POPULATION_SCHEMA))


def _compute_placements(
    ranked_df: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Compute ``sequence_id`` and ``offset`` per ``rank``. Ranks must be consecutive and in descending length order."""
    num_pieces, min_rank = ranked_df.agg(
        F.count("*"), F.coalesce(F.min("rank"), F.lit(1))
    ).first()
    num_pools = max(1, math.ceil(num_pieces / config.pool_size))
    grouped = ranked_df.groupBy(((F.col("rank") - min_rank) % num_pools).alias("pool"))
    populations_df = grouped.agg(
        F.sort_array(F.collect_list(F.col("length").cast("int")), False).alias(
            "lengths"
        )
    ).select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.lit(False).alias("is_migrant"),
        "lengths",
        F.array().cast("array<array<int>>").alias("packings"),
    )
    num_tasks = compute_task_count(
        ranked_df.sparkSession, num_pools * config.islands, MIN_ISLANDS_PER_TASK
    )
    for epoch in range(config.epochs):
        populations_df = _run_epoch(populations_df, epoch, capacity, config, num_tasks)

    elite = F.col("packings")[0]
    bin_assignments = F.arrays_zip(elite.alias("bin"), F.col("lengths").alias("length"))
    best_packing = F.min_by(
        bin_assignments, F.struct(F.array_max(elite), "island")
    ).alias("best")
    best_packings_df = (
        populations_df.where(~F.col("is_migrant")).groupBy("pool").agg(best_packing)
    )
    pieces_df = best_packings_df.select("pool", F.posexplode("best")).select(
        "pool",
        "col.*",
        (F.col("pos").cast("long") * num_pools + F.col("pool") + min_rank).alias(
            "rank"
        ),
    )
    bin_window = Window.partitionBy("pool", "bin").orderBy("rank")
    offset = F.sum("length").over(bin_window) - F.col("length")
    return pieces_df.select(
        "rank",
        F.first("rank").over(bin_window).alias("sequence_id"),
        offset.alias("offset"),
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 2048,
    config: EvolutionConfig = EvolutionConfig(),
    tiebreak_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, contiguous from 0. No piece is split or dropped.

    A piece of exactly ``capacity`` gets its own sequence. Duplicate rows are placed separately. A null ``length`` is
    treated as 0, and one that is negative or above ``capacity`` raises an error. Pieces of equal length are ordered
    by ``tiebreak_cols``, so the packing does not depend on partitioning. An empty input yields an empty result.
    """
    row_id_col = unique_column_name("_row", pieces_df)
    indexed_df = materialize(
        pieces_df.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    length = F.coalesce("length", F.lit(0))
    validated_length = F.when(length.between(0, capacity), length).otherwise(
        F.raise_error("A piece does not fit a sequence.")
    )
    lengths_df = indexed_df.select(
        row_id_col,
        validated_length.alias("length"),
        F.struct(*tiebreak_cols).alias("tie"),
    )
    ranked_df = with_global_rank(
        lengths_df, [F.desc("length"), F.col("tie"), F.col(row_id_col)]
    )

    placements_df = _compute_placements(
        ranked_df.where(F.col("length") < capacity), capacity, config
    )
    placed_df = ranked_df.join(placements_df, "rank", "left").select(
        row_id_col,
        F.coalesce("sequence_id", "rank").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )
    return indexed_df.join(placed_df, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``length``, piece ``offsets`` and token ``ids``.

    A task holds one sequence at a time, regardless of document length. All pieces are included, even duplicates. If
    any piece has null ``ids``, so does its sequence. An empty input yields an empty result.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    agg_exprs = (
        F.sum("length").alias("length"),
        sorted_pieces["offset"].alias("offsets"),
        token_ids.alias("ids"),
    )
    return packed_df.groupBy("sequence_id").agg(*agg_exprs)
