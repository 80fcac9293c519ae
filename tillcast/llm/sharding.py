"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), implemented entirely as Spark expressions.

Each (record, shard) pair is scored by a hash, and the record goes to the highest-scoring shard. A score does not
depend on the other shards, so adding a shard only moves records into it, and removing one only moves its own records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.hashing import open_unit_hash
from tillcast.functions.literals import array_literal
from tillcast.operators.frames import (
    lookup_join,
    unique_column_name,
    with_group_position,
)
from tillcast.runtime import materialize, get_shuffle_partitions

RANGES_PER_TASK = 32
# Hash ranges with fewer rows always fit in one task and are never treated as skewed.
MIN_HOT_KEY_ROWS = 1000


def rendezvous_shard(
    key: Column | str, weights: Sequence[float], seed: int = 0
) -> Column:
    """Return a key's 0-based shard. Keys are distributed in proportion to ``weights``; weight 0 disables a shard."""
    if not weights or min(weights) < 0 or not 0 < sum(weights) < math.inf:
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        return F.struct(
            (weight / -F.log(open_unit_hash(seed, key, shard))).alias("bid"),
            shard.alias("shard"),
        )

    return F.array_max(
        F.transform(array_literal(weights, "array<double>"), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its contiguous 0-based position in a deterministic shuffle of the shard.

    No task holds a whole shard. Each shard is split into key hash ranges; a count over the key column gives each
    range's starting offset, and the full records are shuffled only once. A range that is skewed by a hot key is
    numbered across several tasks.

    All rows are kept and only the key is inspected. Null is treated as a regular key. Rows with the same key get
    the same shard and adjacent slots, in unspecified order. Empty input gives empty output. Texts are passed
    through intact, regardless of length.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    range_col = unique_column_name("_range", df)
    offset_col = unique_column_name("_first_slot", df)
    range_keys = ["shard", range_col]
    shard = rendezvous_shard(key, weights, seed)
    slot_hash = open_unit_hash(seed, key, F.lit("slot"))
    ranges_per_shard = math.ceil(
        RANGES_PER_TASK * num_partitions * max(weights) / sum(weights)
    )
    bucketed_df = df.withColumns(
        {"shard": shard, range_col: F.floor(slot_hash * ranges_per_shard)}
    )

    counts_df = materialize(bucketed_df.groupBy(range_keys).count())
    total_rows, max_range_rows = counts_df.agg(F.sum("count"), F.max("count")).first()
    skew_threshold = max(MIN_HOT_KEY_ROWS, (total_rows or 0) // num_partitions)
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(range_col)
    ) - F.col("count")
    offsets_df = counts_df.select(*range_keys, offset.alias(offset_col))
    order_by = [slot_hash, F.col(key)]
    position = (
        F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by)) - 1
    )

    def number_with_window(input_df: DataFrame) -> DataFrame:
        # The join and the window have the same keys, so they share one shuffle.
        return input_df.join(offsets_df, range_keys).withColumn("slot", position)

    if (max_range_rows or 0) <= skew_threshold:
        numbered_df = number_with_window(bucketed_df)
    else:
        hot_ranges_df = materialize(
            offsets_df.join(
                counts_df.filter(F.col("count") > skew_threshold),
                range_keys,
                "left_semi",
            )
        )
        hot_rows_df = with_group_position(
            lookup_join(bucketed_df, hot_ranges_df, range_keys, "inner"),
            range_keys,
            order_by,
            "slot",
        )
        numbered_df = number_with_window(
            lookup_join(bucketed_df, hot_ranges_df, range_keys, "left_anti")
        ).unionByName(hot_rows_df)
    return numbered_df.withColumn("slot", F.col("slot") + F.col(offset_col)).drop(
        range_col, offset_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` as a new Parquet table partitioned by shard, and read it back.

    Rows round-trip unchanged, including nulls and duplicates. Empty shards have no partition directory, and an empty
    table reads back empty. Fails if ``path`` exists. Texts are never split, so each must fit in memory.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
