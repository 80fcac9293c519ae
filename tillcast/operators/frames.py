"""General-purpose DataFrame operations that have no scalable built-in equivalent in Spark."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.hashing import open_unit_hash
from tillcast.functions.literals import array_literal
from tillcast.runtime import is_broadcastable, materialize, get_shuffle_partitions

# monotonically_increasing_id stores the row position in the lower 33 bits and the partition ID in the upper bits.
POSITION_BITS = 33
# Rows per salt bucket. Keys with no more rows than this are not salted.
MIN_ROWS_PER_SALT = 200
# Size, in 64-bit words, of the Bloom filter used when there are too many keys to broadcast.
BLOOM_FILTER_WORDS = 2**21


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After a plain ``withColumns`` the optimizer may inline the expression into a filter or into the lambda
    of an array function, where it would be re-evaluated for every element.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match, preserving the column order of ``left``."""
    key_aliases = {key: unique_column_name(f"_{key}", left, right) for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def align_key_types(
    df: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the keys of ``df`` to their types in ``reference``, as equal values of different types hash differently."""
    return df.withColumns(
        {key: F.col(key).cast(reference.select(key).schema[0].dataType) for key in keys}
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    estimates: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``null_safe_join`` that tolerates any key skew in ``left``. ``right`` must have few rows per key.

    The keys of ``left`` are counted first, so they should be cheap to read, unless ``estimates`` supplies the
    frequent keys with their ``count``. The hottest keys, at most one per shuffle partition, are broadcast. Their
    rows in ``left`` are salted by source partition ID, which also spreads identical rows, and their rows in
    ``right`` are replicated for every salt value.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    key_hash_col, num_salts_col, salt_col = (
        unique_column_name(name, left, right)
        for name in ("_key_hash", "_salts", "_salt")
    )
    key_counts = left.groupBy(F.xxhash64(*keys).alias(key_hash_col)).count()
    if estimates is not None:
        key_counts = (
            align_key_types(estimates, left, keys)
            .groupBy(F.xxhash64(*keys))
            .sum("count")
            .toDF(key_hash_col, "count")
        )
    top_keys = (
        key_counts.filter(F.col("count") > MIN_ROWS_PER_SALT)
        .orderBy(F.desc("count"), key_hash_col)
        .limit(num_partitions)
    )
    hot_keys = top_keys.select(
        key_hash_col,
        F.least(
            F.ceil(F.col("count") / MIN_ROWS_PER_SALT), F.lit(num_partitions)
        ).alias(num_salts_col),
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1)).cast("int")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.xxhash64(*keys) == F.col(key_hash_col), "left"
        )
        return joined.withColumn(salt_col, salt).drop(key_hash_col, num_salts_col)

    salted_left = with_salt(left, F.spark_partition_id() % num_salts)
    replicated_right = with_salt(
        align_key_types(right, left, keys),
        F.explode(F.sequence(F.lit(0), num_salts - 1)),
    )
    return null_safe_join(salted_left, replicated_right, [*keys, salt_col], how).drop(
        salt_col
    )


def bloom_prefilter(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the rows of ``left`` whose key may be in ``right``, without shuffling ``left``.

    The keys are hashed into a fixed-size broadcast Bloom filter, with a false positive rate of 7% at ten million
    keys. With ``how="left_anti"``, return the complement: the rows whose key is definitely not in ``right``.
    """
    word_col = unique_column_name("_word", left)
    mask_col = unique_column_name("_mask", left)
    word_index = F.pmod(F.shiftright(F.xxhash64(*keys), 6), F.lit(BLOOM_FILTER_WORDS))
    bit_index = F.xxhash64(*keys).bitwiseAND(63)
    key_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.cast("int")
    )
    bitmap = (
        align_key_types(right, left, keys)
        .groupBy(word_index.alias(word_col))
        .agg(F.bit_or(key_mask).alias(mask_col))
    )
    return left.join(
        F.broadcast(bitmap),
        (word_index == F.col(word_col)) & (key_mask.bitwiseAND(F.col(mask_col)) != 0),
        how,
    )


def prefiltered_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe anti join of stored tables.

    ``left`` is read twice, but only the rows that pass ``bloom_prefilter`` are shuffled.
    """
    false_positives = salted_join(
        bloom_prefilter(left, right, keys), right, keys, "left_anti"
    )
    return bloom_prefilter(left, right, keys, "left_anti").union(false_positives)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    at_most: float = math.inf,
) -> DataFrame:
    """Join a narrow lookup table that is cheap to count, by broadcast if it is small, otherwise by ``salted_join``.

    In the latter case, semi and anti joins shuffle only the rows that pass ``bloom_prefilter``. Passing a known
    upper bound on the row count of ``lookup`` as ``at_most`` can avoid the count.
    """
    if is_broadcastable(lookup, at_most=at_most):
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    if how == "left_anti":
        return prefiltered_anti_join(df, lookup, keys)
    return salted_join(
        materialize(bloom_prefilter(df, lookup, keys)) if how == "left_semi" else df,
        lookup,
        keys,
        how,
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Sort by ``order_by``, which should have few ties, and add a global row number starting at 1.

    An unpartitioned window would move every row to a single task. Instead, each range partition numbers
    its own rows, and only the partition sizes are collected.
    """
    row_id_col = unique_column_name("_id", df)
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(row_id_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(row_id_col, POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=0,
        )
    )
    position = F.col(row_id_col).bitwiseAND(2**POSITION_BITS - 1)
    return sorted_df.withColumn(
        name, array_literal(offsets, "array<bigint>")[partition_id] + position + 1
    ).drop(row_id_col)


def with_group_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a zero-based row number within each group, for groups or ties too large for a single window task."""
    partition_col = unique_column_name("_origin", df)
    min_rank_col = unique_column_name("_first", df)
    with_partition_id = df.withColumn(partition_col, F.spark_partition_id())
    ranked = with_global_rank(
        with_partition_id,
        [*map(F.col, group_by), *order_by, F.col(partition_col)],
        name,
    ).drop(partition_col)
    min_ranks = ranked.groupBy(*group_by).agg(F.min(name).alias(min_rank_col))
    return (
        lookup_join(ranked, materialize(min_ranks), group_by)
        .withColumn(name, F.col(name) - F.col(min_rank_col))
        .drop(min_rank_col)
    )


def bounded_sample(df: DataFrame, max_rows: int, key: str, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` rows with distinct keys by hash, so the result is independent of partitioning.

    The rows are counted and downsampled first; otherwise every partition would send ``max_rows`` rows to one task.
    """
    key_hash = open_unit_hash(seed, key)
    fraction = (max_rows + 5 * math.sqrt(max_rows)) / max(df.count(), 1)
    sampled = (
        df.filter(key_hash < fraction)
        .groupBy(key)
        .agg(F.max(F.struct("*")).alias("_row"))
        .select("_row.*")
    )
    return sampled.orderBy(key_hash).limit(max_rows)


def count_cells(df: DataFrame, cells: DataFrame, name: str) -> DataFrame:
    """Count the rows of ``df`` by the columns of a small grid of ``cells``, filling empty cells with 0.

    The result has a single partition, so downstream operations on it need no shuffle.
    """
    zero_filled = df.select(*cells.columns, F.lit(1).alias(name)).unionByName(
        cells.withColumn(name, F.lit(0))
    )
    return zero_filled.groupBy(*cells.columns).agg(F.sum(name).alias(name)).coalesce(1)
