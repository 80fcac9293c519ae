"""Cluster utilities for jobs: shared scratch storage, task sizing and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_BROADCAST_ROWS = 500_000
MAX_CONCURRENT_CALLS = 8
MAX_TASK_GROWTH = 100


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillcast/{prefix}-{uuid.uuid4().hex}"


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Return a copy of the session with ``conf_overrides`` applied, leaving other sessions unaffected."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(conf_overrides)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def cache_and_checkpoint(spark: SparkSession, rdd: RDD) -> RDD:
    """Compute ``rdd`` once and cache it until unpersisted. Lost partitions are recovered from the checkpoint."""
    _ensure_checkpoint_dir(spark)
    rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    rdd.count()
    return rdd


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table, or 0 if broadcast joins are disabled."""
    return 0 if spark.conf.get(BROADCAST_THRESHOLD_KEY) == "-1" else MAX_BROADCAST_ROWS


def is_broadcastable(
    df: DataFrame, max_rows: float = math.inf, at_most: float = math.inf
) -> bool:
    """Check whether ``df`` is within ``get_broadcast_row_limit``. Pass ``max_rows`` to lower the limit for wide rows.

    ``at_most`` is a known upper bound on the row count. Unless it is within the limit, the rows are counted, so ``df``
    should be stored, materialized or otherwise cheap to read.
    """
    limit = min(get_broadcast_row_limit(df.sparkSession), max_rows)
    return limit > 0 and (at_most <= limit or df.count() <= limit)


def broadcast_if_small(df: DataFrame, max_rows: float = math.inf) -> DataFrame:
    """Add a broadcast hint if ``df`` passes ``is_broadcastable``; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df, max_rows) else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def compute_task_count(
    spark: SparkSession, num_rows: int, min_rows_per_task: int
) -> int:
    """Return the task count for ``num_rows`` rows when their size in bytes is a poor proxy for compute cost.

    The count scales up to the session's number of shuffle partitions. Tasks then grow in size instead, and more are
    added only once each holds ``MAX_TASK_GROWTH`` times ``min_rows_per_task``.
    """
    tasks_at_min_size = max(1, math.ceil(num_rows / min_rows_per_task))
    return max(
        min(tasks_at_min_size, get_shuffle_partitions(spark)),
        math.ceil(tasks_at_min_size / MAX_TASK_GROWTH),
    )


def compute_iterative_task_count(
    spark: SparkSession, num_rows: int, min_rows_per_task: int
) -> int:
    """Like ``compute_task_count``, for hundreds of short passes: at most one task per core until tasks reach max size."""
    tasks_at_max_size = math.ceil(num_rows / (min_rows_per_task * MAX_TASK_GROWTH))
    return min(
        compute_task_count(spark, num_rows, min_rows_per_task),
        max(spark.sparkContext.defaultParallelism, tasks_at_max_size),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure in argument order is then raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
