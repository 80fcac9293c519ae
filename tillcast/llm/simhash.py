"""Near-duplicate detection by SimHash (Charikar, 2002), with exact neighbour search in vantage-point trees.

A tree built from a sample of the fingerprints partitions the space into shards. Each distinct fingerprint is a
resident of one home shard, and is also sent as a visitor to probe later shards whose boundary is within its search
radius. A task builds a second tree over a shard's residents and queries it with both residents and visitors. Shards
are assigned to tasks by expected lookup count, and a hot shard is replicated across several ``Lanes``. The sample only
affects load balancing: every pair within the distance threshold is found regardless of which rows are sampled.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components, merge_roots
from tillcast.llm.lanes import Lanes
from tillcast.llm.texts import apply_text_udf
from tillcast.llm.vantage_tree import VantageTree
from tillcast.operators.frames import (
    bounded_sample,
    lookup_join,
    salted_join,
    unique_column_name,
    prefiltered_anti_join,
)
from tillcast.runtime import materialize, get_shuffle_partitions

SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 2**15
SAMPLE_PER_SHARD, MAX_SAMPLE = 64, 2_000_000
LEAF_SIZE = 256
# Add shards until each task has several, then grow the shards instead, because each boundary adds cross-shard probes.
MIN_SHARD_ROWS = 1_000
MAX_SHARD_ROWS = 250_000
SHARDS_PER_TASK = 4
# Number of visitors, and of matched pairs, that a task buffers at a time.
PORTION_ROWS = 200_000


def _fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits that are set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count every time. A text
    shorter than ``shingle_words`` words is a single shingle; a null or blank text has fingerprint 0.
    """
    return apply_text_udf(
        partial(_fingerprint, shingle_words=shingle_words), pa.int64(), text
    )


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into chunks of about ``PORTION_ROWS`` rows."""
    buffer, num_rows = [], 0
    for array in arrays:
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= PORTION_ROWS:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _iter_shard_probes(
    points: np.ndarray, shard_tree: VantageTree, max_bits: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard, the points that probe it, and a mask of those whose home is an earlier shard."""
    home_shard = np.empty(len(points), np.int32)
    for shard, resident_idx in shard_tree.reach(points, 0):
        home_shard[resident_idx] = shard
    for shard, nearby_idx in shard_tree.reach(points, max_bits):
        probe_idx = nearby_idx[home_shard[nearby_idx] <= shard]
        yield shard, points[probe_idx], home_shard[probe_idx] < shard


def _route_fingerprints(
    batches: Iterator[pa.RecordBatch],
    shard_tree: VantageTree,
    lanes: Lanes,
    max_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to every lane of its home shard, and to one lane of each other shard it probes."""
    for points in _coalesce_arrays(
        batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches
    ):
        for shard, probes, is_visitor in _iter_shard_probes(
            points, shard_tree, max_bits
        ):
            for lane in lanes.of_shard(shard):
                in_lane = ~is_visitor | lanes.answers(lane, probes)
                lane_ids = np.full(in_lane.sum(), lane, np.int32)
                columns = [
                    lanes.tasks[lane_ids],
                    lane_ids,
                    is_visitor[in_lane],
                    probes[in_lane].view(np.int64),
                ]
                yield pa.record_batch(
                    columns, ["task", "lane", "is_visitor", "fingerprint"]
                )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Split sorted batches into runs with the same ``lane`` and ``is_visitor``."""
    for batch in filter(len, batches):
        lane, is_visitor, points = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        boundaries = np.flatnonzero(np.diff(lane) | np.diff(is_visitor)) + 1
        for start, run in zip(
            [0, *boundaries], np.split(points.view(np.uint64), boundaries)
        ):
            yield int(lane[start]), is_visitor[start], run


def _link_components(
    batches: Iterator[pa.RecordBatch], lanes: Lanes, max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Emit edges from each resident to its component root within the lane, and from each visitor to its neighbours' roots."""

    def build_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        pairs = np.unique(
            np.column_stack([left, right])[left != right].view(np.int64), axis=0
        )
        return pa.record_batch(list(pairs.T), ["left", "right"])

    for (lane, is_visitor), runs in groupby(_runs(batches), itemgetter(0, 1)):
        point_chunks = map(itemgetter(2), runs)
        if not is_visitor:
            tree = VantageTree(np.sort(np.concatenate(list(point_chunks))), LEAF_SIZE)
            roots = np.arange(len(tree.points))
            probe_idx = np.flatnonzero(lanes.answers(lane, tree.points))
            for pairs in _coalesce_arrays(
                tree.neighbours(tree.points[probe_idx], max_bits)
            ):
                roots = merge_roots(roots, probe_idx[pairs[:, 0]], pairs[:, 1])
            yield build_edges(tree.points, tree.points[roots])
            continue
        # Every shard has at least its sampled fingerprints as residents, so its tree is built before any visitors are read.
        for visitors in _coalesce_arrays(point_chunks):
            for pairs in _coalesce_arrays(tree.neighbours(visitors, max_bits)):
                yield build_edges(
                    visitors[pairs[:, 0]], tree.points[roots[pairs[:, 1]]]
                )


def partition_lookups(
    fingerprints: DataFrame,
    max_bits: int,
    min_shard_rows: int = MIN_SHARD_ROWS,
    max_sample: int = MAX_SAMPLE,
) -> tuple[DataFrame, Lanes]:
    """Return the fingerprints in load-balanced partitions, sorted by ``lane`` with residents first, and the ``Lanes``."""
    num_rows = fingerprints.count()
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    target_shards = min(
        math.ceil(num_rows / min_shard_rows), SHARDS_PER_TASK * num_partitions
    )
    num_shards = max(1, target_shards, math.ceil(num_rows / MAX_SHARD_ROWS))
    sample = bounded_sample(
        fingerprints, min(num_shards * SAMPLE_PER_SHARD, max_sample), "fingerprint"
    ).toArrow()
    shard_tree = VantageTree(
        sample[0].to_numpy().view(np.uint64), math.ceil(1.5 * len(sample) / num_shards)
    )

    loads = np.zeros(len(shard_tree.leaves))
    for shard, probes, _ in _iter_shard_probes(shard_tree.points, shard_tree, max_bits):
        loads[shard] = len(probes)
    num_tasks = max(
        min(math.ceil(len(loads) / 2), num_partitions), len(loads) // SHARDS_PER_TASK
    )
    lanes = Lanes.balance(loads, num_tasks)
    routed_df = fingerprints.mapInArrow(
        lambda batches: _route_fingerprints(batches, shard_tree, lanes, max_bits),
        "task int, lane int, is_visitor boolean, fingerprint bigint",
    )
    return (
        routed_df.repartitionById(num_tasks, "task")
        .drop("task")
        .sortWithinPartitions("lane", "is_visitor"),
        lanes,
    )


def hamming_components(
    fingerprints: DataFrame,
    max_bits: int = 2,
    min_shard_rows: int = MIN_SHARD_ROWS,
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's connected component.

    Args:
        fingerprints: Distinct ``fingerprint`` values. Should be materialized, as it is read several times.
        max_bits: Maximum Hamming distance at which two fingerprints are connected.
        min_shard_rows: Approximate minimum number of fingerprints per shard; the maximum is ``MAX_SHARD_ROWS``.
        max_sample: Maximum number of fingerprints sampled to estimate shard boundaries and loads.
    """
    partitioned_df, lanes = partition_lookups(
        fingerprints.select("fingerprint"), max_bits, min_shard_rows, max_sample
    )
    edges_df = partitioned_df.mapInArrow(
        lambda batches: _link_components(batches, lanes, max_bits),
        "left bigint, right bigint",
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _groups_with_leader(
    documents: DataFrame, shingle_words: int, max_bits: int, min_shard_rows: int
) -> DataFrame:
    """Return ``near_duplicate_groups`` plus ``leader``, the fingerprint of the group's representative document."""
    fingerprints_df = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = materialize(hamming_components(distinct_df, max_bits, min_shard_rows))
    leader = F.min_by(
        "fingerprint", F.struct(F.isnull("first_id"), "first_id", "fingerprint")
    )
    representatives_df = roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), leader.alias("leader")
    )
    components_df = salted_join(roots_df, representatives_df, ["root"]).select(
        "fingerprint", "component_id", "leader"
    )
    return salted_join(fingerprints_df, components_df, ["fingerprint"])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    min_shard_rows: int = MIN_SHARD_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable through edges of Hamming distance at most ``max_bits``.
    Fingerprints are deduplicated before the search, so exact copies add no search work. Null and empty texts
    have fingerprint 0 and are grouped like any other. ``component_id`` is null only if every id in the component
    is null. An empty corpus returns no rows. Each text is processed whole, using about 70 bytes of memory per
    word.
    """
    return _groups_with_leader(documents, shingle_words, max_bits, min_shard_rows).drop(
        "leader"
    )


def _deduplicate_by_group(
    documents: DataFrame, groups_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Keep one row per group from ``documents`` with duplicate ids, using text fingerprints to distinguish them."""
    fingerprint_col = unique_column_name("_fingerprint", documents)
    join_keys = ["doc_id", fingerprint_col]
    representatives_df = materialize(
        groups_df.select("component_id", "leader").distinct().toDF(*join_keys)
    )
    fingerprinted_df = materialize(
        documents.withColumn(fingerprint_col, simhash("text", shingle_words))
    )
    min_hash_row = F.min_by(F.struct("*"), F.xxhash64(F.to_json(F.struct("*")))).alias(
        "row"
    )
    return (
        lookup_join(fingerprinted_df, representatives_df, join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(min_hash_row)
        .select("row.*")
        .drop(fingerprint_col)
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all its columns.

    Duplicates are determined by text alone, so rows that share a ``doc_id``, including null, are not deduplicated
    against each other if their texts are in different groups. Ties within a group are broken by row content,
    independent of row order. Empty input gives empty output. A text is shuffled only if its id may be dropped or
    duplicated; see ``prefiltered_anti_join``.
    """
    groups_df = _groups_with_leader(documents, shingle_words, max_bits, MIN_SHARD_ROWS)
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    id_flags_df = groups_df.groupBy("doc_id").agg(
        F.bool_or(is_representative).alias("stays"),
        (F.count("*") > 1).alias("is_repeated"),
    )
    flagged_ids_df = materialize(
        id_flags_df.filter(~F.col("stays") | F.col("is_repeated"))
    )
    unique_docs_df = prefiltered_anti_join(
        documents, flagged_ids_df.select("doc_id"), ["doc_id"]
    )
    repeated_ids_df = flagged_ids_df.filter("stays").select("doc_id")
    if repeated_ids_df.isEmpty():
        return unique_docs_df
    repeated_docs_df, repeated_groups_df = (
        lookup_join(df, repeated_ids_df, ["doc_id"], "left_semi")
        for df in (documents, groups_df.filter(is_representative))
    )
    return unique_docs_df.union(
        _deduplicate_by_group(repeated_docs_df, repeated_groups_df, shingle_words)
    )
