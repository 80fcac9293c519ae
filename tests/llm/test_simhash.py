"""Tests for SimHash fingerprints, vantage-point tree search and connected components against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import session_settings
from tillcast.llm.components import connected_components
from tillcast.llm.lanes import Lanes
from tillcast.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
    simhash,
    partition_lookups,
)
from tillcast.llm.vantage_tree import VantageTree


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_bits: int) -> list[set[int]]:
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for current in component:
            neighbours = {
                other
                for other in unvisited
                if ((current ^ other) % 2**64).bit_count() <= max_bits
            }
            unvisited -= neighbours
            component += neighbours
        components.append(set(component))
    return components


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints: a third clustered around one centre, a third in chains and the rest random."""
    rng = random.Random(count)
    centre = chain = rng.getrandbits(64)
    fingerprints = set()
    for step in range(count // 3):
        chain = (
            rng.getrandbits(64)
            if step % 40 == 0
            else chain ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        )
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(20), 4)),
            chain,
            rng.getrandbits(64),
        }
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize("max_bits", [0, 2, 5])
def test_vantage_tree_finds_each_pair_once_and_prunes_most_comparisons(max_bits):
    points = make_clustered_fingerprints(3000)
    tree = VantageTree(points, 8)
    pairs = np.concatenate(list(tree.neighbours(points, max_bits)))
    assert (
        sorted(pairs.tolist())
        == np.argwhere(np.bitwise_count(points[:, None] ^ points) <= max_bits).tolist()
    )
    num_comparisons = sum(
        len(tree.leaves[leaf]) * len(queries) for leaf, queries in tree.reach(points, 2)
    )
    assert num_comparisons < 0.15 * len(points) ** 2


@pytest.mark.parametrize("crowding", [1.5, 0.3])
def test_finds_all_edges_across_shard_and_lane_boundaries(spark, monkeypatch, crowding):
    monkeypatch.setattr("tillcast.llm.lanes.CROWDING", crowding)
    fingerprints = make_clustered_fingerprints(1500).view(np.int64).tolist()
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    expected = [
        (value, min(component))
        for component in reference_components(fingerprints, 2)
        for value in component
    ]
    assert_rows_equal(hamming_components(df, 2, min_shard_rows=1), expected)


def test_skewed_shard_splits_lookups_across_lanes_on_different_tasks():
    lanes = Lanes.balance(np.array([10] * 20 + [200] + [10] * 20), 10)
    skewed_lanes = lanes.of_shard(20)
    assert len(set(lanes.tasks[skewed_lanes])) == len(skewed_lanes) == 10
    lookup_masks = np.array(
        [
            lanes.answers(lane, np.arange(5000, dtype=np.uint64) << 12)
            for lane in skewed_lanes
        ]
    )
    assert (lookup_masks.sum(axis=0) == 1).all()
    assert lookup_masks.sum(axis=1).max() < 600


def test_partitions_are_balanced_with_skewed_fingerprints(spark):
    fingerprints = make_clustered_fingerprints(12_000).view(np.int64).tolist()
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        partitioned_df, _ = partition_lookups(df, 2, min_shard_rows=100)
        partition_sizes = [
            row["count"]
            for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) >= 12
    assert max(partition_sizes) < 1.3 * np.mean(partition_sizes)


def test_chain_and_star_graphs_form_two_components(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1600)),
        (7, 7),
        (None, 3),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_rows_equal(
        components_df,
        [
            *((n, 0) for n in range(1, 100)),
            *((n, 1000) for n in (*range(1001, 1600), 5000)),
        ],
    )


def test_edge_case_rows_match_reference_fingerprints_and_components(spark):
    original = generate_text(3000, 5)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "One"),
        (2, "oNE\n"),
        (3, "two Words"),
        (4, "a b c"),
        (6, original),
        (5, f"{original} more"),
    ]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    expected = []
    for component in reference_components(fingerprints, 2):
        members = [
            (row[0], value)
            for row, value in zip(rows, fingerprints)
            if value in component
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, value, component_id) for doc_id, value in members]
    documents = with_conflicting_columns(
        corpus(spark, rows), "fingerprint", "component_id", "root"
    )
    actual = near_duplicate_groups(documents).collect()
    assert_rows_equal(
        [
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in actual
        ],
        expected,
    )

    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (None, -9008, 1, 3, 4, 5, 9001, 9004, 9005, 9006)],
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_ids(spark):
    first, second, third, fourth, fifth = (generate_text(60, seed) for seed in range(5))
    original = generate_text(3000, 5)
    retained_rows = [(1, first), (2, second), (2, third), (None, fourth), (None, fifth)]
    duplicate_rows = [(2, first), (2, second), (None, third), (None, fourth)]
    rows = [
        *retained_rows,
        *duplicate_rows,
        (3, original, "aa"),
        (3, original, "bb"),
        (3, f"{original} more"),
    ]
    forward_result, reversed_result = (
        drop_near_duplicates(
            with_conflicting_columns(
                corpus(spark, input_rows), "row", "_fingerprint", "leader"
            )
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert_rows_equal(
        [row[:2] for row in forward_result if row.doc_id != 3], retained_rows
    )
    assert len(forward_result) == len(retained_rows) + 1
    assert_rows_equal(forward_result, reversed_result)


def test_simhash_of_short_text_matches_spark_xxhash64(spark):
    assert (
        spark.range(1)
        .select(simhash(F.lit("Two\twörds")) == F.xxhash64(F.lit("two wörds")))
        .first()[0]
    )


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []
    assert drop_near_duplicates(corpus(spark, [])).collect() == []
