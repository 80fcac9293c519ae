"""Tests for hard-negative mining, verified against brute-force pairwise scoring."""

import math
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tillcast.llm.negatives import MiningConfig, mine_hard_negatives
from tillcast.llm.sharded_search import NO_SCORE, TopKMatches
from tillcast.llm.shared_lists import AnchorSearch, cluster_anchors
from tillcast.llm.vectors import quantize


def brute_force_triples(
    rows: list[tuple], anchors: list[tuple], config: MiningConfig = MiningConfig()
) -> list[tuple]:
    triples = []
    min_share = Fraction(str(config.min_share))
    max_share = Fraction(str(config.max_share))
    for anchor_id, anchor_label, anchor_vector in anchors:
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), n, label)
            for n, label, vector in rows
            if n != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, pos_id, _ in [row for row in scored if row[2] == anchor_label][
            : config.positives
        ]:
            candidates = [
                row
                for row in scored
                if row[2] != anchor_label
                and min_share * pos_score <= row[0] <= max_share * pos_score
            ]
            ranked = enumerate(candidates[: config.negatives], 1)
            triples += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_score, neg_id, _) in ranked
            ]
    return triples


def check_shard_search(
    vectors, labels, anchor_ids, same_label, score_range, k, cluster_size
) -> int:
    """Assert that a single-shard search matches a full sort, and return the number of pairs it scored."""
    shard = {"ids": np.arange(len(vectors)), "labels": labels, "vectors": vectors}
    anchors = {name: values[anchor_ids] for name, values in shard.items()}
    clusters = list(cluster_anchors(anchors["vectors"], cluster_size))
    ranges = np.tile(score_range, (len(anchor_ids), 1))
    assert sorted(np.concatenate([cluster.members for cluster in clusters])) == list(
        range(len(anchor_ids))
    )
    top_k = TopKMatches(*np.full((2, len(anchor_ids)), NO_SCORE), k)
    num_scored = AnchorSearch(
        anchors, clusters, same_label, ranges[:, :1], ranges[:, 1:]
    )(shard, top_k)

    expected = []
    for query_index, anchor_id in enumerate(anchor_ids):
        scores = vectors @ vectors[anchor_id]
        is_eligible = (
            ((labels == labels[anchor_id]) == same_label)
            & (scores >= score_range[0])
            & (scores <= score_range[1])
        )
        top_rows = [
            row
            for row in np.argsort(-scores, kind="stable")
            if is_eligible[row] and row != anchor_id
        ][:k]
        expected += [(query_index, row, scores[row]) for row in top_rows]
    assert list(zip(*top_k.matches().to_pydict().values())) == expected
    return num_scored


@settings(deadline=None, max_examples=150)
@given(
    seed=st.integers(0, 999),
    count=st.integers(1, 600),
    dimensions=st.integers(1, 5),
    largest=st.sampled_from([0, 1, 3, 200, 10**9]),
    same_label=st.booleans(),
    shares=st.sampled_from([(-5, 5), (0.2, 0.7), (-0.9, -0.3), (0, 0), (1, -1)]),
    cluster_size=st.sampled_from([1, 4, 64]),
)
def test_early_termination_preserves_exact_top_k(
    seed, count, dimensions, largest, same_label, shares, cluster_size
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-largest, largest, (count, dimensions), endpoint=True)
    labels = rng.integers(3, size=count)
    score_range = [int(share * largest**2) for share in shares]
    check_shard_search(
        vectors,
        labels,
        np.arange(0, count, 20),
        same_label,
        score_range,
        4,
        cluster_size,
    )


def test_clustered_anchors_prune_most_candidates():
    rng = np.random.default_rng(0)
    topics = rng.normal(0, 40, (20, 32))[rng.integers(20, size=8000)]
    vectors = (topics + rng.normal(0, 8, topics.shape)).astype(np.int64)
    anchor_ids = np.arange(640)
    num_scored = check_shard_search(
        vectors, rng.integers(5, size=8000), anchor_ids, False, (0, 10**9), 10, 16
    )
    assert num_scored < 0.25 * len(anchor_ids) * len(vectors)


def test_sharded_batched_search_matches_brute_force_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr("tillcast.llm.sharded_search.WAVE_GROWTH", 2)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (900, 6))
    labels = rng.integers(4, size=900).clip(1)
    vectors[::3] = vectors[0]
    rows = list(zip(range(-100, 800), labels.tolist(), vectors.tolist()))
    df = spark.createDataFrame(rows, "vec_id bigint, label int, vector array<bigint>")
    triples_df = mine_hard_negatives(
        df, df.filter("vec_id % 20 = 0"), shard_rows=50, block_components=64 * 25
    )
    assert_rows_equal(
        triples_df, brute_force_triples(rows, [row for row in rows if row[0] % 20 == 0])
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, "a", [10, -1]),
        (1, "a", [10]),
        (2, "b", [9, 0, 5]),
        (3, "b", [3]),
        (4, "a", []),
        (5, "c", [-4, 1]),
    ]
    rows = [
        (vec_id, label, [float(x) for x in vector])
        for vec_id, label, vector in [*valid_rows, valid_rows[1], (3, "a", [2])]
    ]
    rows += [
        (6, None, [5.0]),
        (None, "b", [5.0]),
        (7, "b", None),
        (8, "b", [5.0, None]),
        (9, "b", [5.0, math.nan]),
    ]
    df = spark.createDataFrame(rows, "vec_id int, label string, embedding array<float>")
    df = with_conflicting_columns(
        df.withColumn("vector", quantize("embedding", 1)), "shard", "score", "rank"
    )
    expected = brute_force_triples(valid_rows, valid_rows)
    assert {(0, 1, 1, 2, 100, 90), (0, 1, 2, 3, 100, 30), (4, 0, 3, 5, 0, 0)} < set(
        expected
    )
    assert_rows_equal(mine_hard_negatives(df, df), expected)
    assert mine_hard_negatives(df.limit(0), df).collect() == []
    assert mine_hard_negatives(df, df.limit(0)).collect() == []
