"""Tests for sharding with weighted rendezvous hashing."""

import math
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, with_conflicting_columns
from tests.plans import NO_BROADCASTS, session_settings, get_shuffles
from tillcast.llm.sharding import assign_shards, rendezvous_shard, write_shards


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_follow_weights_and_resharding_moves_minimal_rows(spark):
    weight_configs = [1, 2, 1, 4], [1, 2, 1, 4, 2], [1, 0, 1, 4]
    rows = (
        spark.range(20_000)
        .select([rendezvous_shard("id", weights) for weights in weight_configs])
        .collect()
    )
    sizes = Counter(before for before, _, _ in rows)
    assert [sizes[shard] for shard in range(4)] == pytest.approx(
        [2500, 5000, 2500, 10_000], rel=0.06
    )
    moved = Counter(after_add for before, after_add, _ in rows if after_add != before)
    assert moved == {4: pytest.approx(4000, rel=0.06)}
    assert all(
        (after_remove != before) == (before == 1) for before, _, after_remove in rows
    )


def reference_draw(seed: int, key: int, *salts: int) -> float:
    hash_value = 42
    for data in (
        struct.pack("<i", seed),
        struct.pack("<q", key),
        *(struct.pack("<i", salt) for salt in salts),
    ):
        hash_value = xxhash.xxh64_intdigest(data, hash_value)
    return ((hash_value >> 12) + 0.5) / 2**52


def test_assigns_each_key_to_shard_with_highest_reference_score(spark):
    weights = [1, 2.5, 0, 4]
    for key, shard in (
        spark.range(-200, 200)
        .select("id", rendezvous_shard("id", weights, seed=3))
        .collect()
    ):
        scores = [
            weight / -math.log(reference_draw(3, key, shard_id))
            for shard_id, weight in enumerate(weights)
        ]
        assert shard == scores.index(max(scores))


def test_slots_are_contiguous_and_deterministic_and_text_is_shuffled_once(spark):
    df = corpus(spark, [(n, f"text {n}") for n in range(3000)])
    sharded_df = assign_shards(df, [1] * 5)
    with session_settings(spark, NO_BROADCASTS):
        assert (
            sum(
                "text#" in shuffle
                for shuffle in get_shuffles(assign_shards(df, [1] * 5))
            )
            == 1
        )
    assert_contiguous_slots(sharded_df.collect())
    assert_rows_equal(assign_shards(df.repartition(7), [1] * 5), sharded_df)


def test_skewed_key_gets_contiguous_slots(spark):
    df = spark.range(0, 6000, 1, 6).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), "id"
    )
    rows = assign_shards(df, [1, 1, 1]).collect()
    assert sorted(row.id for row in rows) == list(range(6000))
    assert len({row.shard for row in rows if row.doc_id is None}) == 1
    assert_contiguous_slots(rows)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_write_shards_preserves_all_rows(spark, tmp_path, rows):
    df = with_conflicting_columns(corpus(spark, rows), "shard", "slot", "_range")
    written_df = write_shards(assign_shards(df, [1, 3]), str(tmp_path / "shards"))
    assert_rows_equal(written_df.drop("shard", "slot"), df.drop("shard", "slot"))
    assert_contiguous_slots(written_df.collect())


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("inf")], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        rendezvous_shard("doc_id", weights)
