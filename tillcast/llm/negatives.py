"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Negatives that score as high as the positive are often mislabelled, so only those within a band relative to the
positive's score are kept. Anchors are clustered by direction, and each cluster scans every shard using one shared
candidate list: first for its positives, then for all of their negatives in a single pass. Both searches are exact.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal, create_empty_df
from tillcast.llm.sharded_search import (
    BLOCK_COMPONENTS,
    NO_SCORE,
    SHARD_ROWS,
    Shard,
    ShardedVectors,
    deduplicate_vectors,
    iter_query_blocks,
)
from tillcast.llm.shared_lists import AnchorSearch, cluster_anchors
from tillcast.llm.vectors import as_matrix

TRIPLE_COLUMNS = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _floor_fraction(scores: np.ndarray, ratio: float) -> np.ndarray:
    numerator, denominator = Fraction(ratio).limit_denominator().as_integer_ratio()
    quotient, remainder = np.divmod(scores, denominator)
    return quotient * numerator + remainder * numerator // denominator


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining (anchor, positive, negative) triplets.

    Attributes:
        positives: Number of top-scoring rows with the same label to pair with each anchor, excluding itself.
        negatives: Number of negatives per anchor-positive pair.
        min_share: Minimum score of a negative, as a fraction of the positive's score.
        max_share: Maximum score of a negative, as a fraction of the positive's score.
        cluster_size: Maximum anchors per shared candidate list. Smaller clusters stop scanning earlier but require
            sorting more lists.
    """

    positives: int = 5
    negatives: int = 10
    min_share: float = 0.3
    max_share: float = 0.9
    cluster_size: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.cluster_size) < 1
            or not 0 <= self.min_share <= self.max_share <= 1
        ):
            raise ValueError(
                "The counts must be at least 1, and the shares must rise from 0 to at most 1."
            )

    def band(self, positive_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive lower and upper integer bounds on a negative's score."""
        min_scores = -_floor_fraction(-positive_scores, self.min_share)
        return min_scores, _floor_fraction(positive_scores, self.max_share)


def _labelled(rows: DataFrame) -> DataFrame:
    """Return the valid, deduplicated rows, with labels of any type hashed to 64 bits."""
    return deduplicate_vectors(rows.filter(F.isnotnull("label")), "label").withColumn(
        "label", F.xxhash64("label")
    )


def _build_shard(rows: pa.Table) -> Shard:
    return {
        "ids": rows["vec_id"].to_numpy(),
        "labels": rows["label"].to_numpy(),
        "vectors": as_matrix(rows["vector"]),
    }


def _mine_block(
    candidates: ShardedVectors, anchors: Shard, config: MiningConfig
) -> DataFrame:
    num_anchors = len(anchors["ids"])
    clusters = list(cluster_anchors(anchors["vectors"], config.cluster_size))
    unbounded_band = np.full((num_anchors, 1), NO_SCORE), np.full(
        (num_anchors, 1), ~NO_SCORE
    )
    positives_df = candidates.best(
        AnchorSearch(anchors, clusters, True, *unbounded_band),
        num_anchors,
        config.positives,
    ).select(
        array_literal(anchors["ids"].tolist(), "array<bigint>")[
            F.col("question").cast("int")
        ].alias("anchor_id"),
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        (F.col("question") * config.positives + F.col("rank") - 1).alias("question"),
    )

    query_indices, positive_scores = (
        column.to_numpy()
        for column in positives_df.select("question", "positive_score").toArrow()
    )
    min_scores = np.full((num_anchors, config.positives), ~NO_SCORE)
    max_scores = np.full((num_anchors, config.positives), NO_SCORE)
    min_scores.flat[query_indices], max_scores.flat[query_indices] = config.band(
        positive_scores
    )
    negatives_df = candidates.best(
        AnchorSearch(anchors, clusters, False, min_scores, max_scores),
        min_scores.size,
        config.negatives,
    )
    renamed_df = negatives_df.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    return renamed_df.join(positives_df, "question").drop("question")


def mine_hard_negatives(
    vectors_df: DataFrame,
    anchors_df: DataFrame,
    config: MiningConfig = MiningConfig(),
    shard_rows: int = SHARD_ROWS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """For each anchor-positive pair, find the top-scoring rows with a different label within the score band.

    The score is the inner product with the anchor, with ties broken by the smaller ``vec_id``. Fewer rows are
    returned when fewer qualify: none for an anchor whose label no other row has, or for a positive with an empty band.
    Rows with a null ID, label, vector or vector component are ignored. Shorter vectors, including empty ones, are
    zero-padded. Duplicate IDs are resolved by keeping the greatest vector, then the greatest label. If either input
    is empty, so is the result. Scores that could overflow 64 bits raise an error.

    Data is never partitioned by label or vector, so skew in either is safe.

    Args:
        vectors_df: Candidates with an integer ``vec_id``, a ``label`` and an integer array ``vector``.
        anchors_df: Anchors with the same three columns and types.
        config: Mining settings.
        shard_rows: Approximate number of candidates a task holds in memory at a time.
        block_components: Maximum number of anchor vector components to broadcast at a time.

    Returns:
        A DataFrame with ``TRIPLE_COLUMNS``. ``rank`` is the negative's 1-based rank within its anchor-positive pair.
    """
    candidates = ShardedVectors(_labelled(vectors_df), _build_shard, shard_rows)
    anchor_blocks = map(
        _build_shard, iter_query_blocks(_labelled(anchors_df), block_components)
    )
    triplet_dfs = [_mine_block(candidates, block, config) for block in anchor_blocks]
    return reduce(
        DataFrame.unionByName,
        triplet_dfs,
        create_empty_df(vectors_df.sparkSession, TRIPLE_COLUMNS),
    )
