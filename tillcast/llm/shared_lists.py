"""Exact search in which anchors with similar directions share one sorted candidate list (Abuzaid et al., 2019).

All anchors in a cluster lie within some angle, the spread, of its axis. A candidate's angle to any of them is therefore
at least its angle to the axis minus the spread, which gives an upper bound on its score per unit of anchor norm.
Candidates are sorted by this bound once per cluster. The cluster's anchors scan the list together using matrix
multiplication, and each terminates early once the bound shows that no remaining candidate can enter its top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillcast.llm.limbs import exact_products, split_limbs
from tillcast.llm.sharded_search import TopKMatches, Shard
from tillcast.llm.vectors import require_int64_range, pad_or_truncate

BISECT_ITERATIONS = 3
FIRST_STRIDE, LONGEST_STRIDE = 64, 4096
# Covers rounding error in angles and norms, so that an upper bound is never too low.
TOLERANCE = 1e-6


def _normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _angles(directions: np.ndarray, axis: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ axis, -1, 1))


class Cone(NamedTuple):
    """A cluster of anchors whose ``members`` all lie within the angle ``spread`` of ``axis``."""

    members: np.ndarray
    axis: np.ndarray
    spread: float

    def bounds(self, directions: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score against a unit-norm member."""
        return norms * (
            np.cos(np.maximum(_angles(directions, self.axis) - self.spread, 0))
            + TOLERANCE
        )


def _bisect(directions: np.ndarray) -> list[np.ndarray]:
    """Split row indices in two by spherical 2-means. Each split gets at least an eighth of the rows, even with ties."""
    first_centroid = directions[(directions @ directions.sum(axis=0)).argmin()]
    centroids = first_centroid, directions[(directions @ first_centroid).argmin()]
    min_size = max(1, len(directions) // 8)
    for _ in range(BISECT_ITERATIONS):
        projections = directions @ (centroids[1] - centroids[0])
        split_point = np.clip(
            np.count_nonzero(projections < 0), min_size, len(directions) - min_size
        )
        splits = np.split(np.argsort(projections), [split_point])
        centroids = [_normalize(directions[split].sum(axis=0)) for split in splits]
    return splits


def cluster_anchors(vectors: np.ndarray, cluster_size: int) -> Iterator[Cone]:
    """Bisect anchors by direction until no cluster has more than ``cluster_size`` members."""
    directions = _normalize(vectors)
    pending = [np.arange(len(vectors))]
    while pending:
        members = pending.pop()
        if len(members) > cluster_size:
            pending += [members[split] for split in _bisect(directions[members])]
        else:
            axis = _normalize(directions[members].sum(axis=0))
            yield Cone(members, axis, _angles(directions[members], axis).max())


@dataclass(frozen=True)
class AnchorSearch:
    """Top-k search for a block of anchors, each with one or more score ranges.

    Each (anchor, range) pair is one query, indexed by anchor and then by range. Self-matches are excluded by id.

    Attributes:
        anchors: The anchors' ``ids``, ``labels`` and ``vectors``.
        cones: The anchor clusters.
        same_label: Whether a candidate's label must equal the anchor's (True) or differ from it (False).
        lowest: The minimum score, by anchor and range.
        highest: The maximum score, by anchor and range. A range with its maximum below its minimum matches nothing.
    """

    anchors: Shard
    cones: list[Cone]
    same_label: bool
    lowest: np.ndarray
    highest: np.ndarray

    def __call__(self, shard: Shard, top_k: TopKMatches) -> int:
        """Update ``top_k`` with the shard's qualifying candidates and return the number of pairs scored."""
        vectors = pad_or_truncate(shard["vectors"], self.anchors["vectors"].shape[1])
        directions = _normalize(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        limbs = split_limbs(vectors)
        num_scored = 0
        for cone in self.cones:
            bounds = cone.bounds(directions, norms)
            label_filter = (
                np.isin(shard["labels"], self.anchors["labels"][cone.members])
                if self.same_label
                else slice(None)
            )
            candidates = np.arange(len(bounds))[label_filter]
            candidates = candidates[np.argsort(-bounds[candidates])]
            num_scored += self._walk(
                cone.members,
                candidates,
                bounds,
                shard | {"limbs": limbs, "lengths": norms},
                top_k,
            )
        return num_scored

    def _walk(
        self,
        members: np.ndarray,
        candidates: np.ndarray,
        bounds: np.ndarray,
        shard: Shard,
        top_k: TopKMatches,
    ) -> int:
        vectors = self.anchors["vectors"][members]
        norms = np.linalg.norm(vectors, axis=1)
        limbs = split_limbs(vectors)
        require_int64_range(norms.max() * shard["lengths"].max(), "scores")
        num_ranges = self.lowest.shape[1]
        start, stride, num_scored = 0, FIRST_STRIDE, 0
        while start < len(candidates):
            max_scores = self.highest[members]
            thresholds = np.maximum(
                self.lowest[members], top_k.floors.reshape(-1, num_ranges)[members]
            )
            min_thresholds = thresholds.min(
                axis=1, where=thresholds <= max_scores, initial=np.iinfo(np.int64).max
            )
            is_active = bounds[candidates[start]] * norms >= min_thresholds
            if not is_active.all():
                members = members[is_active]
                norms = norms[is_active]
                limbs = limbs[:, is_active]
                if not len(members):
                    break
                continue

            rows = candidates[start : start + stride]
            scores = exact_products(limbs, shard["limbs"][:, rows])
            member_idx, row_idx = np.nonzero(
                (scores >= min_thresholds[:, None])
                & (scores <= max_scores.max(axis=1, keepdims=True))
            )
            anchor = members[member_idx]
            row = rows[row_idx]
            score = scores[member_idx, row_idx]
            is_eligible = (
                self.anchors["labels"][anchor] == shard["labels"][row]
            ) == self.same_label
            is_eligible &= self.anchors["ids"][anchor] != shard["ids"][row]
            match_idx, range_idx = np.nonzero(
                is_eligible[:, None]
                & (score[:, None] >= thresholds[member_idx])
                & (score[:, None] <= max_scores[member_idx])
            )
            top_k.offer(
                anchor[match_idx] * num_ranges + range_idx,
                shard["ids"][row[match_idx]],
                score[match_idx],
            )
            start = start + stride
            stride = min(2 * stride, LONGEST_STRIDE)
            num_scored = num_scored + scores.size
        return num_scored
