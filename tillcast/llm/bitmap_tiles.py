"""Executor-side logic for the Jaccard similarity join: building shingle sets and comparing the sets within a tile.

Each shingle toggles one hashed bit in its set's bitmap signature. Shared shingles cancel out, so the Hamming distance
of two signatures is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). This
gives an upper bound on their overlap, and only pairs that can still reach the threshold are intersected exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

BITMAP_BITS_PER_SHINGLE = 4
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes of the full text."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.encode().lower().split()), np.uint64
    )
    window_size = min(shingle_words, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - window_size + 1]
    for offset in range(1, window_size):
        hashes = (hashes ^ (hashes >> 29)) * HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes = np.sort(hashes.view(np.int64))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two sorted arrays. ``right`` must not be empty."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def build_bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, with the width sized for the largest set."""
    width = (
        2 ** (max(64, BITMAP_BITS_PER_SHINGLE * max(map(len, sets))) - 1).bit_length()
    )
    parity_bits = (
        np.bincount(shingles & (width - 1), minlength=width) & 1 for shingles in sets
    )
    return np.stack([np.packbits(bits) for bits in parity_bits]).view(np.uint64)


@dataclass
class Tile:
    """Shingle sets from two adjacent size bands, sorted by ascending size.

    Attributes:
        sets: The shingle hashes of each set.
        residents: Number of sets in the lower band. Pairs within the upper band are compared in another tile.
        blocks: Block ID of each set. If the tile has two blocks, only cross-block pairs are compared.
        groups: Connected component ID of each set. Sets in the same component are not compared.
        intersections: Number of exact intersections computed for pairs that passed the bitmap filter.
    """

    sets: list[np.ndarray]
    residents: int
    blocks: np.ndarray
    groups: np.ndarray
    intersections: int = 0

    def links(
        self, threshold: Fraction, spanning: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the indices and overlap size of each pair with a Jaccard similarity of at least ``threshold``.

        With ``spanning``, pairs already connected by earlier edges are skipped, so a tile full of near-duplicates
        needs about one intersection per set.
        """
        sizes = np.array(list(map(len, self.sets)))
        bitmaps = build_bitmap_signatures(self.sets)
        groups = self.groups.copy()
        numerator, denominator = threshold.as_integer_ratio()
        candidate_ends = np.searchsorted(
            sizes, sizes * denominator // numerator, "right"
        )
        is_single_block = self.blocks.min() == self.blocks.max()
        for left in range(min(self.residents, len(sizes) - 1)):
            candidates = np.arange(left + 1, candidate_ends[left])
            candidates = candidates[
                (groups[candidates] != groups[left])
                & (is_single_block | (self.blocks[candidates] != self.blocks[left]))
            ]
            size_sums = sizes[left] + sizes[candidates]
            min_overlaps = -(-size_sums * numerator // (numerator + denominator))
            passes_filter = (
                size_sums
                - np.bitwise_count(bitmaps[candidates] ^ bitmaps[left]).sum(
                    axis=1, dtype=int
                )
            ) // 2 >= min_overlaps
            for right, min_overlap in zip(
                candidates[passes_filter], min_overlaps[passes_filter]
            ):
                if groups[right] == groups[left]:
                    continue
                self.intersections += 1
                if (
                    overlap := intersection_size(self.sets[left], self.sets[right])
                ) >= min_overlap:
                    yield left, right, overlap
                    if spanning:
                        groups[groups == groups[right]] = groups[left]
