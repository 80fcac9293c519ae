"""Exact Jaccard similarity self-join of documents on their word shingles, using size-banded tiles.

Similar sets have similar sizes, so sets are bucketed into size bands, and each band is compared only with itself and
the next. A band is partitioned into blocks, and a task compares one or two blocks, a *tile*, by filtering on bitmap
signatures and then verifying exactly.

Tiling whole bands would still pair every document with a fixed fraction of the corpus, so two lossless filters keep
the tiles small. First, a set is pruned if too many of its shingles are unique to it. Second, prefix filtering bands
the remaining sets separately per *hub*, the smallest id of a set that contains one of their rarest shingles: under
a global shingle order, the prefixes of two similar sets must overlap (Chaudhuri, Ganti and Kaushik, 2006).
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.bitmap_tiles import Tile, hash_shingles
from tillcast.llm.components import connected_components
from tillcast.llm.texts import apply_text_udf
from tillcast.operators.frames import lookup_join, salted_join, bloom_prefilter
from tillcast.runtime import materialize

# The first pass samples this multiple of the number of a set's shingles that a matching set may lack.
PROBE_MARGIN = 5 / 3
PROBE_BITS = 48
# Sample one in this many sets to detect hot shingles that need salting. Does not affect results.
SAMPLE_STRIDE = 16
# A large band is split into small blocks up to MAX_SMALL_BLOCKS, after which the blocks grow instead, because each
# block is replicated for every other block. In the initial pass, which avoids that replication, blocks stay small.
SMALL_BLOCK_SETS = 64
MAX_SMALL_BLOCKS = 32
MAX_BLOCK_SETS = 1024
# In the initial pass, one in this many sets is also replicated to a second block, to connect the blocks.
CROSS_BLOCK_STRIDE = 8
BAND_KEY = ["hub", "band"]
TILE_KEY = [*BAND_KEY, "first_block", "second_block"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents match.

    Text is split on ASCII whitespace, and A to Z are lower-cased. A document's set holds its distinct shingles,
    compared by 64-bit hash. A text shorter than ``shingle_words`` yields one shingle; null or blank text yields none.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity (intersection over union) for a match.
        block_shingles: Approximate number of shingles per block; a task holds two blocks. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 2**20

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.block_shingles) < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "A shingle needs a word and a block a shingle; the threshold is above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator()

    def may_suffice(self, overlap: Column) -> Column:
        """Check whether a set of ``size`` shingles can reach the threshold with ``overlap`` shared shingles."""
        return overlap * self.ratio.denominator >= F.col("size") * self.ratio.numerator

    def describe(self, text: Column | str, probes_only: bool) -> Column:
        """Compute the ``size``, 128-bit ``digest`` and ``shingles`` (hash-sampled if ``probes_only``) of a text's set."""
        hash_cutoff = min(1.0, PROBE_MARGIN * (1 - self.threshold)) * 2 ** (
            64 - PROBE_BITS
        )

        def describe_text(text: str) -> dict:
            shingles = hash_shingles(text, self.shingle_words)
            selected = (
                shingles[shingles.view(np.uint64) >> PROBE_BITS < hash_cutoff]
                % 2**PROBE_BITS
                if probes_only
                else shingles
            )
            return {
                "size": len(shingles),
                "digest": xxhash.xxh3_128_digest(shingles),
                "shingles": selected,
            }

        fields = {
            "size": pa.int64(),
            "digest": pa.binary(),
            "shingles": pa.list_(pa.int64()),
        }
        return apply_text_udf(describe_text, pa.struct(fields), text)


class _PreparedSets(NamedTuple):
    """All documents, the classes of identical sets, the ``candidates`` among them, and the prefix index (``seats``)."""

    documents: DataFrame
    classes: DataFrame
    candidates: DataFrame
    seats: DataFrame


def _group_identical_sets(
    probed_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Deduplicate non-empty sets. ``is_candidate`` is false if too many sampled shingles occur in no other row."""
    probes = probed_sets.select("row", F.explode("shingles").alias("probe"))
    probe_counts = probes.groupBy("probe").agg(
        F.count("*").alias("holders"), F.max("row").alias("row")
    )
    singleton_counts = (
        probe_counts.filter("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("lonely"))
    )
    non_empty_sets = (
        probed_sets.filter("size > 0")
        .drop("shingles")
        .join(singleton_counts, "row", "left")
        .fillna(0, ["lonely"])
    )
    return non_empty_sets.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("copies"),
        F.bool_and(similarity.may_suffice(F.col("size") - F.col("lonely"))).alias(
            "is_candidate"
        ),
    )


def _build_prefix_index(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each set by the hubs of its prefix shingles. Two similar sets always share at least one hub.

    Shingles are ordered by document frequency (``holders``) and then by hub. A shingle can be the first one shared
    with a matching set only if it and the shingles after it are enough to reach the threshold. ``room`` is the size
    of the largest set for which they are.
    """
    postings = candidates.select(
        "set_id", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("hub")
    )
    sampled = postings.filter(F.hash("set_id") % SAMPLE_STRIDE == 0).groupBy("shingle")
    estimated_counts = sampled.agg(
        (F.count("*") * SAMPLE_STRIDE).alias("count")
    ).filter(F.col("count") > SAMPLE_STRIDE)
    shared_postings = salted_join(
        postings,
        shingle_stats.filter("holders > 1"),
        ["shingle"],
        "inner",
        estimated_counts,
    )
    runs = shared_postings.groupBy("set_id", "size", "holders", "hub").count()
    suffix_length = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(F.desc("holders"), F.desc("hub"))
    )
    prefix_runs = runs.withColumn("from_here", suffix_length).filter(
        similarity.may_suffice(F.col("from_here"))
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_combined_size = F.call_function(
        "div", F.max("from_here") * (numerator + denominator), F.lit(numerator)
    )
    return materialize(
        prefix_runs.groupBy("set_id", "size", "hub").agg(
            (max_combined_size - F.col("size")).alias("room")
        )
    )


def _apply_positional_filter(prefix_index: DataFrame) -> DataFrame:
    """Keep index entries whose hub has a set such that each one's ``size`` is within the other's ``room``.

    This prunes large clusters of copies of one text that are each edited slightly too much to match any other.
    """
    size_limits = prefix_index.select("hub", "size", "room").union(
        prefix_index.select("hub", "room", F.lit(0))
    )
    limits_by_size = size_limits.groupBy("hub", "size").agg(F.max("room").alias("room"))
    running_max = F.max("room").over(Window.partitionBy("hub").orderBy("size"))
    max_limits = limits_by_size.select("hub", "size", running_max).toDF(
        "hub", "room", "offered"
    )
    return (
        salted_join(prefix_index, max_limits, ["hub", "room"])
        .filter("offered >= size")
        .select("set_id", "size", "hub")
    )


def _prepare_sets(documents: DataFrame, similarity: SimilarityConfig) -> _PreparedSets:
    """Shingle all texts, then re-read the candidates. Full shingle sets are materialized only for candidates."""
    texts = documents.select("doc_id", "text")
    probed = texts.select(
        "doc_id", similarity.describe("text", probes_only=True).alias("set")
    )
    probed_sets = materialize(
        probed.select("doc_id", "set.*", F.monotonically_increasing_id().alias("row"))
    )
    classes = materialize(_group_identical_sets(probed_sets, similarity))

    candidate_texts = bloom_prefilter(
        texts,
        classes.filter("is_candidate").select(F.col("class_id").alias("doc_id")),
        ["doc_id"],
    )
    full_sets = candidate_texts.select(
        F.inline(F.array(similarity.describe("text", probes_only=False)))
    )
    candidates = materialize(
        full_sets.dropDuplicates(["digest"]).withColumn(
            "set_id", F.monotonically_increasing_id()
        )
    )
    members = probed_sets.select("doc_id", F.col("size").alias("n_shingles"), "digest")
    return _PreparedSets(
        members,
        classes,
        candidates,
        materialize(
            _apply_positional_filter(_build_prefix_index(candidates, similarity))
        ),
    )


def _assign_blocks(
    prefix_index: DataFrame,
    similarity: SimilarityConfig,
    max_small_blocks: int | None = MAX_SMALL_BLOCKS,
) -> DataFrame:
    """Assign each set to its own ``band`` and the one below, and hash it into a ``block`` within each.

    Bands whose sets all belong to one ``group`` are already connected and are skipped. If a band's largest group
    exceeds one block, it gets dedicated blocks, numbered after the ``mixed_blocks``.
    """

    def count_blocks(weight: Column, num_sets: Column) -> Column:
        small_blocks = F.least(
            F.ceil(num_sets / SMALL_BLOCK_SETS), F.lit(max_small_blocks)
        )
        return F.greatest(F.ceil(weight / similarity.block_shingles), small_blocks)

    own_band = F.floor(F.log(1.01 / similarity.threshold, F.col("size")))
    banded = prefix_index.withColumn("band", F.explode(F.array(own_band, own_band - 1)))
    banded = banded.withColumn("is_resident", F.col("band") == own_band)
    group_stats = banded.groupBy(*BAND_KEY, "group").agg(
        F.sum(
            F.greatest("size", F.lit(similarity.block_shingles // MAX_BLOCK_SETS))
        ).alias("weight"),
        F.count("*").alias("sets"),
        F.max("is_resident").alias("is_resident"),
    )
    large_group = F.max(
        F.when(
            count_blocks(F.col("weight"), F.col("sets")) > 1,
            F.struct("weight", "sets", "group"),
        )
    )
    large_weight, large_set_count = (
        F.coalesce(large_group[name], F.lit(0)) for name in ("weight", "sets")
    )
    band_stats = group_stats.groupBy(BAND_KEY).agg(
        ((F.count("*") > 1) & F.max("is_resident")).alias("is_open"),
        large_group["group"].alias("large_group"),
        count_blocks(large_weight, large_set_count).alias("own_blocks"),
        count_blocks(
            F.sum("weight") - large_weight, F.sum("sets") - large_set_count
        ).alias("mixed_blocks"),
    )
    set_hash = F.xxhash64("set_id")
    mixed_blocks = F.col("mixed_blocks")
    block = F.when(
        F.col("group") == F.col("large_group"),
        mixed_blocks + F.pmod(set_hash, "own_blocks"),
    )
    active_entries = lookup_join(
        banded, materialize(band_stats.filter("is_open")), BAND_KEY, "inner"
    )
    return active_entries.withColumn(
        "block", block.otherwise(F.pmod(set_hash, mixed_blocks))
    )


def _replicate_to_all_tiles(block_assignments: DataFrame) -> DataFrame:
    """Replicate each set to every tile of its block. A group's dedicated blocks are not paired with each other."""
    block = F.col("block")
    mixed_blocks = F.col("mixed_blocks")
    last_block = (
        F.when(block < mixed_blocks, mixed_blocks + F.col("own_blocks")).otherwise(
            mixed_blocks
        )
        - 1
    )
    paired = block_assignments.withColumn(
        "other", F.explode(F.sequence(F.lit(0), last_block))
    )
    return paired.withColumns(
        {
            "first_block": F.least(block, "other"),
            "second_block": F.greatest(block, "other"),
        }
    )


def _replicate_to_initial_tiles(block_assignments: DataFrame) -> DataFrame:
    """Assign each set to its block's diagonal tile, and replicate a sample to that of a second block."""
    extra_block = F.pmod(F.hash("set_id"), F.col("mixed_blocks") * CROSS_BLOCK_STRIDE)
    blocks = F.array_distinct(
        F.array_compact(
            F.array("block", F.when(extra_block < F.col("mixed_blocks"), extra_block))
        )
    )
    replicated = block_assignments.withColumn("block", F.explode(blocks))
    return replicated.withColumns(
        {"first_block": F.col("block"), "second_block": F.col("block")}
    )


def _find_similar_pairs(
    tiles: DataFrame, candidates: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    def compare_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("size")
        ids, is_resident, blocks, groups = (
            rows[name].to_numpy()
            for name in ("set_id", "is_resident", "block", "group")
        )
        tile = Tile(
            [shingles.values.to_numpy() for shingles in rows["shingles"]],
            is_resident.sum(),
            blocks,
            groups,
        )
        left, right, overlap = (
            np.array(list(tile.links(threshold, spanning)), np.int64).reshape(-1, 3).T
        )
        return pa.table({"left": ids[left], "right": ids[right], "shared": overlap})

    tile_entries = materialize(
        tiles.select(*TILE_KEY, "set_id", "size", "is_resident", "block", "group")
    )
    shingle_sets = bloom_prefilter(
        candidates.select("set_id", "shingles"), tile_entries, ["set_id"]
    )
    with_shingles = tile_entries.join(shingle_sets.hint("merge"), "set_id")
    return with_shingles.groupBy(TILE_KEY).applyInArrow(
        compare_tile, "left bigint, right bigint, shared bigint"
    )


def _with_group(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``group`` of each row's set, using the ``roots`` returned by ``connected_components``."""
    with_roots = df.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return with_roots.withColumn("group", F.coalesce("root", "set_id")).drop("root")


def jaccard_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each row of ``documents`` with the smallest ``doc_id`` in its connected component of similar documents.

    The components are those of the full similarity graph, but pairs already known to be connected are skipped.
    Identical sets are merged up front. An initial pass compares each remaining set within one block of one hub, which
    connects most near-duplicates; a second pass compares all tiles that still hold unconnected sets. The work for
    a very large duplicate cluster is therefore linear in its size.

    A document without shingles forms its own component. Duplicate rows are all kept, and rows that share an id are
    matched only on their texts. A null id labels a component only if the component has no other id. Empty input
    returns no rows. Each text is loaded in full, at about 100 bytes of memory per word, but is never shuffled.
    ``documents`` is scanned twice, so it should be a stored table.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``.
    """
    sets = _prepare_sets(documents, similarity)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _find_similar_pairs(
            tiles, sets.candidates, similarity.ratio, spanning=True
        ).select("left", "right")

    min_hubs = (
        sets.seats.groupBy("set_id", "size")
        .agg(F.min("hub").alias("hub"))
        .withColumn("group", F.col("set_id"))
    )
    roots = connected_components(
        find_edges(
            _replicate_to_initial_tiles(
                _assign_blocks(min_hubs, similarity, max_small_blocks=None)
            )
        )
    )
    roots = connected_components(
        roots.union(
            find_edges(
                _replicate_to_all_tiles(
                    _assign_blocks(_with_group(sets.seats, roots), similarity)
                )
            )
        )
    )

    grouped = _with_group(sets.candidates.select("set_id", "digest"), roots)
    grouped = materialize(
        grouped.join(sets.classes.select("digest", "class_id"), "digest")
    )
    labelled = salted_join(
        grouped,
        grouped.groupBy("group").agg(F.min("class_id").alias("reached")),
        ["group"],
    )
    class_labels = sets.classes.select("digest", "class_id").join(
        labelled.select("digest", "reached"), "digest", "left"
    )
    return salted_join(sets.documents, class_labels, ["digest"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("reached", "class_id", "doc_id").alias("component_id"),
    )


class JaccardJoinResult(NamedTuple):
    """All matches in a corpus. Documents with identical sets form a class, identified by its smallest ``doc_id``.

    Attributes:
        members: One row per input row: ``doc_id``, ``n_shingles``, ``class_id`` and its match count, ``links``.
        pairs: One row per matching class pair: ``left_id``, ``right_id``, ``shared`` shingles and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find all matching pairs of distinct sets, for auditing. Edge cases and long texts behave as in ``jaccard_groups``.

    Exact duplicates are not expanded into pairs, but near-duplicates are, so use ``jaccard_groups`` if there are many.
    """
    sets = _prepare_sets(documents, similarity)
    tiles = _replicate_to_all_tiles(
        _assign_blocks(sets.seats.withColumn("group", F.col("set_id")), similarity)
    )
    matches = _find_similar_pairs(
        tiles, sets.candidates, similarity.ratio, spanning=False
    )
    pairs = matches.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
        "shared",
    )
    pairs = materialize(pairs.distinct())
    class_info = F.struct("class_id", "digest", "size", "copies")
    class_lookup = materialize(
        sets.candidates.drop("shingles")
        .join(sets.classes, "digest")
        .select("set_id", class_info)
    )
    for side in "left", "right":
        pairs = materialize(
            salted_join(pairs, class_lookup.toDF(side, f"{side}_end"), [side])
        )

    left = F.least("left_end", "right_end")
    right = F.greatest("left_end", "right_end")
    match_counts = [
        F.struct(source["digest"], target["copies"].alias("links"))
        for source, target in [(left, right), (right, left)]
    ]
    within_class = sets.classes.select(
        "digest", (F.col("copies") - 1).alias("links"), "class_id"
    )
    cross_class = pairs.select(F.inline(F.array(*match_counts))).toDF("digest", "links")
    totals = within_class.unionByName(cross_class, allowMissingColumns=True).groupBy(
        "digest"
    )
    totals = totals.agg(
        F.min("class_id").alias("class_id"), F.sum("links").alias("links")
    )
    members = (
        salted_join(sets.documents, totals, ["digest"])
        .drop("digest")
        .fillna(0, ["links"])
    )
    return JaccardJoinResult(
        members.withColumn("class_id", F.coalesce("class_id", "doc_id")),
        pairs.select(
            left["class_id"].alias("left_id"),
            right["class_id"].alias("right_id"),
            "shared",
            (F.col("shared") / (left["size"] + right["size"] - F.col("shared"))).alias(
                "similarity"
            ),
        ),
    )
