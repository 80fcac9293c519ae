"""Partitioning scheme and compaction policy for keyed tables."""

import json
import math
from bisect import bisect_right
from collections import Counter
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal, bucket_index
from tillcast.sources import files

LAYOUT_FILE = "_LAYOUT"
HASH_SPACE_SIZE = 2**31
# Approximate maximum rows per hash partition. Larger partitions are split when they are rewritten.
PART_ROWS = 250_000
GROWTH_FACTOR = 4
# Compact a partition once its deltas reach this fraction of its base rows, which bounds write amplification.
COMPACTION_THRESHOLD = 0.25
MAX_CHANGE_SETS = 8
# Size of the hash-to-partition lookup table, and the most partition boundaries per cell before falling back to a search.
CELLS_PER_PART, MAX_STARTS_PER_CELL = 2, 8


def _partition_for_hash(hash_col: Column, lower_bounds: list[int]) -> Column:
    """Compute ``bucket_index`` for hashes with a lookup table, which supports codegen; array search is interpreted."""
    shift_bits = (
        HASH_SPACE_SIZE // (CELLS_PER_PART * len(lower_bounds))
    ).bit_length() - 1
    first_indices = [
        bisect_right(lower_bounds, cell_start) - 1
        for cell_start in range(0, HASH_SPACE_SIZE + 1, 2**shift_bits)
    ]
    max_bounds_per_cell = max(
        next_index - index for index, next_index in pairwise(first_indices)
    )
    if max_bounds_per_cell > MAX_STARTS_PER_CELL:
        return bucket_index(hash_col, lower_bounds)
    first_index = array_literal(first_indices, "array<int>")[
        F.shiftright(hash_col, shift_bits)
    ]
    padded_bounds = lower_bounds + [HASH_SPACE_SIZE] * max_bounds_per_cell
    bound_checks = (
        array_literal(padded_bounds, "array<bigint>")[first_index + offset] <= hash_col
        for offset in range(1, max_bounds_per_cell + 1)
    )
    return sum((check.cast("int") for check in bound_checks), first_index)


@dataclass(frozen=True)
class Layout:
    """Partition metadata for one version of a table.

    Attributes:
        key: The key columns. The first one determines a row's partition.
        columns: The table schema as a DDL string.
        span: The range width, in consecutive key values; ``None`` for hash partitioning.
        part_count: The maximum number of range partitions, or the minimum number of hash partitions.
        starts: The lower bound of each hash partition, in ascending order. Each bound is also the partition's name.
        parts: Row counts by version for each non-empty partition: the base version first, then its deltas.
        note: The commit note supplied by the writer.
    """

    key: list[str]
    columns: str
    span: int | None
    part_count: int
    starts: list[int] = field(default_factory=lambda: [0])
    parts: dict[str, dict[str, int]] = field(default_factory=dict)
    note: str = ""

    @classmethod
    def of_version(cls, spark: SparkSession, path: str) -> "Layout":
        """Load the layout from a version directory."""
        return cls(**json.loads(files.read_text(spark, f"{path}/{LAYOUT_FILE}")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this layout to a version directory, adding the row counts of the data just written there."""
        partitions = dict(self.parts)
        version = path.rpartition("/")[2]
        for partition, row_count in (
            spark.read.schema("part string")
            .parquet(path)
            .groupBy("part")
            .count()
            .collect()
        ):
            partitions[partition] = partitions.get(partition, {}) | {version: row_count}
        files.write_text(
            spark,
            f"{path}/{LAYOUT_FILE}",
            json.dumps(asdict(replace(self, parts=partitions))),
        )

    def place(self) -> Column:
        """Return the position used to sort rows within files: the first key column, or its hash."""
        key_col = F.col(self.key[0])
        return (
            F.pmod(F.xxhash64(key_col), F.lit(HASH_SPACE_SIZE))
            if self.span is None
            else key_col.cast("long")
        )

    def part(self, position: Column) -> Column:
        """Return the name of the partition that contains ``position``."""
        if self.span is None:
            return array_literal(self.starts, "array<string>")[
                _partition_for_hash(position, self.starts)
            ]
        return F.pmod(F.floor(position / self.span), F.lit(self.part_count)).cast(
            "string"
        )

    def parts_of(self, keys_df: DataFrame) -> Counter[str]:
        """Count the rows of ``keys_df`` in each partition."""
        return Counter(dict(keys_df.groupBy(self.part(self.place())).count().collect()))

    def rows_in(self, partition: str) -> int:
        """Return a partition's physical row count, including deltas and the rows they supersede."""
        return sum(self.parts.get(partition, {}).values())

    def sized_for(self, df: DataFrame) -> "Layout":
        """Return a layout with enough hash partitions for ``df``, or with ranges wide enough to allow for key growth."""
        if self.span is None:
            return self._split({"0": max(df.count(), self.part_count * PART_ROWS)})
        min_key, max_key = df.agg(F.min(self.key[0]), F.max(self.key[0])).first()
        return replace(
            self,
            span=max(
                self.span,
                GROWTH_FACTOR * ((max_key or 0) - (min_key or 0)) // self.part_count,
            ),
        )

    def _split(self, row_counts: dict[str, int]) -> "Layout":
        lower_bounds = set()
        for start, end in zip(self.starts, [*self.starts[1:], HASH_SPACE_SIZE]):
            num_splits = math.ceil(row_counts.get(str(start), 1) / PART_ROWS)
            lower_bounds |= {
                start + (end - start) * i // num_splits for i in range(num_splits)
            }
        return replace(self, starts=sorted(lower_bounds))

    def making_room(
        self, change_counts: Counter[str], max_delta_rows: float
    ) -> "Layout":
        """Plan compaction for an upsert and return the layout of the retained data. Everything else is rewritten.

        A partition is compacted when its deltas reach ``COMPACTION_THRESHOLD``. Partitions with the largest deltas
        are also compacted until at most ``max_delta_rows`` delta rows remain. Any other changed partition with too
        many deltas merges its smallest ones.
        """
        version_sizes = {
            partition: list(versions.values())
            for partition, versions in self.parts.items()
        }
        delta_counts = (
            Counter(
                {
                    partition: sum(row_counts[1:])
                    for partition, row_counts in version_sizes.items()
                }
            )
            + change_counts
        )
        to_compact = {
            partition
            for partition in change_counts
            if delta_counts[partition]
            >= COMPACTION_THRESHOLD * version_sizes.get(partition, [0])[0]
        }
        remaining = sorted(
            delta_counts.keys() - to_compact,
            key=lambda partition: (delta_counts[partition], partition),
        )
        to_compact |= {
            partition
            for partition, total in zip(
                remaining, accumulate(map(delta_counts.get, remaining))
            )
            if total > max_delta_rows
        }

        def get_retained_versions(partition: str) -> dict[str, int]:
            row_counts = version_sizes[partition]
            merged_count = change_counts[partition]
            if merged_count and len(row_counts) > MAX_CHANGE_SETS:
                merged_count += row_counts.pop()
                while len(row_counts) > 1 and row_counts[-1] <= 2 * merged_count:
                    merged_count += row_counts.pop()
            return dict(zip(self.parts[partition], row_counts))

        layout = replace(
            self,
            parts={
                partition: get_retained_versions(partition)
                for partition in self.parts
                if partition not in to_compact
            },
        )
        return (
            layout
            if self.span
            else layout._split(
                {
                    partition: self.rows_in(partition) + change_counts[partition]
                    for partition in to_compact
                }
            )
        )
