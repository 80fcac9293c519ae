"""Merge-on-read upserts on plain Parquet, with a cost per change that is roughly independent of table size."""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal, create_empty_df
from tillcast.operators.frames import align_key_types, lookup_join
from tillcast.runtime import get_broadcast_row_limit, materialize
from tillcast.sources.layout import Layout
from tillcast.sources.schemas import to_ddl
from tillcast.sources.versions import Versions

# Default number of range partitions per core of the cluster that first writes the table.
RANGE_PARTITIONS_PER_CORE = 64
# Files are sorted by position and use small pages, so Parquet's page index can skip pages with no lookup key.
PAGE_ROWS = 250
# Each lookup key adds a term to one scan's predicate. Partitions whose keys fit in no scan are read in full.
KEYS_PER_SCAN, MAX_SEEKING_SCANS = 256, 32
# These predicates are expensive to plan and compile, so use one only if it reads at most this fraction of a partition.
MAX_LOOKUP_FRACTION = 0.25
CHANGE_COLUMNS = "_deleted boolean, _follows bigint"


def _build_position_predicate(positions: Sequence[int]) -> str:
    """Build a balanced OR tree of equalities, since Parquet's page index uses only the min and max of an ``IN`` list."""
    mid = len(positions) // 2
    return (
        f"({_build_position_predicate(positions[:mid])} OR {_build_position_predicate(positions[mid:])})"
        if mid
        else f"_place = {positions[0]}"
    )


def _plan_page_skipping_scans(
    key_counts: Counter[str], layout: Layout
) -> dict[str, int]:
    """Assign a scan ID to each partition that benefits from page skipping, starting with the fewest lookup keys."""
    scan_ids, scan_id, num_terms = {}, 0, 0
    candidates = (
        partition
        for partition, num_keys in key_counts.items()
        if num_keys * PAGE_ROWS <= MAX_LOOKUP_FRACTION * layout.rows_in(partition)
    )
    for num_keys, partition in sorted(
        (key_counts[partition], partition) for partition in candidates
    ):
        scan_id, num_terms = (
            (scan_id, num_terms + num_keys)
            if num_terms + num_keys <= KEYS_PER_SCAN
            else (scan_id + 1, num_keys)
        )
        if num_terms > KEYS_PER_SCAN or scan_id == MAX_SEEKING_SCANS:
            break
        scan_ids[partition] = scan_id
    return scan_ids


class KeyedTable:
    """A persisted table in which newer rows replace all older rows with the same key. Keys must not be null.

    Keys that increase over time are range-partitioned, so new keys only add partitions. Other keys are hashed into
    partitions of bounded size, which split as the table grows. Lookups prune partitions by key and also skip pages
    in partitions with few lookup keys. An upsert writes only deltas for the affected partitions; a partition is
    compacted once a large enough fraction of it has changed. Range partitions are also compacted, largest deltas
    first, whenever the pending deltas would be too large to broadcast. Reading a range-partitioned table therefore
    never shuffles its base rows.

    Args:
        folder: The table's root directory.
        key: The key columns. Several rows may share a key; they are replaced together.
        initial: Defines the table's schema and supplies its rows until the first write.
        span: The minimum range width, in consecutive values of the first key column. ``None`` for hash partitioning.
        part_count: The minimum number of hash partitions, or the maximum number of range partitions. The latter
            defaults to a value based on cluster size.
    """

    def __init__(
        self,
        folder: str,
        key: Sequence[str],
        initial: DataFrame,
        span: int | None = None,
        part_count: int = 0,
    ):
        self.spark = initial.sparkSession
        self.folder = folder
        self._versions = Versions(self.spark, folder, labelled=False)
        self._initial = initial
        default_count = (
            1
            if span is None
            else RANGE_PARTITIONS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        self._blank = Layout(
            list(key), to_ddl(dict(initial.dtypes)), span, part_count or default_count
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "KeyedTable":
        """Open the existing table in ``folder``."""
        layout = Layout.of_version(spark, Versions(spark, folder).current_path())
        return cls(
            folder,
            layout.key,
            create_empty_df(spark, layout.columns),
            layout.span,
            layout.part_count,
        )

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return self._initial.columns

    @property
    def key(self) -> list[str]:
        """The key column names."""
        return self._blank.key

    def version(self) -> str:
        """Return the current version name, or an empty string before the first write."""
        current = self._versions.current()
        return current.name if current else ""

    def is_stored(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.version())

    def last_note(self) -> str:
        """Return the latest commit note, which lets a retried step detect that it has already been applied."""
        return self._layout(self.version()).note

    def read(
        self,
        lookup_df: DataFrame | None = None,
        where: Column | str = "true",
        version: str = "",
    ) -> DataFrame:
        """Read the current or an earlier ``version``, optionally keeping only the rows that match ``lookup_df``.

        ``lookup_df`` must contain the first key column and may contain others. It is evaluated several times.
        ``where`` is applied at the scan, before the semi join with ``lookup_df``.
        """
        layout = self._layout(version or self.version())
        lookup_count = math.inf
        if not self.is_stored():
            df = self._initial
        elif lookup_df is None:
            df = self._rows(layout, layout.parts)
        else:
            lookup_df = lookup_df.dropna(subset=layout.key[0])
            keys_df = align_key_types(
                lookup_df.select(layout.key[0]), self._initial, layout.key[:1]
            ).distinct()
            key_counts = layout.parts_of(keys_df)
            df = self._rows_around(layout, keys_df, key_counts)
            lookup_count = (
                sum(key_counts.values())
                if lookup_df.dtypes == keys_df.dtypes
                else math.inf
            )
        df = df.filter(where)
        return (
            df
            if lookup_df is None
            else lookup_join(
                df, lookup_df.distinct(), lookup_df.columns, "left_semi", lookup_count
            )
        )

    def parts_changed_since(self, version: str) -> tuple[DataFrame, DataFrame]:
        """Return the before and after snapshots of all partitions written since ``version``."""
        old_layout = self._layout(version)
        new_layout = self._layout(self.version())
        changed_partitions = {
            partition
            for partition in old_layout.parts | new_layout.parts
            if old_layout.parts.get(partition) != new_layout.parts.get(partition)
        }
        return self._rows(old_layout, changed_partitions), self._rows(
            new_layout, changed_partitions
        )

    def replace(self, df: DataFrame, note: str = "") -> None:
        """Overwrite the whole table with ``df``."""
        df = (
            df.select(self.columns)
            if self._blank.span
            else materialize(df.select(self.columns))
        )
        self._publish(df, replace(self._blank.sized_for(df), note=note))

    def compact(self) -> None:
        """Rewrite every partition with its deltas applied, so the table no longer depends on older versions."""
        self.replace(self.read(), self.last_note())

    def upsert(
        self, df: DataFrame, deleted: DataFrame | None = None, note: str = ""
    ) -> DataFrame:
        """Atomically delete the keys in ``deleted`` and upsert ``df``. Return the upserted rows, materialized."""
        if not self.is_stored() and not self._initial.isEmpty():
            self.compact()
        current = self._versions.current()
        layout = self._layout(self.version())
        changes_df = df.select(*self.columns, F.lit(False).alias("_deleted"))
        if deleted is not None:
            tombstones_df = deleted.select(*layout.key, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = materialize(
            changes_df.withColumn(
                "_follows", F.lit(current.number if current else 0).cast("long")
            )
        )

        max_delta_rows = (
            math.inf if layout.span is None else get_broadcast_row_limit(self.spark)
        )
        change_counts = layout.parts_of(changes_df) if current else Counter()
        new_layout = (
            layout.making_room(change_counts, max_delta_rows)
            if current
            else layout.sized_for(changes_df)
        )
        # Tombstones are needed only in partitions whose existing files are retained.
        has_older_rows = F.array_contains(
            array_literal(list(new_layout.parts), "array<string>"),
            new_layout.part(new_layout.place()),
        )
        output_df = changes_df.filter(~F.col("_deleted") | has_older_rows)
        if new_layout.parts != layout.parts:
            compacted_df = self._rows(
                layout, layout.parts.keys() - new_layout.parts.keys()
            )
            deltas_to_merge = {
                partition: list(layout.parts[partition])[len(retained) :]
                for partition, retained in new_layout.parts.items()
            }
            rewritten_df = self._latest(
                self._scan(deltas_to_merge), deltas_to_merge
            ).unionByName(compacted_df, allowMissingColumns=True)
            output_df = output_df.unionByName(
                self._untouched(rewritten_df, changes_df, sum(change_counts.values()))
            )
        self._publish(output_df, replace(new_layout, note=note))
        return changes_df.filter(~F.col("_deleted")).select(self.columns)

    def superseded(self) -> list[str]:
        """Return the paths of older versions that the current version no longer references."""
        referenced = {
            name
            for names in self._layout(self.version()).parts.values()
            for name in names
        }
        return [
            version.path
            for version in self._versions.superseded()
            if version.name not in referenced
        ]

    def _layout(self, version: str) -> Layout:
        return (
            Layout.of_version(self.spark, f"{self.folder}/{version}")
            if version
            else self._blank
        )

    def _publish(self, df: DataFrame, layout: Layout) -> None:
        """Publish a version that adds ``df`` on top of the partitions listed in ``layout``."""
        partitioned_df = df.withColumn("_place", layout.place()).withColumn(
            "part", layout.part(F.col("_place"))
        )
        # Rebalancing writes few files per partition while splitting partitions that are too large for one task.
        sorted_df = partitioned_df.hint("rebalance", "part").sortWithinPartitions(
            "part", "_place"
        )

        def write_version(path: str) -> None:
            sorted_df.write.option(
                "parquet.page.row.count.limit", PAGE_ROWS
            ).partitionBy("part").parquet(path)
            layout.save(self.spark, path)

        self._versions.publish(write_version)

    def _scan(
        self,
        versions: Mapping[str, Sequence[str]],
        predicates: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the given versions of each partition, with ``CHANGE_COLUMNS`` and optional per-partition ``predicates``.

        With several filtered scans, their small union is materialized. Otherwise the optimizer would push each
        downstream join into every scan and regenerate the description of every long predicate on each plan update.
        """
        schema = f"{self._blank.columns}, {CHANGE_COLUMNS}"
        paths_by_predicate = defaultdict(list)
        for partition in sorted(versions):
            for name in versions[partition]:
                paths_by_predicate[(predicates or {}).get(partition, "true")].append(
                    f"{self.folder}/{name}/part={partition}"
                )
        if not paths_by_predicate:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(f"{schema}, _place bigint")
        full_scans = (
            [reader.parquet(*paths_by_predicate.pop("true"))]
            if "true" in paths_by_predicate
            else []
        )
        filtered_scans = [
            reader.parquet(*paths).filter(predicate)
            for predicate, paths in paths_by_predicate.items()
        ]
        if len(filtered_scans) > 1:
            filtered_scans = [materialize(reduce(DataFrame.union, filtered_scans))]
        return reduce(DataFrame.union, full_scans + filtered_scans).drop("_place")

    def _latest(
        self, changes_df: DataFrame, delta_versions: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Return the latest changes for each key, including tombstones, from rows read from ``delta_versions``."""
        if max(map(len, delta_versions.values()), default=0) < 2:
            return changes_df
        recency_rank = F.rank().over(
            Window.partitionBy(*self._blank.key).orderBy(F.desc("_follows"))
        )
        return (
            changes_df.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    def _untouched(
        self, df: DataFrame, changes_df: DataFrame, change_count: int
    ) -> DataFrame:
        """Anti-join ``df`` with the changed keys. Hashed keys often repeat, so they are deduplicated for broadcast."""
        keys_df = changes_df.select(self._blank.key)
        return lookup_join(
            df,
            keys_df if self._blank.span else keys_df.distinct(),
            keys_df.columns,
            "left_anti",
            change_count,
        )

    def _rows(
        self,
        layout: Layout,
        partitions: Collection[str],
        predicates: Mapping[str, str] | None = None,
    ) -> DataFrame:
        versions = {
            partition: list(layout.parts.get(partition, ())) for partition in partitions
        }
        base_df = self._scan(
            {partition: names[:1] for partition, names in versions.items()}, predicates
        ).select(self.columns)
        delta_versions = {
            partition: names[1:]
            for partition, names in versions.items()
            if len(names) > 1
        }
        if not delta_versions:
            return base_df
        delta_row_count = sum(
            layout.parts[partition][name]
            for partition, names in delta_versions.items()
            for name in names
        )
        changes_df = self._scan(delta_versions, predicates)
        upserts_df = (
            self._latest(changes_df, delta_versions)
            .filter(~F.col("_deleted"))
            .select(self.columns)
        )
        return self._untouched(base_df, changes_df, delta_row_count).union(upserts_df)

    def _rows_around(
        self, layout: Layout, keys_df: DataFrame, key_counts: Counter[str]
    ) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``, skipping pages only where it is worthwhile.

        ``key_counts`` is the number of lookup keys in each partition.
        """
        scan_ids = _plan_page_skipping_scans(key_counts, layout)
        positions_by_scan = defaultdict(list)
        if scan_ids:
            positions_df = keys_df.select(
                layout.part(layout.place()).alias("part"), layout.place()
            )
            uses_page_skipping = F.array_contains(
                array_literal(list(scan_ids), "array<string>"), F.col("part")
            )
            for partition, position in positions_df.filter(
                uses_page_skipping
            ).collect():
                positions_by_scan[scan_ids[partition]].append(position)
        predicates = {
            scan_id: _build_position_predicate(positions)
            for scan_id, positions in positions_by_scan.items()
        }
        return self._rows(
            layout,
            key_counts,
            {partition: predicates[scan_id] for partition, scan_id in scan_ids.items()},
        )
