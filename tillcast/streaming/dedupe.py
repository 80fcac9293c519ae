"""Stream deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def dedupe_by_key(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, regardless of how often or how late duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that owns the key. Rows are therefore
    deduplicated within each Arrow batch first, so that a hot key does not overload that task.
    """
    key_cols = list(key_cols)

    def dedupe_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(dedupe_within_batches, stream.schema).dropDuplicates(
        key_cols
    )
